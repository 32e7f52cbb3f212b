"""Trip-table profiling: column profiles, quantiles, draft bounds, repeats, lateness, top zones.

All of these are single aggregate passes or filters over ``taxi_trips``.
Quantiles use Spark's mergeable quantile sketch (``percentile_approx``)
with an accuracy that bounds the rank error below what each report
promises, so no value list is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.timefmt import hours_between, utc_date
from tollgate.operators import value_sketches as vs
from tollgate.session import results_path
from tollgate.sources.storage import BatchTable
from tollgate.sources.tables import Tables

NUMERIC_TRIP_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Sketch accuracy: rank error at most 1 / accuracy of the value count.
QUANTILE_ACCURACY = 20_000


def _clean(df: DataFrame, column: str):
    """The column where it is neither NULL nor NaN, else NULL."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.FloatType | T.DoubleType):
        return F.when(~F.isnan(c), c)
    return c


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, NULLs, NaNs, min, max and distinct count of the proper values."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        is_float = isinstance(df.schema[c].dataType, T.FloatType | T.DoubleType)
        v = _clean(df, c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0)).alias(f"_nan{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
            F.count_distinct(v).alias(f"_d{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_n").cast("bigint").alias("row_count"),
            F.col(f"_null{i}").cast("bigint").alias("null_count"),
            F.col(f"_nan{i}").cast("bigint").alias("nan_count"),
            F.col(f"_min{i}").alias("min_value"),
            F.col(f"_max{i}").alias("max_value"),
            F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def trips_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs, range and distinct values of each numeric trip column."""
    return column_profile(Tables(spark, data_dir).taxi_trips, NUMERIC_TRIP_COLUMNS)


def profile_sql(table: str, columns: list[str]) -> str:
    """Plain SQL of :func:`column_profile` for ``columns`` of ``table``."""
    parts = []
    for c in columns:
        v = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS BIGINT) AS nan_count, "
            f"min({v}) AS min_value, max({v}) AS max_value, "
            f"CAST(count(DISTINCT {v}) AS BIGINT) AS distinct_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


TRIPS_COLUMN_PROFILE_SQL = profile_sql("taxi_trips", NUMERIC_TRIP_COLUMNS)


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(probability, value) rows from one mergeable sketch; value NULL when no proper values."""
    v = _clean(df, column)
    arr = df.agg(F.percentile_approx(v, list(probabilities), accuracy).alias("_q"))
    rows = [
        F.struct(F.lit(float(p)).alias("probability"), F.element_at("_q", i + 1).cast("double").alias("value"))
        for i, p in enumerate(probabilities)
    ]
    return arr.select(F.inline(F.array(*rows)))


def trips_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of trip totals, rank error well under 0.001."""
    return approx_quantiles(Tables(spark, data_dir).taxi_trips, "total_amount", QUANTILE_PROBABILITIES)


def suggest_bounds(df: DataFrame, columns: list[str], low: float = 0.001, high: float = 0.999,
                   null_share: float = 0.01, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Draft range and not-null checks: quantile bounds and a not-null flag per column."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [
            F.percentile_approx(_clean(df, c), [low, high], accuracy).alias(f"_q{i}"),
            F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.element_at(f"_q{i}", 1).cast("double").alias("min_value"),
            F.element_at(f"_q{i}", 2).cast("double").alias("max_value"),
            (F.col(f"_null{i}") <= F.lit(null_share) * F.col("_n")).alias("suggest_not_null"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def suggest_expectation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draft suite of range and not-null checks for the numeric trip columns."""
    return suggest_bounds(Tables(spark, data_dir).taxi_trips, NUMERIC_TRIP_COLUMNS)


def trips_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, with their copy counts."""
    return (
        Tables(spark, data_dir).taxi_trips.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


TRIPS_REPEATED_RECORDS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips GROUP BY trip_id HAVING count(*) > 1
"""


def trips_late_arrivals(spark: SparkSession, data_dir: str, delay_hours: float = 24.0) -> DataFrame:
    """Trips ingested more than ``delay_hours`` after pickup."""
    trips = Tables(spark, data_dir).taxi_trips
    delay = hours_between(F.col("ingest_ts"), F.col("pickup_ts"))
    return (
        trips.select("trip_id", "pickup_ts", "ingest_ts", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(delay_hours)))
        .dropDuplicates(["trip_id"])
    )


TRIPS_LATE_ARRIVALS_SQL = """
SELECT DISTINCT trip_id, pickup_ts, ingest_ts,
  (epoch_us(ingest_ts) - epoch_us(pickup_ts)) / 3600000000.0 AS delay_hours
FROM taxi_trips WHERE epoch_us(ingest_ts) - epoch_us(pickup_ts) > 24 * 3600000000
"""


def trips_time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose drop-off precedes their pickup."""
    trips = Tables(spark, data_dir).taxi_trips
    return (
        trips.where(F.col("dropoff_ts") < F.col("pickup_ts"))
        .select(
            "trip_id", "pickup_ts", "dropoff_ts",
            ((F.unix_micros("pickup_ts") - F.unix_micros("dropoff_ts")).cast("double") / F.lit(60_000_000.0))
            .alias("minutes_negative"),
        )
        .dropDuplicates(["trip_id"])
    )


TRIPS_TIME_ORDER_VIOLATIONS_SQL = """
SELECT DISTINCT trip_id, pickup_ts, dropoff_ts,
  (epoch_us(pickup_ts) - epoch_us(dropoff_ts)) / 60000000.0 AS minutes_negative
FROM taxi_trips WHERE dropoff_ts < pickup_ts
"""


def top_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most distinct trips, ranked, with their share of all trips.

    Distinct counting shuffles on (zone, trip) pairs, so a hot zone is spread
    over many tasks; only the ``k`` winners reach the final ranking.
    """
    per_zone = trips.groupBy("pickup_zone").agg(F.count_distinct("trip_id").alias("trips"))
    total = trips.select(F.count_distinct("trip_id")).scalar()
    top = per_zone.orderBy(F.desc("trips"), F.asc("pickup_zone")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("pickup_zone")))
    return top.select(
        rank.cast("int").alias("rank"),
        "pickup_zone",
        F.col("trips").cast("bigint").alias("trips"),
        (F.col("trips") / total).cast("double").alias("share"),
    )


def trips_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones by distinct trips."""
    return top_zones(Tables(spark, data_dir).taxi_trips, 10)


TRIPS_TOP_PICKUP_ZONES_SQL = """
WITH z AS (SELECT pickup_zone, count(DISTINCT trip_id) AS trips FROM taxi_trips GROUP BY pickup_zone)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone) AS INTEGER) AS rank, pickup_zone,
  CAST(trips AS BIGINT) AS trips, trips / (SELECT count(DISTINCT trip_id) FROM taxi_trips) AS share
FROM z ORDER BY trips DESC, pickup_zone LIMIT 10
"""


def orders_distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per country: exact order rows and a HyperLogLog estimate of distinct customers."""
    orders = Tables(spark, data_dir).geo_orders
    return orders.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )


def lateness_by_source(trips: DataFrame, delay_hours: float = 24.0) -> DataFrame:
    """Per source file: distinct trips, distinct trips arriving more than ``delay_hours`` late, worst delay."""
    delay = hours_between(F.col("ingest_ts"), F.col("pickup_ts"))
    return trips.groupBy("source_file").agg(
        F.count_distinct("trip_id").cast("bigint").alias("trips"),
        F.count_distinct(F.when(delay > F.lit(float(delay_hours)), F.col("trip_id"))).cast("bigint").alias("late_trips"),
        F.max(delay).alias("max_delay_hours"),
    )


def trips_lateness_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which trip feeds deliver late: per source file, late trips and the worst delay in hours."""
    return lateness_by_source(Tables(spark, data_dir).taxi_trips)


TRIPS_LATENESS_BY_SOURCE_FILE_SQL = """
SELECT source_file, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips,
  CAST(count(DISTINCT CASE WHEN epoch_us(ingest_ts) - epoch_us(pickup_ts) > 24 * 3600000000 THEN trip_id END)
       AS BIGINT) AS late_trips,
  max((epoch_us(ingest_ts) - epoch_us(pickup_ts)) / 3600000000.0) AS max_delay_hours
FROM taxi_trips GROUP BY source_file
"""


SHIFT_MEASURES = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


def trips_monthly_value_shift(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Median, 95th percentile and shift of each trip measure by month, from summaries stored per pickup day."""
    daily = vs.summaries(Tables(spark, data_dir).taxi_trips, SHIFT_MEASURES, utc_date(F.col("pickup_ts")))
    table = BatchTable(spark, summaries_path or results_path(spark, data_dir, "daily_trip_summaries"))
    table.overwrite(daily)
    months = vs.merged(table.read(), F.trunc("day", "month").alias("month"))
    return vs.shifts(months, "month").select(
        "column_name", "month", "value_count", vs.quantile(0.5).alias("median"), vs.quantile(0.95).alias("p95"), "shift"
    )
