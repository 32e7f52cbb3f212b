"""Trip fare anomalies: totals that depart from what distance and duration predict.

The model ``total_amount ~ 1 + trip_distance + duration_minutes`` is fitted
robustly on trips with usable inputs (finite total, non-negative distance,
positive duration). Every distinct trip is then scored; trips whose inputs
cannot be scored are flagged with their reason instead of a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import anomaly as am
from tollgate.sources.tables import Tables

FEATURES = ["trip_distance", "duration_minutes"]
TARGET = "total_amount"
# Robust z-score beyond which a total is flagged.
ANOMALY_THRESHOLD = 5.0


def trip_features(trips: DataFrame) -> DataFrame:
    duration = (F.unix_micros("dropoff_ts") - F.unix_micros("pickup_ts")).cast("double") / F.lit(60_000_000.0)
    return trips.dropDuplicates(["trip_id"]).select(
        "trip_id", "trip_distance", duration.alias("duration_minutes"), TARGET
    )


def usable(df: DataFrame) -> DataFrame:
    return df.where(
        F.col(TARGET).isNotNull() & ~F.isnan(TARGET)
        & F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0) & ~F.isnan("trip_distance")
        & (F.col("duration_minutes") > 0)
    )


def fare_anomalies(trips: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> tuple[DataFrame, am.LinearFit]:
    feats = trip_features(trips)
    fit = am.robust_fit(usable(feats), FEATURES, TARGET)
    scored = am.score(feats, fit, TARGET, threshold)
    reason = (
        F.when(F.col(TARGET).isNull() | F.isnan(TARGET), F.lit("missing_total"))
        .when(F.col("duration_minutes") <= 0, F.lit("non_positive_duration"))
        .when(F.col("trip_distance").isNull() | (F.col("trip_distance") < 0), F.lit("bad_distance"))
        .when(F.col("is_anomaly") & (F.col("residual") > 0), F.lit("total_above_expected"))
        .when(F.col("is_anomaly"), F.lit("total_below_expected"))
    )
    out = scored.select(
        "trip_id", "trip_distance", "duration_minutes", TARGET, "expected_total", "residual", "score",
        (F.col("is_anomaly") | reason.isNotNull()).alias("is_anomaly"),
        reason.alias("reason"),
    )
    return out, fit


def trip_fare_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trip with its expected total, robust score and anomaly flag."""
    out, _ = fare_anomalies(Tables(spark, data_dir).taxi_trips)
    return out
