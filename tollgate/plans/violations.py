"""Where the checks of saved suites fail most."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import expectations as ex
from tollgate.operators.violation_slices import hotspots
from tollgate.plans.quality import TRIP_COLUMNS, _long_values
from tollgate.sources.tables import Tables

TRIP_SLICE_COLUMNS = ["vendor_code", "payment_type", "pickup_zone", "dropoff_zone", "source_file"]


def trip_violation_hotspots(spark: SparkSession, data_dir: str, suite: str = "trips_core") -> DataFrame:
    """Vendors, payment types, zones and files, alone or combined, with far more than their share of failed trip checks."""
    t = Tables(spark, data_dir)
    return hotspots(t.taxi_trips, ex.load_suite(t.expectation_suites, suite), TRIP_SLICE_COLUMNS)


def _slices_sql() -> str:
    label = "coalesce('{c}=' || CAST({c} AS VARCHAR), '{c} IS NULL')"
    groups = [g for size in (1, 2, 3) for g in combinations(TRIP_SLICE_COLUMNS, size)]
    return " UNION ALL ".join(f"SELECT r, {list(g)} AS used, [{', '.join(label.format(c=c) for c in g)}] AS slice FROM t" for g in groups)


TRIP_VIOLATION_HOTSPOTS_SQL = f"""
WITH t AS MATERIALIZED (SELECT row_number() OVER () AS r, * FROM taxi_trips),
s AS (SELECT DISTINCT * FROM expectation_suites WHERE suite_name = 'trips_core'),
long AS ({_long_values("t", TRIP_COLUMNS).replace("SELECT ", "SELECT r, ")}),
bad AS MATERIALIZED (
  SELECT s.position, l.r FROM s JOIN long l ON l.column_name = s.column_name
  WHERE CASE WHEN s.expectation = 'expect_column_values_to_not_be_null' THEN l.is_null
    ELSE NOT l.is_null AND (isnan(l.v) OR coalesce(l.v < s.min_value, false) OR coalesce(l.v > s.max_value, false)) END
),
slices AS MATERIALIZED ({_slices_sql()}),
sizes AS (SELECT slice, count(*) AS n FROM slices GROUP BY slice),
found AS (
  SELECT s.position, c.slice, count(*) AS u FROM bad b JOIN s ON s.position = b.position
  JOIN slices c ON c.r = b.r WHERE NOT list_contains(c.used, s.column_name) GROUP BY ALL
),
scored AS (
  SELECT f.position, f.slice, z.n, f.u, CAST(f.u AS HUGEINT) * a.n AS own, CAST(z.n AS HUGEINT) * b.u AS share
  FROM found f JOIN sizes z ON z.slice = f.slice JOIN (SELECT position, count(*) AS u FROM bad GROUP BY position) b ON b.position = f.position
  CROSS JOIN (SELECT count(*) AS n FROM t) a
)
SELECT CAST(position AS INTEGER) AS position,
  CAST(row_number() OVER (PARTITION BY position ORDER BY own - share DESC, len(slice), slice) AS INTEGER) AS rank,
  slice, CAST(n AS BIGINT) AS element_count, CAST(u AS BIGINT) AS unexpected_count
FROM scored WHERE own >= 2 * share QUALIFY rank <= 20
"""
