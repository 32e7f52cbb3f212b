"""Sharing jobs over the ``share_manifest`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.plans.cards import luhn_sql
from tollgate.session import results_path
from tollgate.sources import sharing as sg
from tollgate.sources.tables import Tables

DEFAULT_PROFILE = "open.share"
DEFAULT_URL = "open.share#mobility_open.raw.taxi_trips"


def share_list_tables(spark: SparkSession, data_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Every shared table once, with its qualified name and recipient URL."""
    return sg.list_tables(Tables(spark, data_dir).share_manifest, profile)


SHARE_LIST_TABLES_SQL = """
SELECT DISTINCT share_name, schema_name, table_name,
  share_name || '.' || schema_name || '.' || table_name AS qualified_name,
  'open.share#' || share_name || '.' || schema_name || '.' || table_name AS url
FROM share_manifest
"""


def share_read_table(spark: SparkSession, data_dir: str, url: str = DEFAULT_URL) -> DataFrame:
    """One shared table, by URL, as a distributed scan."""
    return sg.read_table(spark, Tables(spark, data_dir).share_manifest, data_dir, url)


SHARE_READ_TABLE_SQL = "SELECT * FROM taxi_trips"


def share_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries recipients could not read, or that collide."""
    return sg.audit(Tables(spark, data_dir).share_manifest, sg.data_files(spark, data_dir))


SHARE_MANIFEST_AUDIT_SQL = """
WITH m AS (
  SELECT share_name, schema_name, table_name, location, format, count(*) AS copies,
         share_name || '.' || schema_name || '.' || table_name AS q
  FROM share_manifest GROUP BY ALL
),
clash AS (
  SELECT lower(q) AS lq FROM (SELECT DISTINCT q FROM m) GROUP BY lower(q) HAVING count(*) > 1
),
files AS (
  SELECT view_name || '.parquet' AS location FROM duckdb_views() WHERE NOT internal
  UNION SELECT table_name || '.parquet' FROM duckdb_tables()
)
SELECT * FROM (
  SELECT share_name, schema_name, table_name, location, format,
    CASE
      WHEN copies > 1 THEN 'repeated'
      WHEN location IS NULL THEN 'no_location'
      WHEN format <> 'parquet' THEN 'unsupported_format'
      WHEN location NOT IN (SELECT location FROM files) THEN 'missing_file'
      WHEN lower(q) IN (SELECT lq FROM clash) THEN 'case_clash'
    END AS issue
  FROM m
) WHERE issue IS NOT NULL
"""


def share_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each shared table would deliver, or NULL when it cannot be read."""
    return sg.row_counts(spark, Tables(spark, data_dir).share_manifest, data_dir)


SHARE_TABLE_ROW_COUNTS_SQL = """
WITH sizes AS (
  SELECT 'taxi_trips.parquet' AS location, count(*) AS n FROM taxi_trips
  UNION ALL SELECT 'expectation_suites.parquet', count(*) FROM expectation_suites
  UNION ALL SELECT 'geo_orders.parquet', count(*) FROM geo_orders
  UNION ALL SELECT 'card_holders.parquet', count(*) FROM card_holders
  UNION ALL SELECT 'silver_payments.parquet', count(*) FROM silver_payments
  UNION ALL SELECT 'payment_csv_lines.parquet', count(*) FROM payment_csv_lines
),
e AS (
  SELECT DISTINCT share_name, schema_name, table_name, location, format FROM share_manifest
)
SELECT share_name || '.' || schema_name || '.' || table_name AS qualified_name,
  CAST(max(CASE WHEN e.format = 'parquet' THEN s.n END) AS BIGINT) AS row_count
FROM e LEFT JOIN sizes s ON s.location = e.location
GROUP BY share_name, schema_name, table_name
"""


def share_card_number_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared text columns and the card numbers they would hand to recipients in clear."""
    return sg.card_number_exposure(spark, Tables(spark, data_dir).share_manifest, data_dir)


SHARED_TEXT_COLUMNS = {
    "taxi_trips": ["vendor_code", "payment_type", "source_file"],
    "expectation_suites": ["suite_name", "expectation", "column_name"],
    "geo_orders": ["order_country", "country_code", "country_name", "sub_region", "super_region", "currency", "status"],
    "card_holders": ["customer_name", "city", "state", "zip_code", "brand", "credit_card_number", "notes"],
    "silver_payments": ["currency", "status"],
    "payment_csv_lines": ["file_name", "line"],
}

SHARE_CARD_NUMBER_EXPOSURE_SQL = f"""
WITH texts AS (
  {" UNION ALL ".join(f"SELECT '{t}.parquet' AS location, '{c}' AS column_name, row_number() OVER () AS r, {c} AS v FROM {t}" for t, cs in SHARED_TEXT_COLUMNS.items() for c in cs)}
),
runs AS (
  SELECT location, column_name, r, unnest(regexp_extract_all(v, '[0-9](?:[ -]?[0-9])*')) AS run FROM texts WHERE v IS NOT NULL
),
d AS (SELECT location, column_name, r, regexp_replace(run, '[ -]', '', 'g') AS digits FROM runs),
ok AS (
  SELECT location, column_name, count(DISTINCT r) AS rows_found, count(DISTINCT digits) AS numbers
  FROM (SELECT * FROM d WHERE length(digits) BETWEEN 13 AND 19) WHERE {luhn_sql("digits")} GROUP BY ALL
)
SELECT m.share_name || '.' || m.schema_name || '.' || m.table_name AS qualified_name, m.location, c.column_name,
  coalesce(ok.rows_found, 0) AS exposed_rows, coalesce(ok.numbers, 0) AS distinct_numbers
FROM (SELECT DISTINCT * FROM share_manifest WHERE format = 'parquet') m
JOIN (SELECT DISTINCT location, column_name FROM texts) c ON c.location = m.location
LEFT JOIN ok ON ok.location = c.location AND ok.column_name = c.column_name
"""


def publish_redacted_shares(spark: SparkSession, data_dir: str, published_root: str | None = None) -> DataFrame:
    """Copies of the shared tables with every card number blotted out, and the texts this changed."""
    root = published_root or results_path(spark, data_dir, "published_shares")
    return sg.publish_redacted(spark, Tables(spark, data_dir).share_manifest, data_dir, root)
