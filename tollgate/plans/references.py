"""References between the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators.references import reference_candidates
from tollgate.sources.tables import read_table

GOVERNANCE_TABLES = [
    "principals", "memberships", "entitlements", "revoked_entitlements", "securables", "grant_log", "card_holders",
    "geo_orders", "silver_payments", "payment_csv_lines", "taxi_trips", "expectation_suites", "share_manifest",
]


def foreign_key_candidates(spark: SparkSession, data_dir: str, tables: list[str] = GOVERNANCE_TABLES) -> DataFrame:
    """Columns that refer to key columns, and how many of their rows point at nothing, as a base for integrity checks."""
    return reference_candidates({name: read_table(spark, data_dir, name) for name in tables})
