"""Reading the data set's tables by name.

Every table is one Parquet file or folder named ``<name>.parquet`` under a
data folder. Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_sql(path: str) -> str:
    """A Parquet path as a relation in SQL. Its files are listed anew by every query, also in other sessions."""
    return "parquet.`" + path.replace("`", "``") + "`"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).geo_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
