"""Intermediate tables of a job, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that a lost executor costs one read."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids are sent to all tasks only as this many hash buckets at most.
BUCKETS = 1 << 20


def near(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``ids``, and few others: a filter before a join, so that wide rows aren't shuffled in vain.

    It sends hash buckets, not ids. With very many ids nearly all rows pass, and the join does the work.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(BUCKETS))
    buckets = ids.select(bucket(ids.columns[0]).alias("bucket")).distinct()
    return rows.withColumn("bucket", bucket(key)).join(F.broadcast(buckets), "bucket", "left_semi").drop("bucket")


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of each id that occurs in ``edges`` (a, b).

    Each round links every id to the smallest id in its neighbourhood, first
    among larger then among smaller neighbours, until the links form stars.
    The number of rounds follows the logarithm of the longest chain.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        small = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
