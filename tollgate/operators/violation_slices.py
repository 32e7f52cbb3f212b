"""Where failed checks concentrate: slices of a table with far more than their share of unexpected rows.

A slice is all rows that share given values in a few columns. The rows are first
counted by all the columns together. Then slices of one column are searched, then of
two, and so on. A slice's excess of unexpected rows is never greater than its number of
unexpected rows allows, so slices with too few of them to reach the best found so far
are left out.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators import expectations as ex
from tollgate.session import materialize

SLICE_SCHEMA = "position int, slice array<string>, element_count bigint, unexpected_count bigint, excess decimal(38,0)"
# Hashes of so many slices, a few MB, can be sent to every task.
MOST_SENT = 100_000


def _product(a: Column, b: Column) -> Column:
    """Exact product of two row counts."""
    return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")


def _labels(columns: list[str]) -> dict[str, Column]:
    return {c: F.coalesce(F.concat(F.lit(f"{c}="), F.col(c).cast("string")), F.lit(f"{c} IS NULL")) for c in columns}


def _element_counts(cells: DataFrame, slices: list[Column], candidates: DataFrame) -> DataFrame:
    """How many rows each of ``slices`` has, at least for those among ``candidates``.

    Each task adds up its rows before they are shuffled, so large slices cost little.
    If candidates are few, their hashes are sent to all tasks, which then leave out other slices.
    """
    rows = cells.select("_rows", F.explode(F.array(*slices)).alias("slice"))
    if candidates.count() <= MOST_SENT:
        hashes = candidates.select(F.xxhash64("slice").alias("_hash"))
        rows = rows.withColumn("_hash", F.xxhash64("slice")).join(F.broadcast(hashes), "_hash", "left_semi")
    return rows.groupBy("slice").agg(F.sum("_rows").alias("element_count"))


def hotspots(df: DataFrame, checks: list[ex.Expectation], columns: list[str], most_columns: int = 3, most_slices: int = 20, times: int = 2) -> DataFrame:
    """Per check, the slices with the greatest excess of unexpected rows over their share, ranked.

    A slice qualifies if its rate of unexpected rows is at least ``times`` that of the
    table. It combines up to ``most_columns`` of ``columns``, never the checked one; NULL
    is a value. Ties go to fewer columns, then to the slice that comes first as text.
    Only ``most_slices`` rows for each check pass through the driver.
    """
    ex.check_suite(df, checks)
    spark = df.sparkSession
    bad = [f"_bad{i}" for i in range(len(checks))]
    cells = materialize(df.groupBy(*[c.alias(name) for name, c in _labels(columns).items()]).agg(
        F.count("*").alias("_rows"), *[F.count_if(ex.unexpected_condition(df, e)).alias(b) for e, b in zip(checks, bad, strict=True)]))
    total = cells.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", *bad)]).first()
    totals = spark.createDataFrame([(e.position, total["_rows"], total[b]) for e, b in zip(checks, bad, strict=True)], "position int, _n bigint, _u bigint")

    best = spark.createDataFrame([], SLICE_SCHEMA)
    for size in range(1, most_columns + 1):
        groups = list(combinations(columns, size))
        slices = {g: F.array(*[F.col(c) for c in g]) for g in groups}
        mine = [F.when(F.col(b) > 0, F.struct(F.lit(e.position).alias("position"), F.col(b).alias("u"), F.array(*[s for g, s in slices.items() if e.column_name not in g]).alias("slices")))
                for e, b in zip(checks, bad, strict=True)]
        unexpected = (cells.select(F.inline(F.filter(F.array(*mine), lambda x: x.isNotNull()))).select("position", "u", F.explode("slices").alias("slice"))
                      .groupBy("position", "slice").agg(F.sum("u").alias("unexpected_count")))
        # With all its rows unexpected, a slice would have the greatest excess that its number of them allows.
        needed = best.groupBy("position").agg(F.when(F.count("*") == most_slices, F.min("excess")).alias("_needed"))
        possible = _product(F.col("unexpected_count"), F.col("_n") - F.col("_u"))
        candidates = materialize(unexpected.join(F.broadcast(totals), "position").join(F.broadcast(needed), "position", "left")
                                 .where(F.col("_needed").isNull() | (possible >= F.col("_needed"))))
        sizes = _element_counts(cells, list(slices.values()), candidates)
        found = candidates.join(sizes, "slice").withColumn("_share", _product(F.col("element_count"), F.col("_u"))).withColumn("_own", _product(F.col("unexpected_count"), F.col("_n")))
        found = found.where(F.col("_own") >= times * F.col("_share")).select("position", "slice", "element_count", "unexpected_count", (F.col("_own") - F.col("_share")).cast("decimal(38,0)").alias("excess"))
        order = Window.partitionBy("position").orderBy(F.desc("excess"), F.size("slice"), "slice")
        ranked = best.union(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_slices)
        rows = ranked.collect()
        best = spark.createDataFrame([tuple(r)[:5] for r in rows], SLICE_SCHEMA)
    ranks = spark.createDataFrame([(r["position"], r["rank"], r["slice"], r["element_count"], r["unexpected_count"]) for r in rows],
                                  "position int, rank int, slice array<string>, element_count bigint, unexpected_count bigint")
    return ranks
