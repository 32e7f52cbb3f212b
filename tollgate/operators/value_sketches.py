"""Quantile sketches of measures, stored per day and merged for any later period.

A sketch keeps a sample of values with known ranks. Sketches of different days
merge into that of the whole period, so questions about a period read a few small
rows and never the facts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sketch size: ranks are off by about 0.3 % of the number of values.
SKETCH_SIZE = 1024
#: Steps at which two distributions are compared.
STEPS = 400


def summaries(df: DataFrame, measures: list[str], day: Column) -> DataFrame:
    """One row per measure and ``day`` with a value: how many values, and their sketch. NULL and NaN are left out."""
    aggs = []
    for i, m in enumerate(measures):
        value = F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double"))
        aggs += [F.count(value).alias(f"_n{i}"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias(f"_s{i}")]
    rows = [F.struct(F.lit(m).alias("column_name"), F.col(f"_n{i}").alias("value_count"), F.col(f"_s{i}").alias("sketch")) for i, m in enumerate(measures)]
    return df.groupBy(day.alias("day")).agg(*aggs).select("day", F.inline(F.array(*rows))).where("value_count > 0")


def merged(stored: DataFrame, *by: str | Column) -> DataFrame:
    """The summaries of periods: stored ones merged per measure and ``by``."""
    return stored.groupBy("column_name", *by).agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def quantile(share: float) -> Column:
    """The value below which about ``share`` of a summary's values lie."""
    return F.kll_sketch_get_quantile_double("sketch", F.lit(share))


def greatest_difference(one: Column, other: Column) -> Column:
    """Greatest difference, over all numbers, between the shares of two sketches' values at or below it."""
    # As many steps lie at or below a number as the share of values there allows.
    grid = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    steps = F.struct(*[F.kll_sketch_get_quantile_double(s, grid).alias(n) for n, s in (("one", one), ("other", other))])
    below = lambda values, x: F.size(F.filter(values, lambda v: v <= x))
    apart = lambda s: F.transform(F.array_union(s["one"], s["other"]), lambda x: F.abs(below(s["one"], x) - below(s["other"], x)))
    return F.element_at(F.transform(F.array(steps), lambda s: F.array_max(apart(s))), 1) / STEPS


def shifts(periods: DataFrame, order: str) -> DataFrame:
    """Add to each summary how far its values moved since the measure's period before: 0 for none, 1 for all, NULL for the first."""
    before = F.lag("sketch").over(Window.partitionBy("column_name").orderBy(order))
    return periods.withColumn("_before", before).withColumn(
        "shift", F.when(F.col("_before").isNotNull(), greatest_difference(F.col("sketch"), F.col("_before")))
    ).drop("_before")
