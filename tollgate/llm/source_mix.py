"""Mixing the sources of a corpus to target weights by systematic sampling.

The expected copies of a source's documents are summed up one after the other, a
random offset is added once, and a document is taken each time its part of the sum
crosses a whole number. So each document is taken as often as expected, rounded up
or down, and the total can't drift.

Documents are summed up in cells of bounded size, spread by the hash of their id, so
no source has to fit in one task. Within a cell they stand by size, ascending and
descending in turn: neighbours are then of like size, and what one loses to rounding
the next gains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.store import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
CELL_ROWS = 1 << 13
#: Expected copies are counted in whole units of this fraction, so that sums are exact.
UNITS = 1 << 24


def word_count(text: Column) -> Column:
    """Number of words between white space; a null has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in order of their names, null last, weigh ``weights``, repeated as needed,
    and divide ``share`` of all sizes. None gets more than ``most`` times its size; the
    others divide the rest. With sources ordered by the level at which they are full,
    the common level is the highest that the sources from any one on would reach if
    those before it were full.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = (F.col("source_size") * most).cast("double")
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sources.withColumn("weight", weight).withColumn("full", full).withColumn("level", level)
            .withColumn("target", F.least("full", F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "full", "level"))


def _drawn(docs: DataFrame, doc_id: str, source: str, text: str, seed: int, **shares) -> DataFrame:
    """Add size, source_size, target and copies to rows whose own columns have other names."""
    cells = 1 + docs.count() // CELL_ROWS
    docs = docs.select(
        "*", F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(cells)).alias("cell"),
        # A name for each source that is never null, to join by.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("name"),
    )
    counts = stored(docs.groupBy("name", "source", "cell").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-cells")
    goals = targets(counts.groupBy("name", "source").agg(F.sum("words").alias("source_size")), **shares)
    expected = F.coalesce(F.round(F.expr("try_divide(target, source_size)") * UNITS), F.lit(0)).cast("long")
    goals = goals.select("name", "source_size", "target", expected.alias("expected"),
                         F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(UNITS)).alias("offset"))
    earlier = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(goals, "name")
              .select("name", "cell", "source_size", "target", "expected", (F.col("offset") + F.col("earlier") * F.col("expected")).alias("start")))
    by_size = F.when(F.col("cell") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    place = F.row_number().over(Window.partitionBy("name", "cell").orderBy(by_size, F.xxhash64(doc_id, text), doc_id)).cast("long")
    crossed = lambda n: F.shiftright(F.col("start") + n * F.col("expected"), UNITS.bit_length() - 1)
    return (docs.withColumn("place", place).join(starts, ["name", "cell"])
            .withColumn("copies", crossed(F.col("place")) - crossed(F.col("place") - 1)))


def copies(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How often the mix takes each document (doc_id, source, text), with its size in words.

    Further columns are ignored. A null source is a source of its own, a null or
    blank text has size 0, and rows that repeat an id are drawn one by one. Where a
    source has no words its target is 0 and nothing of it is taken.
    """
    rows = docs.select("doc_id", "source", "text").toDF("c0", "c1", "c2")
    return _drawn(rows, "c0", "c1", "c2", seed, **shares).select(F.col("c0").alias("doc_id"), "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = [names[docs.columns.index(c)] for c in ("doc_id", "source", "text")]
    drawn = _drawn(docs.toDF(*names), *at, seed, **shares)
    again = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return drawn.select(*names, again.alias("again")).select(*names).toDF(*docs.columns)
