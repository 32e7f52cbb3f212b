"""Which columns refer to which key columns, found from the values of all tables.

Every value is shuffled once with the column that holds it, already counted within
each task. Per value there is then one row for each column at most, so a
very frequent value costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import materialize

COMPARED_TYPES = (T.StringType, T.IntegerType, T.LongType)


def _row_hash(df: DataFrame) -> F.Column:
    """Equal for rows that are equal in all columns. Hashes skip NULLs, so their places are hashed too."""
    simple = (T.ArrayType, T.MapType, T.StructType)
    values = [F.to_json(F.struct(f"`{f.name}`")) if isinstance(f.dataType, simple) else F.col(f"`{f.name}`") for f in df.schema.fields]
    return F.xxhash64(*values, *[F.col(f"`{c}`").isNull() for c in df.columns])


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, text or whole-number column and value: its rows, and whether different rows hold it."""
    found = None
    for name, df in tables.items():
        columns = [f for f in df.schema.fields if isinstance(f.dataType, COMPARED_TYPES)]
        if not columns:
            continue
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("kind"), F.col(f"`{f.name}`").cast("string").alias("value")) for f in columns])
        part = df.select(F.lit(name).alias("table_name"), _row_hash(df).alias("row"), F.inline(cells))
        found = part if found is None else found.union(part)
    if found is None:
        raise ValueError("no table has a text or whole-number column")
    return found.groupBy("table_name", "column_name", "kind", "value").agg(F.count("*").alias("n"), (F.min("row") != F.max("row")).alias("shared"))


def reference_candidates(tables: dict[str, DataFrame], most_missing: float = 0.1) -> DataFrame:
    """Per column and key column of its type: rows with a value, and those whose value the key lacks.

    A key has no NULL and no value in two different rows; whole repeated rows don't
    matter. At most the share ``most_missing`` of a column's rows may lack their key.
    """
    values = materialize(column_values(tables))
    column = ["table_name", "column_name"]
    columns = materialize(values.groupBy(*column).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("value_rows"), (~F.bool_or(F.col("shared") | F.col("value").isNull())).alias("is_key")))
    values = values.where("value is not null")
    keys = values.join(F.broadcast(columns.where("is_key").select(*column)), column, "left_semi")
    keys = keys.select("kind", "value", F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"))
    met = (
        values.join(keys, ["kind", "value"]).where("table_name != key_table or column_name != key_column")
        .groupBy(*column, "key_table", "key_column").agg(F.sum("n").alias("met"))
    )
    orphans = F.col("value_rows") - F.col("met")
    return met.join(F.broadcast(columns), column).where(orphans <= F.lit(most_missing) * F.col("value_rows")).select(
        *column, "key_table", "key_column", "value_rows", orphans.alias("orphan_rows"))
