"""Shared tables described by a manifest, read as distributed scans.

A manifest row ``(share_name, schema_name, table_name, location, format)``
publishes a file of the data folder. Recipients address a table with a URL
``<profile>#<share>.<schema>.<table>``; reading it resolves the manifest
entry and returns a lazy Parquet scan, so filters and projections applied by
the recipient reach the file scan instead of a local copy.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.cards import MASK, leaked_numbers, redacted
from tollgate.sources.files import names_in
from tollgate.sources.storage import BatchTable

NAME_COLUMNS = ["share_name", "schema_name", "table_name"]
READABLE_FORMAT = "parquet"


class ShareError(ValueError):
    """A shared table cannot be read; the message names the cause."""


def qualified_name() -> F.Column:
    return F.concat_ws(".", *[F.col(c) for c in NAME_COLUMNS])


def list_tables(manifest: DataFrame, profile: str) -> DataFrame:
    """Each shared table once, with its dotted name and recipient URL."""
    names = manifest.select(*NAME_COLUMNS).distinct()
    return names.select(
        *NAME_COLUMNS,
        qualified_name().alias("qualified_name"),
        F.concat(F.lit(profile), F.lit("#"), qualified_name()).alias("url"),
    )


def parse_url(url: str) -> tuple[str, str, str]:
    """(share, schema, table) of a sharing URL; the names follow the last '#'."""
    if "#" not in url:
        raise ShareError(f"malformed share URL {url!r}: no '#'")
    parts = url.rsplit("#", 1)[1].split(".")
    if len(parts) != 3 or not all(parts):
        raise ShareError(f"malformed share URL {url!r}: expected <share>.<schema>.<table> after '#'")
    return parts[0], parts[1], parts[2]


def data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the files and folders in the data folder."""
    return spark.createDataFrame([(name,) for name in names_in(spark, data_dir)], "location string")


def readable(spark: SparkSession, manifest: DataFrame, data_dir: str) -> DataFrame:
    """Distinct manifest rows that recipients can read: Parquet tables whose file exists."""
    entries = manifest.select(*NAME_COLUMNS, "location", "format").distinct()
    return entries.where(F.col("format") == READABLE_FORMAT).join(data_files(spark, data_dir), "location", "left_semi")


def shared_files(spark: SparkSession, manifest: DataFrame, data_dir: str) -> dict[str, DataFrame]:
    """A scan of each different file behind the readable rows of the manifest, by location."""
    rows = readable(spark, manifest, data_dir).select("location").distinct().collect()
    return {name: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}") for name in sorted(r[0] for r in rows)}


def resolve(manifest: DataFrame, share: str, schema: str, table: str) -> tuple[str, str]:
    """(location, format) of one shared table; errors name why it cannot be read."""
    match = (
        manifest.where(
            (F.col("share_name") == F.lit(share))
            & (F.col("schema_name") == F.lit(schema))
            & (F.col("table_name") == F.lit(table))
        )
        .select("location", "format")
        .distinct()
        .limit(2)
        .collect()
    )
    name = f"{share}.{schema}.{table}"
    if not match:
        raise ShareError(f"unknown shared table {name!r}")
    if len(match) > 1:
        raise ShareError(f"shared table {name!r} has conflicting manifest entries")
    location, fmt = match[0]
    if location is None:
        raise ShareError(f"shared table {name!r} has no location")
    if fmt != READABLE_FORMAT:
        raise ShareError(f"shared table {name!r} has unsupported format {fmt!r}")
    return location, fmt


def read_table(spark: SparkSession, manifest: DataFrame, data_dir: str, url: str) -> DataFrame:
    """A lazy scan of the shared table a URL names."""
    share, schema, table = parse_url(url)
    location, _ = resolve(manifest, share, schema, table)
    path = f"{data_dir.rstrip('/')}/{location}"
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise ShareError(f"shared table {share}.{schema}.{table} names missing file {location!r}") from exc
        raise


def audit(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct manifest rows recipients could not read or that collide, with the first issue."""
    cols = [*NAME_COLUMNS, "location", "format"]
    counted = manifest.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    clashes = (
        manifest.select(qualified_name().alias("_q")).distinct()
        .groupBy(F.lower("_q").alias("_lq")).agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .select("_lq", F.lit(True).alias("_clash"))
    )
    present = files.select(F.col("location").alias("_file"), F.lit(True).alias("_exists"))
    issue = (
        F.when(F.col("_copies") > 1, F.lit("repeated"))
        .when(F.col("location").isNull(), F.lit("no_location"))
        .when(F.col("format") != READABLE_FORMAT, F.lit("unsupported_format"))
        .when(F.col("_exists").isNull(), F.lit("missing_file"))
        .when(F.col("_clash"), F.lit("case_clash"))
    )
    return (
        counted.join(present, counted["location"] == present["_file"], "left")
        .join(clashes, F.lower(qualified_name()) == clashes["_lq"], "left")
        .select(*cols, issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def row_counts(spark: SparkSession, manifest: DataFrame, data_dir: str, profile: str = "") -> DataFrame:
    """Rows each listed shared table would deliver, NULL when its entry cannot be read.

    Counting reads no columns, only what the files say of themselves.
    """
    listed = list_tables(manifest, profile).select(*NAME_COLUMNS, "qualified_name")
    counts = spark.createDataFrame([], "location string, _rows bigint")
    for name, rows in shared_files(spark, manifest, data_dir).items():
        counts = counts.union(rows.agg(F.count("*")).select(F.lit(name), F.col("count(1)")))
    per_entry = readable(spark, manifest, data_dir).join(counts, "location").select(*NAME_COLUMNS, "_rows")
    per_table = per_entry.groupBy(*NAME_COLUMNS).agg(F.max("_rows").alias("_rows"))
    return listed.join(per_table, NAME_COLUMNS, "left").select(
        "qualified_name", F.col("_rows").cast("bigint").alias("row_count")
    )


def card_number_exposure(spark: SparkSession, manifest: DataFrame, data_dir: str) -> DataFrame:
    """Per readable manifest row and text column of its table: rows and different card numbers in clear.

    The columns come from each file's schema, and one scan of a file looks through
    all of them. Only rows with a number leave the scan.
    """
    found = columns = None
    for name, rows in shared_files(spark, manifest, data_dir).items():
        texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
        if not texts:
            continue
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), leaked_numbers(F.col(f"`{c}`")).alias("numbers")) for c in texts])
        hits = rows.select(F.lit(name).alias("location"), F.inline(each)).where(F.size("numbers") > 0)
        listed = spark.createDataFrame([(name, c) for c in texts], "location string, column_name string")
        found, columns = (hits, listed) if found is None else (found.union(hits), columns.union(listed))
    if found is None:
        return spark.createDataFrame([], "qualified_name string, location string, column_name string, exposed_rows bigint, distinct_numbers bigint")
    # A row's first number stands for the row.
    numbers = found.select("location", "column_name", F.posexplode("numbers").alias("place", "number"))
    counts = numbers.groupBy("location", "column_name").agg(
        F.count_if(F.col("place") == 0).alias("exposed_rows"), F.count_distinct("number").alias("distinct_numbers"))
    return (readable(spark, manifest, data_dir).join(columns, "location").join(counts, ["location", "column_name"], "left")
            .select(qualified_name().alias("qualified_name"), "location", "column_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("exposed_rows", "distinct_numbers")]))


CARD_COLUMN = "credit_card_number"


def published_path(root: str, share: str, schema: str, table: str, location: str) -> str:
    """Where the published copy of one manifest row is kept below ``root``."""
    return "/".join([root.rstrip("/"), *(quote(part, safe="") for part in (share, schema, table, location))])


def publish_redacted(spark: SparkSession, manifest: DataFrame, data_dir: str, root: str) -> DataFrame:
    """Write a copy of the table behind each readable manifest row, without card numbers, below ``root``.

    The card column is masked throughout, NULLs included; in other text columns only the
    numbers are. Returns each different text that a replacement produced, with its rows.
    Publishing again replaces the copies; readers of the older ones are not disturbed.
    """
    entries = readable(spark, manifest, data_dir)
    listed = entries.select(*NAME_COLUMNS, "location").collect()
    replaced = spark.createDataFrame([], "location string, column_name string, published_value string")
    for name, rows in shared_files(spark, manifest, data_dir).items():
        clean, changed = {}, []
        for field in rows.schema.fields:
            value = F.col(f"`{field.name}`")
            if field.name == CARD_COLUMN:
                clean[field.name], found = F.lit(MASK), F.lit(True)
            elif isinstance(field.dataType, T.StringType):
                found = F.size(leaked_numbers(value)) > 0
                clean[field.name] = F.when(found, redacted(value)).otherwise(value)
            else:
                continue
            changed.append(F.when(found, F.struct(F.lit(field.name).alias("column_name"), clean[field.name].alias("published_value"))))
        copy = rows.select(*[clean.get(c, F.col(f"`{c}`")).alias(c) for c in rows.columns])
        for entry in listed:
            if entry["location"] == name:
                BatchTable(spark, published_path(root, *entry)).overwrite(copy)
        if changed:
            replaced = replaced.union(rows.select(F.lit(name), F.inline(F.filter(F.array(*changed), lambda x: x.isNotNull()))))
    counts = replaced.groupBy("location", "column_name", "published_value").agg(F.count("*").alias("row_count"))
    return entries.join(counts, "location").select(qualified_name().alias("qualified_name"), "location", "column_name", "published_value", "row_count")
