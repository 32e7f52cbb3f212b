"""Typed rows from raw CSV files stored one physical line per row.

Each file's first line is its header; data lines are matched to their
header by file name with an equi-join, split on commas outside double
quotes, and converted column by column with fixed types (no inference
pass). Header names are trimmed and lower-cased and matched by name, so
files may order columns differently. Lines that cannot be parsed are kept
apart with the first reason: ``field_count``, ``bad_date`` or ``bad_number``.
Everything is a Spark SQL expression, so parsing runs in whole-stage codegen
and scales with the number of lines, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import materialize

# One field after its comma: all in double quotes, or up to the next comma.
FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
# Accepted date spellings: ISO and US month/day/year.
ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd")
US_DATE = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy")

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("date_transaction", T.DateType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("funded_amount", T.DoubleType()),
        T.StructField("paid_amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("rogue_column", T.StringType()),
    ]
)


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Fields of one CSV line; a field wrapped in double quotes loses its quotes."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1),
        lambda f: F.when(f.rlike(r'^"[^"]*"\z'), F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f),
    )


def header_names(line: Column) -> Column:
    return F.transform(split_fields(line), lambda f: F.lower(F.trim(f)))


def parse_date(text: Column) -> Column:
    return F.coalesce(
        F.when(text.rlike(ISO_DATE[0]), F.try_to_date(text, ISO_DATE[1])),
        F.when(text.rlike(US_DATE[0]), F.try_to_date(text, US_DATE[1])),
    )


def is_iso_date(text: Column) -> Column:
    return text.rlike(ISO_DATE[0]) & F.try_to_date(text, ISO_DATE[1]).isNotNull()


def _field(name: str) -> Column:
    """The raw text of column ``name`` on this line; NULL when absent from the header or empty."""
    pos = F.array_position(F.col("_header"), F.lit(name))
    raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
    return F.when(raw != "", raw)


def _raw_name(name: str) -> str:
    return f"_raw_{name}"


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header_names(strip_cr(F.col("line"))).alias("_header")
    ).dropDuplicates(["file_name"])


def split_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header, split into fields.

    Returns file_name, line_no, line (unchanged), ``_header`` and ``_fields``;
    header lines and lines that are empty after removing a trailing CR are dropped.
    ``headers`` are the files' first lines, where they are at hand.
    """
    cleaned = lines.withColumn("_clean", strip_cr(F.col("line")))
    headers = _headers(lines if headers is None else headers)
    data = cleaned.where((F.col("line_no") > 1) & (F.col("_clean") != ""))
    return data.join(headers, "file_name").select(
        "file_name", "line_no", "line", "_header", split_fields(F.col("_clean")).alias("_fields")
    )


def typed(split: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Every split line with typed columns and ``reason`` (NULL for good lines).

    Raw field texts are looked up in one projection and typed in the next,
    so each lookup runs once per line rather than once per use.
    """
    raw = split.select(
        "file_name", "line_no", "line", "_header", "_fields",
        *[_field(f.name).alias(_raw_name(f.name)) for f in schema.fields],
    )
    values = []
    bad_date = F.lit(False)
    bad_number = F.lit(False)
    for f in schema.fields:
        text = F.col(_raw_name(f.name))
        if isinstance(f.dataType, T.DateType):
            v = parse_date(text)
            bad_date = bad_date | (text.isNotNull() & v.isNull())
        elif isinstance(f.dataType, T.StringType):
            v = text
        else:
            v = F.when(text.rlike(NUMBER), text.try_cast(f.dataType))
            bad_number = bad_number | (text.isNotNull() & v.isNull())
        values.append(v.alias(f.name))
    reason = (
        F.when(F.size("_fields") != F.size("_header"), F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    return raw.select(
        "file_name", "line_no", "line", "_header", "_fields", *values, reason.alias("reason")
    )


def typed_lines(lines: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Split and typed lines, computed once into a reliable checkpoint, for jobs that use them several times."""
    return materialize(typed(split_lines(lines), schema))


def typed_in_place(lines: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """Split and typed lines as part of the query that reads them, without a stored copy.

    A filter on ``reason`` pushed below the typing would split a line anew for
    each field. Filters stay above ``inline``, so each line is split once.
    """
    rows = typed(split_lines(lines), schema)
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def parse(lines: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) of raw CSV lines."""
    return parsed_and_quarantined(typed_in_place(lines, schema), schema)


def parsed_and_quarantined(t: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into parsed rows and quarantined lines with their reason."""
    good = t.where(F.col("reason").isNull()).select("file_name", "line_no", *schema.fieldNames())
    bad = t.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def file_schema_issues(lines: DataFrame, target: T.StructType, split: DataFrame | None = None) -> DataFrame:
    """Per file and column: extra, missing, or a date column with values that are not ISO dates.

    Missing and extra columns come from set differences of each file's header
    with the target's column list, so no file-by-column grid is built.
    """
    type_names = {f.name: f.dataType.simpleString().upper() for f in target.fields}
    target_names = F.array(*[F.lit(n) for n in type_names])
    target_types = F.create_map(*[x for n, t in type_names.items() for x in (F.lit(n), F.lit(t))])
    headers = _headers(lines)
    extra = headers.select(
        "file_name", F.explode(F.array_except("_header", target_names)).alias("column_name")
    ).select("file_name", "column_name", F.lit("extra").alias("issue"),
             F.lit(None).cast("string").alias("target_type"), F.lit("STRING").alias("batch_type"))
    missing = headers.select(
        "file_name", F.explode(F.array_except(target_names, "_header")).alias("column_name")
    ).select("file_name", "column_name", F.lit("missing").alias("issue"),
             F.element_at(target_types, F.col("column_name")).alias("target_type"),
             F.lit(None).cast("string").alias("batch_type"))
    dates = [f.name for f in target.fields if isinstance(f.dataType, T.DateType)]
    out = extra.unionByName(missing)
    if dates:
        split = (split if split is not None else split_lines(lines)).where(
            F.size("_fields") == F.size("_header")
        )
        for d in dates:
            raw = _field(d)
            wrong = (
                split.where(raw.isNotNull() & ~is_iso_date(raw))
                .select("file_name").distinct()
                .select("file_name", F.lit(d).alias("column_name"), F.lit("type_mismatch").alias("issue"),
                        F.lit(type_names[d]).alias("target_type"), F.lit("STRING").alias("batch_type"))
            )
            out = out.unionByName(wrong)
    return out
