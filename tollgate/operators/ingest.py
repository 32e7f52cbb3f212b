"""Schema-guarded ingestion of parsed files into a target table.

Each file is judged whole: a file with a blocking schema issue is rejected
and none of its lines are written. Accepted files are appended as one
batch whose id is derived from the set of files in it, and each file's
outcome is recorded in a ledger beside the table. A run that stops after
writing data but before the ledger is re-run with the same pending files,
hence the same batch id, and its partition is replaced rather than added
again; files already in the ledger are skipped. So a file is appended at
most once however often the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators import expectations as ex
from tollgate.sources.storage import BatchTable

# Schema issues that reject a whole file under strict enforcement.
STRICT_REJECTS = ("extra", "missing", "type_mismatch")
# Under schema evolution only a wrong type rejects a file.
EVOLVING_REJECTS = ("type_mismatch",)
OUTCOME_COLUMNS = ["file_name", "outcome", "parsed_rows", "quarantined_rows", "written_rows"]


def file_outcomes(
    lines: DataFrame,
    typed_lines: DataFrame,
    issues: DataFrame,
    reject_issues: tuple[str, ...] = STRICT_REJECTS,
) -> DataFrame:
    """Per file: accepted or rejected, and its parsed, quarantined and written line counts.

    ``typed_lines`` carries a ``reason`` per data line (NULL when it parsed);
    both counts come from one grouped pass over it.
    """
    files = lines.select("file_name").distinct()
    rejected = (
        issues.where(F.col("issue").isin(*reject_issues)).select("file_name").distinct()
        .withColumn("_rejected", F.lit(True))
    )
    counts = typed_lines.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("_p"),
        F.count_if(F.col("reason").isNotNull()).alias("_q"),
    )
    accepted = F.col("_rejected").isNull()
    parsed_rows = F.coalesce("_p", F.lit(0)).cast("bigint")
    return (
        files.join(rejected, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            parsed_rows.alias("parsed_rows"),
            F.coalesce("_q", F.lit(0)).cast("bigint").alias("quarantined_rows"),
            F.when(accepted, parsed_rows).otherwise(F.lit(0)).cast("bigint").alias("written_rows"),
        )
    )


def batch_id_of(files: DataFrame) -> str | None:
    """A deterministic id for a set of file names (order-free), or None for an empty set."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("file_name")).alias("h")
    ).first()
    if not row["n"]:
        return None
    return f"files-{row['n']}-{row['h'] & 0xFFFFFFFFFFFFFFFF:016x}"


def append_files(
    target: BatchTable,
    parsed: DataFrame,
    outcomes: DataFrame,
    columns: list[str],
    merge_schema: bool = False,
    fill_missing: bool = False,
) -> str | None:
    """Append the parsed rows of accepted files not yet ingested; returns the batch id used.

    Rows and file records become visible at once, so a file is appended at most once
    across restarts, overwrites and files that arrive meanwhile.
    """
    seen = target.ingested()
    fresh = outcomes if seen is None else outcomes.join(seen.select("file_name"), "file_name", "left_anti")
    pending = fresh.where(F.col("outcome") == "accepted").select("file_name")
    batch = batch_id_of(fresh.select("file_name"))
    if batch is None:
        return None
    rows = parsed.join(pending, "file_name", "left_semi").select(*columns)
    target.append(rows, batch, merge_schema=merge_schema, fill_missing=fill_missing, ingested=fresh.select(*OUTCOME_COLUMNS))
    return batch


def latest_by_key(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the one greatest in ``order``, carrying ``columns``.

    A grouped max over a struct: partially aggregated before the shuffle, so a
    key re-sent many times costs one value per task, not one row per copy.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in columns]))
    return rows.groupBy(key).agg(best.alias("_best")).select(
        *[(F.col(key) if c == key else F.col(f"_best._v_{c}")).alias(c) for c in columns]
    )


def upsert(target_rows: DataFrame, source_rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Target rows whose key the source lacks, plus the winning source row per key."""
    columns = target_rows.columns
    winners = latest_by_key(source_rows, key, order, columns)
    kept = target_rows.join(source_rows.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def changed_columns(parsed: DataFrame, stored: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Per parsed row whose key is stored: names of compared columns whose value differs.

    Columns absent from a row's file header (``_header``) are skipped; NULL
    against a value differs, two NULLs do not.
    """
    one = stored.dropDuplicates([key]).select(key, *[F.col(c).alias(f"_old_{c}") for c in compared])
    flags = [
        F.when(
            F.array_contains(F.col("_header"), F.lit(c)) & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
            F.lit(c),
        )
        for c in compared
    ]
    return parsed.join(one, key).select(
        "file_name", "line_no", key, F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed_columns")
    )


def folder_verdicts(folders: DataFrame, rows: DataFrame, checks: list[ex.Expectation], most_unexpected: float) -> DataFrame:
    """Per landed folder its rows, the positions of its failed checks and whether it may be published.

    All folders are checked in one grouped pass. A folder without rows fails nothing.
    """
    results = ex.validate(rows, checks, by=["folder"])
    failed = F.when(F.col("unexpected_percent") > F.lit(most_unexpected), F.col("position"))
    judged = results.groupBy("folder").agg(F.max("element_count").alias("_rows"), F.array_sort(F.collect_list(failed)).alias("_failed"))
    failed = F.coalesce("_failed", F.array().cast("array<int>"))
    return folders.join(judged, "folder", "left").select(
        "folder", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"), failed.alias("failed_checks"), (F.size(failed) == 0).alias("published")
    )


def append_folders(target: BatchTable, rows: DataFrame, verdicts: DataFrame, columns: list[str]) -> None:
    """Append all rows of the folders that passed and are not in the target yet.

    Rows and folder records become visible at once, so a folder is added whole or not
    at all, and never twice.
    """
    seen = target.ingested()
    passed = verdicts.where("published").select(F.col("folder").alias("file_name"))
    fresh = passed if seen is None else passed.join(seen.select("file_name"), "file_name", "left_anti")
    batch = batch_id_of(fresh)
    if batch is not None:
        new = rows.join(fresh.withColumnRenamed("file_name", "folder"), "folder", "left_semi")
        target.append(new.select(*columns), batch, ingested=fresh)
