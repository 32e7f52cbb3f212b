"""Streaming jobs: running suite results, file ingestion, privilege state, hourly counts, dedup.

Each job reads Parquet files landing in a source folder as a stream and
keeps its progress in a checkpoint folder, so it can be stopped and
started again anywhere: Spark replays the unfinished epoch, and the epoch-
keyed sinks make the replay replace rather than repeat its output.

* :func:`suite_stream` keeps a suite's counts as a global streaming
  aggregate (state holds one row of counters) and snapshots the results.
* :func:`payment_file_stream` parses, checks and appends whole files per
  micro-batch with the same ledger-guarded append as the batch job.
* :func:`grant_state_stream` keeps, per (principal, object, privilege), the
  latest GRANT-or-REVOKE and DENY-or-REVOKE statement by issue time, so
  statements arriving late still apply in issue order.
* :func:`hourly_counts_stream` drops re-delivered ids (no watermark: late
  records are never dropped, so the id state grows with the distinct ids;
  use the RocksDB state store at scale) and updates hourly windows.
* :func:`dedup_stream` writes each id once to a Parquet file sink, whose
  commit log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import expectations as ex
from tollgate.operators import ingest as ig
from tollgate.operators import privileges as pv
from tollgate.sources import csv_lines as cl
from tollgate.sources.storage import BatchTable
from tollgate.streaming.changelog import (
    changelog_writer,
    epoch_batch,
    file_stream,
    latest_per_key,
    latest_snapshot,
    run_until_caught_up,
)

# ---------------------------------------------------------------- suites


def suite_stream(
    spark: SparkSession, source: str, schema, checks: list[ex.Expectation], results: BatchTable,
    checkpoint: str, max_files: int | None = None,
) -> None:
    """Bring a suite's running results up to date with every file landed so far."""
    stream = file_stream(spark, source, schema, max_files)
    ex.check_suite(stream, checks)
    counters = stream.agg(*ex.metric_columns(stream, checks))
    snapshot = counters.select(ex.results_from_metrics(checks))

    def write(batch: DataFrame, epoch_id: int) -> None:
        results.append_or_create(batch, epoch_batch(epoch_id))

    run_until_caught_up(snapshot.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def suite_stream_results(results: BatchTable) -> DataFrame:
    return latest_snapshot(results)


# ---------------------------------------------------------------- payment files


def payment_file_stream(
    spark: SparkSession, source: str, target: BatchTable, quarantine: BatchTable, checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Parse, check and append payment files as they land; each file arrives whole in one batch."""
    lines_schema = "file_name string, line_no int, line string"
    stream = file_stream(spark, source, lines_schema, max_files)
    target_schema = target.schema()
    columns = target_schema.fieldNames()

    def write(batch: DataFrame, epoch_id: int) -> None:
        headers = batch.where(F.col("line_no") == 1).persist()
        typed = cl.typed(cl.split_lines(batch, headers)).persist()
        issues = cl.file_schema_issues(headers, target_schema, split=typed)
        outcomes = ig.file_outcomes(batch, typed, issues, ig.STRICT_REJECTS).persist()
        try:
            good, bad = cl.parsed_and_quarantined(typed)
            # This reads the typed lines once. A first use that reads them twice could type them twice.
            quarantine.append_or_create(bad, epoch_batch(epoch_id))
            ig.append_files(target, good, outcomes, columns)
        finally:
            for kept in (outcomes, typed, headers):
                kept.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


# ---------------------------------------------------------------- privilege statements


GRANT_LOG_SCHEMA = (
    "stmt_id bigint, issued_ts timestamp, action string, privileges array<string>, "
    "object_type string, object_key string, principal string, issued_by string"
)
ENTRY_KEY = ["principal", "object_key", "privilege"]


def grant_state_stream(
    spark: SparkSession, source: str, securables: DataFrame, principals: DataFrame,
    changes: BatchTable, checkpoint: str, max_files: int | None = None,
) -> None:
    """Keep the latest statement per privilege entry as statements arrive, late ones included."""
    log = file_stream(spark, source, GRANT_LOG_SCHEMA, max_files)
    valid = pv.classify(log, securables, principals).where(F.col("reason").isNull())
    latest = pv.latest_actions(pv.statement_privileges(valid))
    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                        checkpoint)


def grant_state(changes: BatchTable) -> DataFrame:
    """Current privilege entries from the changelog of latest statements."""
    rows = changes.read()
    merged = rows.groupBy(*ENTRY_KEY).agg(
        F.first("object_type").alias("object_type"),
        F.max("_grant_side").alias("_grant_side"),
        F.max("_deny_side").alias("_deny_side"),
    )
    return pv.entries_from_latest(merged)


# ---------------------------------------------------------------- hourly counts


def hourly_counts_stream(
    spark: SparkSession, source: str, schema, id_col: str, ts_col: str, key_col: str, value_col: str,
    changes: BatchTable, checkpoint: str, max_files: int | None = None,
) -> None:
    """Per UTC hour of ``ts_col`` and ``key_col``: distinct ids and the sum of their proper values."""
    stream = file_stream(spark, source, schema, max_files)
    value = F.col(value_col)
    proper = F.when(value.isNotNull() & ~F.isnan(value), value)
    counted = (
        stream.dropDuplicates([id_col])
        .groupBy(F.window(ts_col, "1 hour").alias("w"), key_col)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(proper).alias("total"))
        .select(F.col("w.start").alias("window_start"), key_col, "n", "total")
    )
    run_until_caught_up(counted.writeStream.outputMode("update").foreachBatch(changelog_writer(changes)),
                        checkpoint)


def hourly_counts(changes: BatchTable, key_col: str) -> DataFrame:
    return latest_per_key(changes, ["window_start", key_col])


# ---------------------------------------------------------------- dedup


def dedup_stream(
    spark: SparkSession, source: str, schema, id_col: str, sink: str, checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Write each id's row once to a Parquet sink, whatever the repeats and lateness."""
    stream = file_stream(spark, source, schema, max_files)
    writer = stream.dropDuplicates([id_col]).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_until_caught_up(writer, checkpoint)
