"""Exactly-once sinks for Structured Streaming through ``foreachBatch``.

Every micro-batch is written as its own batch partition of a
:class:`~tollgate.sources.storage.BatchTable`, named by the epoch id. When a
query restarts from its checkpoint and replays an epoch, the replay replaces
that partition instead of adding to it, so each epoch lands exactly once.
Readers then resolve the changelog: the newest epoch's value per key for
update-mode aggregates, or the newest snapshot for complete-mode ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources.storage import BATCH_COLUMN, BatchTable

EPOCH_PREFIX = "epoch-"


def epoch_batch(epoch_id: int) -> str:
    return f"{EPOCH_PREFIX}{epoch_id:012d}"


def changelog_writer(table: BatchTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch as its epoch's partition."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.append_or_create(batch, epoch_batch(epoch_id))

    return write


def latest_per_key(table: BatchTable, keys: list[str]) -> DataFrame:
    """For update-mode changelogs: each key's row from the newest epoch that emitted it."""
    rows = table.read(with_batch=True)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values]))
    return rows.groupBy(*keys).agg(newest.alias("_n")).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in values])


def latest_snapshot(table: BatchTable) -> DataFrame:
    """For complete-mode changelogs: the rows of the newest epoch."""
    rows = table.read(with_batch=True)
    newest = rows.agg(F.max(BATCH_COLUMN)).scalar()
    return rows.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available now, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
