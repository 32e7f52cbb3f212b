"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

An anchor's positives are its best-scoring rows of the same label. For each positive,
the negatives wanted are the best rows of other labels in a window just below its
score. These windows overlap. The positives' scores are therefore taken as upper
limits that split all scores into disjoint slots; every task keeps the best few rows of
each slot, and a window's rows are merged from its own slot and those below it.

Anchors are sent to all tasks in blocks of bounded size, and each block meets every
row in two scans. No pair of rows is ever shuffled, only the best few of each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.store import stored
from tollgate.session import run_path

SCALE = 256
POSITIVES = NEGATIVES = 5
#: Least score of a negative, in per cent of its positive's.
LEAST = 80
BLOCK_ANCHORS = 4096
CHUNK_SCORES = 1 << 20
_HIGHEST = np.iinfo(np.int64).max


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole components floor(SCALE * x), cut or filled up with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[at < width], at[at < width]] = flat[at < width]
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as far as 64 bits hold them."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -_HIGHEST, _HIGHEST).astype(np.int64)


def _best(rows: DataFrame, anchors: pa.Table, upper: np.ndarray, lower: np.ndarray, same: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of each anchor's slots: lower < score <= upper, with the anchor's label or another one."""
    width = int(np.max(anchors["embedding"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), initial=0))
    shared = rows.sparkSession.sparkContext.broadcast((
        anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["embedding"].combine_chunks(), width), upper, lower))

    def combine(batches):
        ids, labels, vectors, most, least = shared.value
        n, slots = most.shape
        best = np.zeros((0, 3), np.int64)  # group (anchor and slot), score, id
        worst = np.full(n * slots, -_HIGHEST), np.full(n * slots, _HIGHEST)
        step = max(1, CHUNK_SCORES // n)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                their, label = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                score = _scores(vectors, _matrix(part.column("embedding"), vectors.shape[1]))
                fits = (labels[:, None] == label) == same
                if same:
                    fits &= ids[:, None] != their
                for s in range(slots):
                    group = np.arange(n) * slots + s
                    floor, last = worst[0][group][:, None], worst[1][group][:, None]
                    i, j = np.nonzero(fits & (score <= most[:, s, None]) & (score > least[:, s, None])
                                      & ((score > floor) | ((score == floor) & (their < last))))
                    if len(i):
                        best = np.concatenate([best, np.stack([group[i], score[i, j], their[j]], 1)])
                best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
                rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
                best, rank = best[rank < keep], rank[rank < keep]
                full = best[rank == keep - 1]
                worst[0][full[:, 0]], worst[1][full[:, 0]] = full[:, 1], full[:, 2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best[:, 0] // slots]), pa.array((best[:, 0] % slots).astype(np.int32)), pa.array(best[:, 1]), pa.array(best[:, 2])],
            ["anchor_id", "slot", "score", "vec_id"])

    found = rows.mapInArrow(combine, "anchor_id long, slot int, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def _limits(ids: np.ndarray, scores: list[list[int]], positives: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each anchor from its positives' scores, best first. Windows of negative scores are empty."""
    upper, lower = np.full((2, len(ids), positives), -_HIGHEST)
    for i, mine in enumerate(scores):
        mine = [s for s in mine if s >= 0]
        if mine:
            upper[i, : len(mine)] = mine
            lower[i, : len(mine)] = [*mine[1:], -(-least * mine[-1] // 100) - 1]
    return upper, lower


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST) -> DataFrame:
    """Negatives of each anchor and positive, best first, with their scores.

    ``vectors`` has vec_id, embedding and label; further columns are ignored. Rows
    without an id, a label or a vector, or with a component that is null or not finite,
    take no part. Equal scores come in order of vec_id. Rows that repeat an id count
    one by one, but an anchor is searched once, by the row with its smallest label. A shorter vector
    counts as filled up with zeros, and scores beyond 64 bits as the largest such number.
    An anchor without positives, or a positive without negatives in its window, gives no row.
    """
    spark = vectors.sparkSession
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    anchors = rows.where(is_anchor).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    anchors = stored(anchors, "anchors")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    path, kind = run_path(spark, "hard-negatives"), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not some.num_rows:
            continue
        ids = some["vec_id"].to_numpy()
        everything = np.full((len(ids), 1), _HIGHEST)
        alike = stored(_best(rows, some, everything, -everything, True, positives), "positives")
        scores = {}
        for r in alike.orderBy("anchor_id", "rank").select("anchor_id", "score").collect():  # at most ``positives`` per anchor of the block
            scores.setdefault(r[0], []).append(r[1])
        upper, lower = _limits(ids, [scores.get(i, []) for i in ids.tolist()], positives, least)
        others = _best(rows, some, upper, lower, False, negatives).select("anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
        # A positive's window takes from its own slot and those below.
        pairs = alike.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(others, "anchor_id")
        pairs = pairs.where(f"slot >= place - 1 and {least} * cast(positive_score as decimal(20)) <= 100 * cast(negative_score as decimal(20))")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
        pairs = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        pairs.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.schema(kind).parquet(path) if blocks else spark.createDataFrame([], kind)
