"""Token ids of a corpus in grammar-compressed files that can be read at any position.

Texts are encoded in order of their ids and stored in blocks. In each block,
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again (Re-Pair). A block keeps the rules, the lengths that symbols expand to, and
the shortened sequence, so that any range of ids can be decoded by itself. Blocks
are rows of a Parquet table, which Spark commits as a whole on any file system.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.units import library_units, unit_starts

BLOCK_IDS = 1 << 20
END_ID = 0
#: Pairs replaced in one round, and how often a pair must occur. Rounds end when one shortens the sequence by less than LEAST_GAIN.
PAIRS, LEAST_PAIRS, LEAST_GAIN = 1024, 64, 0.05

BLOCK_SCHEMA = "shard int, block int, n_ids long, doc_ids array<long>, ends array<long>, first_symbol int, rules binary, rounds array<int>, symbols binary"


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space outside ASCII may stand before a position."""
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    return (second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | ((third >= 0xE1) & (third <= 0xE3))


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Shortened sequence, rules (pairs of symbols, numbered from ``first_symbol``), and rules after each round.

    In a round no replaced pair ends with a symbol that starts another, so that
    occurrences can't overlap and all are replaced at once.
    """
    seq, rules, rounds = ids.astype(np.int64), np.zeros((0, 2), np.int64), []
    gain = 1.0
    while gain >= LEAST_GAIN and len(seq) > 1:
        pair = seq[:-1] << 20 | seq[1:]
        bucket = (pair * 0x9E3779B1 >> 13) & 0xFFFFF
        often = np.bincount(bucket, minlength=1 << 20) >= LEAST_PAIRS
        found, n = np.unique(pair[often[bucket]], return_counts=True)
        best = np.flatnonzero(n >= LEAST_PAIRS)
        best = best[np.argsort(-n[best], kind="stable")][: 4 * PAIRS]
        starts, ends, chosen = set(), set(), []
        for p in found[best].tolist():
            a, b = p >> 20, p & 0xFFFFF
            if a != b and a not in ends and b not in starts:
                starts.add(a)
                ends.add(b)
                chosen.append(p)
                if len(chosen) == PAIRS:
                    break
        if not chosen:
            break
        chosen = np.sort(np.array(chosen))
        may = np.zeros(1 << 20, bool)
        may[(chosen * 0x9E3779B1 >> 13) & 0xFFFFF] = True
        at = np.flatnonzero(may[bucket])
        i = np.minimum(np.searchsorted(chosen, pair[at]), len(chosen) - 1)
        real = chosen[i] == pair[at]
        at, i = at[real], i[real]
        seq[at] = first_symbol + len(rules) + i
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        gain = 1 - keep.mean()
        seq = seq[keep]
        rules = np.concatenate([rules, np.stack([chosen >> 20, chosen & 0xFFFFF], 1)])
        rounds.append(len(rules))
    return seq, rules, rounds


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Ids that each symbol stands for, by symbol."""
    n = np.ones(first_symbol + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        n[first_symbol + k] = n[a] + n[b]
    return n


def expand(seq: np.ndarray, rules: np.ndarray, rounds: list[int], first_symbol: int) -> np.ndarray:
    """The ids of a sequence of symbols, undoing one round after another."""
    for start in reversed([0, *rounds[:-1]] if rounds else []):
        made = seq >= first_symbol + start
        at = np.cumsum(made) - made + np.arange(len(seq))
        out = np.empty(len(seq) + int(made.sum()), np.int64)
        rule = rules[seq[made] - first_symbol]
        out[at[~made]], out[at[made]], out[at[made] + 1] = seq[~made], rule[:, 0], rule[:, 1]
        seq = out
    return seq


def _packed(values: np.ndarray) -> bytes:
    """Two bytes a symbol where all fit, else four; the first byte tells which."""
    small = not len(values) or values.max() < 1 << 16
    return (b"\x02" if small else b"\x04") + values.astype("<u2" if small else "<u4").tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if raw[0] == 2 else "<u4", offset=1).astype(np.int64)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, shards: int | None = None) -> None:
    """Encode texts in ascending order of ``doc_id`` and write them, each with an end id.

    Null texts count as empty. ``tokenizer`` is the path of a byte-level tokenizers file.
    """

    def blocks(batches):
        from pyspark import TaskContext

        table, shard, number = library_units(tokenizer), TaskContext.get().partitionId(), 0
        held, doc_ids, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            first = max(1 << 15, int(ids.max()) + 1)
            seq, rules, rounds = compress(ids, first)
            row = {"shard": shard, "block": number, "n_ids": len(ids), "doc_ids": [i for x in doc_ids for i in x.to_pylist()], "ends": np.cumsum(np.concatenate(lengths)),
                   "first_symbol": first, "rules": _packed(rules.ravel()), "rounds": rounds, "symbols": _packed(seq)}
            return pa.RecordBatch.from_pylist([row], kind)

        for batch in tb.slices(batches, "text"):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            starts = unit_starts(data, offsets, tb.WHITE, _after_wide_space)
            first = np.searchsorted(starts, offsets)
            units = table.numbers(data, starts, np.append(starts[1:], len(data))[: len(starts)])
            n = np.concatenate([[0], np.cumsum(table.n[units].astype(np.int64))])
            ends = n[first[1:]]
            held.append(np.insert(table.gather(units), ends, END_ID))
            doc_ids.append(batch.column("doc_id"))
            lengths.append(np.diff(ends, prepend=0) + 1)
            size += len(held[-1])
            if size >= BLOCK_IDS:
                yield block()
                held, doc_ids, lengths, size, number = [], [], [], 0, number + 1
        if size:
            yield block()

    kind = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                      ("first_symbol", pa.int32()), ("rules", pa.binary()), ("rounds", pa.list_(pa.int32())), ("symbols", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")
    rows.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_ids(block, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of one block; only the symbols that cover them are expanded."""
    seq, rules, first = _unpacked(block["symbols"]), _unpacked(block["rules"]).reshape(-1, 2), block["first_symbol"]
    if start == 0 and end is None:
        return expand(seq, rules, list(block["rounds"]), first)
    ends = np.cumsum(expansion_lengths(rules, first)[seq])
    a = int(np.searchsorted(ends, start, side="right"))
    b = len(seq) if end is None else int(np.searchsorted(ends, end)) + 1
    skip = start - (int(ends[a - 1]) if a else 0)
    ids = expand(seq[a:b], rules, list(block["rounds"]), first)
    return ids[skip : None if end is None else skip + end - start]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: position of its first id, number of ids, and checksum of the ids."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def digest(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = read_ids(row).astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["shard"], np.int32)), pa.array(np.full(n, row["block"], np.int32)), pa.array(row["doc_ids"], pa.int64()), tb.int64(starts), tb.int64(ends - starts), pa.array(crc, pa.int64())],
                    ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])

    docs = files.mapInArrow(digest, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    # One row a shard has its total; shards are as many as Spark partitions.
    from pyspark.sql import Window

    sizes = files.select("shard", "block", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shard_at"))
    blocks = sizes.select("shard", "block", F.coalesce(F.sum("n_ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0)).alias("block_at"))
    return (docs.join(blocks.join(shards, "shard"), ["shard", "block"])
            .select("doc_id", (F.col("shard_at") + F.col("block_at") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
