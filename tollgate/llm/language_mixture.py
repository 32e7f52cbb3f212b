"""Languages of documents, as mixtures fitted by expectation-maximisation.

Each word has a likelihood in every language, from its character sequences. A
document's words are taken as drawn from a mixture of languages, whose shares are
estimated by expectation-maximisation. Sets of languages are compared by likelihood
less a penalty for each language, so that a few odd words don't add one.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.units import kept_units

BUCKETS = 1 << 16
ROUNDS = 6
UNKNOWN = "und"


def _buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte sequences of each word with a blank around it, and each word's first."""
    n = ends - starts
    at = np.concatenate([[0], np.cumsum(n)])
    place = np.repeat(starts - at[:-1], n) + np.arange(at[-1])
    text = tb.folded(data[place]).astype(np.uint32)
    before, after = np.full(len(text), 32, np.uint32), np.full(len(text), 32, np.uint32)
    before[1:], after[:-1] = text[:-1], text[1:]
    before[at[:-1]], after[at[1:] - 1] = 32, 32
    return ((before << 16 | text << 8 | after) * np.uint32(0x9E3779B1)) >> np.uint32(16), at


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in each, from all texts with a language."""

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in tb.slices(batches, "text", 1 << 20):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            starts, ends, first = tb.words(data, offsets)
            languages = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(languages)), np.diff(first))
            for language in set(languages):
                mine = (languages == language)[owner]
                sums[language] = sums.get(language, 0) + np.bincount(_buckets(data, starts[mine], ends[mine])[0], minlength=BUCKETS)
        for language, n in sums.items():
            full = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(full), pa.string()), tb.int64(full), tb.int64(n[full])], ["lang", "bucket", "n"])

    rows = docs.select("lang", "text").where("lang is not null").mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(names), BUCKETS), 0.1)
    row = np.array([names.index(x) for x in rows["lang"].to_pylist()], np.int64)
    counts[row, rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def shares(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text by expectation-maximisation, and the log-likelihood.

    ``likely`` has the likelihood of each word (row) in each language; every text has a word.
    """
    share = allowed / allowed.sum(1, keepdims=True)
    n = np.diff(first)
    for _ in range(ROUNDS):
        part = likely * np.repeat(share, n, 0)
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, first[:-1], 0) / n[:, None]
        share = np.where(allowed, np.maximum(share, 1e-9), 0).astype(np.float32)
        share /= share.sum(1, keepdims=True)
    return share, np.add.reduceat(np.log((likely * np.repeat(share, n, 0)).sum(1)), first[:-1])


def mixtures(likely: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the set of languages that explains each text best for its size."""
    n, languages = np.diff(first), likely.shape[1]
    share, _ = shares(likely, first, np.ones((len(n), languages), np.float32))
    rank = np.argsort(np.argsort(-share, 1, kind="stable"), 1)
    best, top = share, np.full(len(n), -np.inf)
    for k in range(1, languages + 1):
        penalty = 0.5 * k * np.log(n + 1)
        # No word is likelier than 1, so a set whose penalty alone outweighs the best fit can't win, nor can a larger one.
        more = -penalty > top
        if not more.any():
            break
        found, fit = shares(likely[np.repeat(more, n)], np.concatenate([[0], np.cumsum(n[more])]), (rank[more] < k).astype(np.float32))
        fit = fit - penalty[more]
        better = fit > top[more]
        row = np.flatnonzero(more)[better]
        best[row], top[row] = found[better], fit[better]
    return best


def identified(docs: DataFrame) -> DataFrame:
    """Main language of each text and its share; ``languages`` has the shares of all in the text.

    Languages are learned from rows with one, but for those whose id's checksum is
    divisible by five. Null texts and texts without a letter are ``und`` with score 0.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    names, table = train(docs.where(~held_out))
    model, name = docs.sparkSession.sparkContext.broadcast(table), uuid.uuid4().hex

    def values(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [t.encode() for t in texts]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        bucket, at = _buckets(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        log = np.add.reduceat(model.value.T[bucket], at[:-1], 0)
        log -= log.max(1, keepdims=True)
        return np.exp(np.maximum(log, -30)).ravel(), np.full(len(raw), len(names), np.int32)

    def run(batches):
        for batch in tb.slices(batches, "text"):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            starts, ends, first = tb.words(data, offsets)
            known = np.flatnonzero(batch.column("has_letter").to_numpy(zero_copy_only=False) & (np.diff(first) > 0)) if names else np.zeros(0, np.int64)
            predicted, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            found = [[] for _ in range(batch.num_rows)]
            if len(known):
                words = kept_units(("language", name), lambda: values, 1 << 19, np.float32)
                mine = np.zeros(batch.num_rows, bool)
                mine[known] = True
                keep = np.repeat(mine, np.diff(first))
                likely = words.gather(words.numbers(data, starts[keep], ends[keep])).reshape(-1, len(names))
                share = mixtures(likely, np.concatenate([[0], np.cumsum(np.diff(first)[known])]))
                main = share.argmax(1)
                predicted[known], score[known] = np.array(names, object)[main], np.minimum(1, share[np.arange(len(main)), main])
                for row, column in zip(*np.nonzero(share > 1e-3), strict=True):
                    found[known[row]].append({"lang": names[column], "share": float(share[row, column])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(predicted, pa.string()), pa.array(score), pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["doc_id", "held_out", "lang_pred", "score", "languages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double, languages array<struct<lang: string, share: double>>")
