"""Token counts of whole texts, huge ones in overlapping windows.

A text longer than a window is encoded in windows that overlap. A window's first
and last words may be cut, so two neighbours are joined where both have the start
of a word after white space, or of punctuation after a letter: the tokenizer cuts
texts there, hence both agree from there on. Where an overlap has no such place, it is widened until it has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollgate.llm import textbuf as tb
from tollgate.llm.units import UnitTable, library_units, mark_starts

WINDOW_BYTES, OVERLAP_BYTES = 1 << 16, 1 << 8
TOKEN_LIMIT = 2048


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, with punctuation after letters apart."""
    return tb.words(data, offsets, mark_starts(data))


def _encoded(table: UnitTable, data: np.ndarray, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the words between two bytes, and each word's tokens."""
    part = data[a:b]
    starts, ends, _ = _units(part, np.array([0, len(part)]))
    return starts + a, table.counts(part, starts, ends)


def _whole(data: np.ndarray, at: int) -> int:
    """The next start of a character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def count_in_windows(table: UnitTable, data: np.ndarray, window: int = WINDOW_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Tokens of one long text."""
    total, a, b = 0, 0, _whole(data, window)
    starts, n = _encoded(table, data, a, b)
    counted_from = 0  # in this window, words before it belong to the one before
    while b < len(data):
        wide = overlap
        while True:
            to = _whole(data, max(0, b - wide))
            end = _whole(data, min(len(data), b + window))
            next_starts, next_n = _encoded(table, data, to, end)
            common = np.intersect1d(starts[starts >= counted_from], next_starts[next_starts > to])
            if len(common) or to <= max(a, counted_from):
                break
            wide *= 2
        if not len(common):  # one word fills the window: take it whole
            b = end
            starts, n = _encoded(table, data, a, b)
            continue
        splice = common[0]
        total += int(n[(starts >= counted_from) & (starts < splice)].sum())
        a, b, starts, n, counted_from = to, end, next_starts, next_n, splice
    return total + int(n[starts >= counted_from].sum())


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a tokenizers file whose pre-tokenizer drops white
    space. Null and empty texts have no tokens; other columns are left out.
    """

    def count(batches):
        table = library_units(tokenizer)
        for batch in tb.slices(batches, "text"):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            size = np.diff(offsets)
            if len(size) == 1 and size[0] > WINDOW_BYTES:
                n = np.array([count_in_windows(table, data)])
            else:
                long = np.flatnonzero(size > WINDOW_BYTES)
                starts, ends, first = _units(data, offsets)
                short = np.ones(len(starts), bool)
                for d in long:
                    short[first[d] : first[d + 1]] = False
                each = np.zeros(len(starts), np.int64)
                each[short] = table.counts(data, starts[short], ends[short])
                sums = np.concatenate([[0], np.cumsum(each)])
                n = sums[first[1:]] - sums[first[:-1]]
                for d in long:
                    n[d] = count_in_windows(table, data[offsets[d] : offsets[d + 1]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tb.int64(size), tb.int64(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
