"""Words and hashes of whole Arrow text columns, computed with numpy.

The functions work on the UTF-8 bytes of many texts at once. ASCII white space
never occurs inside a multi-byte character, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The text column with nulls as empty texts."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffers(column(batch, text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts (with the end)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def folded(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z."""
    return data + ((data - np.uint8(65)) < 26) * np.uint8(32)


def words(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each white-space separated word, and each text's first word (with the end).

    Words are also cut at the positions ``cuts``, which lie after a byte of a word.
    """
    white = WHITE[data]
    inside = ~white
    first, last = inside.copy(), inside.copy()
    first[1:] &= white[:-1]
    last[:-1] &= white[1:]
    full = offsets[:-1] < offsets[1:]
    a, b = offsets[:-1][full], offsets[1:][full] - 1
    first[a], last[b] = inside[a], inside[b]
    if cuts is not None:
        first[cuts] = last[cuts - 1] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(max(n, _BLOCK), base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap.

    A prefix sum of weighted bytes gives the hash of every range at once, block
    by block, so that memory doesn't grow with the length of a text.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        at = starts[i]
        n = int(ends[j - 1] - at)
        up, down = _power(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data[at : at + n] + np.uint8(1)) * up[:n], out=sums[1:])  # no byte weighs nothing; 255 isn't in UTF-8
        s = starts[i:j] - at
        out[i:j] = (sums[ends[i:j] - at] - sums[s]) * down[np.minimum(s, len(down) - 1)]
        i = j
    return mix(out)


def shingles(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs start.

    A text with fewer words has one run, all its words; a text without words none.
    """
    n = len(word)
    counts = np.diff(first)
    total = np.zeros(n, np.uint64)
    powers = _power(size)[0]
    for k in range(min(size, n)):
        total[: n - k] += word[k:] * powers[k]
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    keep = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    out = total[keep]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        out[at[d]] = (word[first[d] : first[d + 1]] * powers[1 : counts[d] + 1]).sum(dtype=np.uint64)
    return mix(out), at


def int64(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of a list column from flat 64-bit values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), int64(values))
