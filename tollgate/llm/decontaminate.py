"""Benchmark passages in documents, found by shared q-grams and checked by alignment.

Benchmark items are cut into windows. A text region within ``k`` edits of a window
of ``w`` characters shares at least ``w + 1 - q * (k + 1)`` q-grams with it, on
diagonals at most ``k`` apart (the q-gram lemma). Shared q-grams are counted in
overlapping bands of diagonals; bands that reach the bound are aligned.

Short windows start so closely that every passage of ``PASSAGE`` bytes, about a dozen
words, holds a whole one. Long windows allow more edits in one place. Items too short
for a q-gram are looked up as whole words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.units import Numbers

Q = 12
#: Bytes of an item that are always found where they are quoted, also with as many edits as a short window allows.
PASSAGE = 72
SHORT_WINDOW, WINDOW = 60, 100
#: Bytes between the starts of windows, by their size.
STEPS = {SHORT_WINDOW: PASSAGE - SHORT_WINDOW + 1, WINDOW: 50}
#: Edits allowed per character of a window.
EDITS = 0.06
#: Benchmark text in one index. Larger benchmarks are searched in parts.
INDEX_BYTES = 2 << 20
_BLOCK, _BAND = 1 << 19, 8
#: Shared q-grams held at once. Blocks of text with more are split.
_MOST_SHARED = 1 << 21
#: Texts that repeat with such a period are searched near both ends of the repetition only.
_PERIODS = range(1, 9)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the Q bytes from each position."""
    a = data.astype(np.uint64)
    b = a[:-1] << np.uint64(8) | a[1:]
    c = b[:-2] << np.uint64(16) | b[2:]
    d = c[:-4] << np.uint64(32) | c[4:]
    return tb.mix(d[: len(data) - Q + 1] * _FACTOR + c[8:]) | np.uint64(1)


def _inside_repetition(gram: np.ndarray) -> np.ndarray:
    """Positions deep inside a repeated pattern, such as a line of dashes.

    What matches there matches near an end of the repetition too.
    """
    deep, far = np.zeros(len(gram), bool), 2 * WINDOW
    for period in _PERIODS:
        same = np.concatenate([[0], np.cumsum(gram[period:] == gram[:-period])])
        if len(same) > 2 * far:
            deep[far : far + len(same) - 2 * far] |= same[2 * far :] - same[: -2 * far] == 2 * far
    return deep


def _starts_of(word: bytes, data: bytes) -> list[int]:
    """Where ``word`` stands in ``data`` between other characters than letters and digits."""
    out, at = [], data.find(word)
    while at >= 0:
        around = data[max(0, at - 1) : at] + data[at + len(word) : at + len(word) + 1]
        if not any(c > 127 or chr(c).isalnum() for c in around):
            out.append(at)
        at = data.find(word, at + 1)
    return out


def normal(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, and white space as blanks."""
    return np.where(tb.WHITE[data], np.uint8(32), tb.folded(data))


def edits_within(window: bytes, region: bytes, most: int) -> int | None:
    """Fewest edits that turn ``window`` into some part of ``region``, if at most ``most``.

    Row ``i`` of the alignment only needs cells near the diagonals that the region spans.
    """
    if window in region:
        return 0
    text = np.frombuffer(region, np.uint8)
    row = np.zeros(len(text) + 1, np.int32)
    steps = np.arange(len(text) + 1, dtype=np.int32)
    for i, letter in enumerate(window):
        new = np.empty_like(row)
        new[0] = i + 1
        new[1:] = np.minimum(row[:-1] + (text != letter), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    return int(row.min()) if row.min() <= most else None


class WindowIndex:
    """Q-grams of benchmark windows, for search in many texts at once."""

    def __init__(self, items: list[tuple]):
        self.items, self.windows, grams, owners, places = [], [], [], [], []
        self.words: dict[int, dict[bytes, list]] = {}
        for item, text in items:
            data = normal(np.frombuffer((text or "").strip().encode(), np.uint8))
            if len(data) < Q:
                if len(data):
                    self.words.setdefault(len(data), {}).setdefault(data.tobytes(), []).append(item)
                continue
            spans = set()
            for size, step in STEPS.items():
                last = max(0, len(data) - size)
                spans |= {(at, min(at + size, len(data))) for at in (*range(0, last, step), last)}
            for at, end in sorted(spans):
                part = data[at:end]
                grams.append(_grams(part))
                owners.append(np.full(len(grams[-1]), len(self.windows)))
                places.append(np.arange(len(grams[-1])))
                self.items.append(item)
                self.windows.append(part.tobytes())
        size = np.array([len(w) for w in self.windows], np.int64)
        # Short windows allow as many edits as still leave a q-gram in common.
        self.edits = np.minimum((EDITS * size).astype(np.int64), size // Q - 1)
        self.least = size + 1 - Q * (self.edits + 1)
        gram = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        keys, self.first, self.n = np.unique(gram[order], return_index=True, return_counts=True)
        self.owner = np.concatenate(owners)[order] if grams else np.zeros(0, np.int64)
        self.place = np.concatenate(places)[order] if grams else np.zeros(0, np.int64)
        self.table = Numbers(1 << max(4, (2 * len(keys)).bit_length()))
        self.table.add(keys, np.arange(len(keys), dtype=np.int32))
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[keys >> np.uint64(43)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Best match by text and window: edits, and first and last byte of the region aligned."""
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        if not self.windows:
            return found
        blocks = [(at, _BLOCK) for at in range(0, len(data), _BLOCK)]
        while blocks:
            at, length = blocks.pop()
            part = normal(data[at : at + length + 2 * WINDOW])
            if len(part) < Q:
                continue
            gram = _grams(part)
            hit = np.flatnonzero(self.maybe[gram >> np.uint64(43)] & ~_inside_repetition(gram))
            number = self.table.find(gram[hit])
            hit, number = hit[number >= 0], number[number >= 0]
            n = self.n[number]
            if n.sum() > _MOST_SHARED and length > 4 * WINDOW:
                blocks += [(at, length // 2), (at + length // 2, length - length // 2)]
                continue
            each = np.repeat(self.first[number] - np.cumsum(n) + n, n) + np.arange(n.sum())
            window, diagonal = self.owner[each], np.repeat(hit, n) - self.place[each] + WINDOW
            band = diagonal // _BAND
            key, count = np.unique(np.concatenate([window << 32 | band + 1, window << 32 | band]), return_counts=True)
            for k in key[count >= self.least[key >> 32]].tolist():
                w, low = k >> 32, ((k & 0xFFFFFFFF) - 1) * _BAND - WINDOW
                edits, text = int(self.edits[w]), self.windows[w]
                middle = min(max(at + low + len(text) // 2 + _BAND, 0), len(data) - 1)
                for doc in {int(np.searchsorted(offsets, p, side="right")) - 1 for p in (middle - len(text) // 4, middle, middle + len(text) // 4) if 0 <= p < len(data)}:
                    a = max(at + low - edits, int(offsets[doc]))
                    b = min(at + low + 2 * _BAND + len(text) + edits, int(offsets[doc + 1]))
                    best = found.get((doc, w))
                    if b - a < len(text) - edits or best and best[0] == 0:
                        continue
                    cost = edits_within(text, normal(data[a:b]).tobytes(), edits)
                    if cost is not None and (best is None or cost < best[0]):
                        found[doc, w] = cost, a - int(offsets[doc]), b - int(offsets[doc])
        return found

    def search_words(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple, tuple[int, int, int]]:
        """First place of each item that is shorter than a q-gram, by text and item."""
        found: dict[tuple, tuple[int, int, int]] = {}
        if not self.words:
            return found
        plain = normal(data)
        for length, words in self.words.items():
            if len(plain) < length:
                continue
            # A number for the bytes from each position picks the few places worth comparing.
            number = lambda b: sum((b[k : len(b) - length + k + 1].astype(np.uint64) * _FACTOR ** np.uint64(k + 1) for k in range(length)), np.uint64(0))
            wanted = np.unique(np.concatenate([number(np.frombuffer(w, np.uint8)) for w in words]))
            for at in np.flatnonzero(np.isin(number(plain), wanted)).tolist():
                doc = int(np.searchsorted(offsets, at, side="right")) - 1
                a, b = int(offsets[doc]), int(offsets[doc + 1])
                word = plain[at : min(at + length, b)].tobytes()
                if word in words and (doc, words[word][0]) not in found and _starts_of(word, plain[max(a, at - 1) : min(at + length + 1, b)].tobytes()):
                    found |= {(doc, item): (0, at - a, at - a + length) for item in words[word]}
        return found


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row for each document and item.

    Any ``PASSAGE`` bytes of an item are such a passage, and so are shorter items as a whole;
    those of under ``Q`` bytes must stand as whole words.
    Further columns are ignored. Rows that repeat an id count as one document.
    ``edits`` are those of the closest window, ``first_byte`` and ``last_byte`` bound the
    matching region. Null or empty texts and items match nothing. Case and the kind of
    white space don't matter.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and octet_length(trim(text)) > 0")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    names = ["doc_id", "item_id", "edits", "first_byte", "last_byte"]
    out = None
    for part in range(parts):
        index = docs.sparkSession.sparkContext.broadcast(
            [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()])

        def find(batches, index=index):
            windows = WindowIndex(index.value)
            for batch in tb.slices(batches, "text"):
                data, offsets = tb.buffers(tb.column(batch, "text"))
                rows = {}
                for (doc, w), match in windows.search(data, offsets).items():
                    key = doc, windows.items[w]
                    rows[key] = min(rows.get(key, match), match)
                for key, match in windows.search_words(data, offsets).items():
                    rows[key] = min(rows.get(key, match), match)
                if rows:
                    ids = batch.column("doc_id").take(pa.array([d for d, _ in rows]))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([i for _, i in rows]), *(pa.array([m[k] for m in rows.values()], pa.int64()) for k in range(3))], names)

        found = docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kinds[0]}, item_id {kinds[1].simpleString()}, edits long, first_byte long, last_byte long")
        out = found if out is None else out.union(found)
    return out.groupBy("doc_id", "item_id").agg(F.min(F.struct(*names[2:])).alias("m")).select("doc_id", "item_id", "m.*") if parts > 1 else out
