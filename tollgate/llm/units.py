"""Encoding texts through a table of the distinct units they consist of.

Subword tokenizers encode a text unit by unit (a word with the white space before
it), and most units recur. Each distinct unit is encoded once per task and kept in
a hash table of bounded size; the ids of whole texts are then gathered with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from tollgate.llm import textbuf as tb

MOST_UNITS = 1 << 20
#: New units encoded at a time.
BATCH_UNITS = 1 << 14


def unit_starts(data: np.ndarray, offsets: np.ndarray, white: np.ndarray, also_white: Callable, marks: bool = True) -> np.ndarray:
    """Starts of units: a text's start, white space after something else, and with ``marks`` punctuation after a letter.

    ``white`` marks the white-space bytes; ``also_white(data, at)`` tells which
    positions follow another character that may join the white space after it.
    """
    gap = white[data]
    start = gap.copy()
    start[1:] &= ~gap[:-1]
    if len(start):
        start[0] = False
    at = np.flatnonzero(start)
    wide = at[data[at - 1] >= 0x80]
    start[wide[also_white(data, wide)]] = False
    if marks:
        start[mark_starts(data)] = True
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(start)


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LATIN = np.zeros(256, bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False
#: ASCII punctuation that opens a unit after a letter. An apostrophe may belong to the word, and special tokens are written <|so|>.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=>?@[\\]^_`{}~"]] = True


def mark_starts(data: np.ndarray) -> np.ndarray:
    """Positions of punctuation right after a letter, where tokenizers cut a word too."""
    letter = _LETTER[data]
    letter[1:] |= _LATIN[data[1:]] & (data[:-1] == 0xC3)
    return np.flatnonzero(_MARK[data[1:]] & letter[:-1]) + 1


def flat(encoded: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array and their lengths."""
    n = np.fromiter(map(len, encoded), np.int32, len(encoded))
    return np.fromiter((i for ids in encoded for i in ids), np.int32, int(n.sum())), n


class Numbers:
    """A hash table from well-mixed odd keys to numbers, for whole arrays at a time."""

    def __init__(self, room: int):
        self.keys, self.values = np.zeros(room, np.uint64), np.zeros(room, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        found = np.full(len(keys), -1, np.int32)
        left, place = np.arange(len(keys)), (keys >> np.uint64(1)) & mask
        while len(left):
            key = self.keys[place]
            hit = key == keys[left]
            found[left[hit]] = self.values[place[hit]]
            on = ~hit & (key != 0)
            left, place = left[on], (place[on] + np.uint64(1)) & mask
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that aren't in the table."""
        mask = np.uint64(len(self.keys) - 1)
        left, place = np.arange(len(keys)), (keys >> np.uint64(1)) & mask
        while len(left):
            free = np.flatnonzero(self.keys[place] == 0)
            _, one = np.unique(place[free], return_index=True)
            put = free[one]
            self.keys[place[put]], self.values[place[put]] = keys[left[put]], values[left[put]]
            on = np.ones(len(left), bool)
            on[put] = False
            left, place = left[on], (place[on] + np.uint64(1)) & mask


class UnitTable:
    """Ids of encoded units, found by the hash of their bytes.

    ``encode`` gives the ids of a list of units as one array, and their lengths. Other
    values than ids, of type ``kind``, can be kept the same way.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_UNITS, kind: type = np.int32):
        self.encode, self.most, self.kind = encode, most, kind
        self._clear(2 * most)

    def _clear(self, room: int) -> None:
        self.table = Numbers(room)
        self.used = 0
        self.at = np.zeros(1 << 16, np.int64)
        self.n = np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, self.kind)
        self.filled = 0

    def _add(self, h: np.ndarray, ids: np.ndarray, n: np.ndarray) -> None:
        while self.used + len(h) > len(self.at):
            self.at, self.n = np.concatenate([self.at, np.zeros_like(self.at)]), np.concatenate([self.n, np.zeros_like(self.n)])
        while self.filled + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        new = np.arange(self.used, self.used + len(h), dtype=np.int32)
        self.at[new], self.n[new] = self.filled + np.cumsum(n) - n, n
        self.ids[self.filled : self.filled + len(ids)] = ids
        self.used, self.filled = self.used + len(h), self.filled + len(ids)
        self.table.add(h, new)

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each unit, after encoding those not met before."""
        h = tb.hashes(data, starts, ends) | np.uint64(1)
        found = self.table.find(h)
        new = np.flatnonzero(found < 0)
        if len(new):
            keys, first = np.unique(h[new], return_index=True)
            if self.used + len(keys) > self.most:
                new = np.arange(len(h))
                keys, first = np.unique(h, return_index=True)
                self._clear(max(2 * self.most, 1 << (2 * len(keys)).bit_length()))
            raw, at = data.tobytes(), new[first]
            for i in range(0, len(at), BATCH_UNITS):
                some = at[i : i + BATCH_UNITS]
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
                self._add(keys[i : i + BATCH_UNITS], *self.encode(texts))
            found[new] = self.table.find(h[new])
        return found

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of ids of each unit."""
        numbers = self.numbers(data, starts, ends)
        return self.n[numbers].astype(np.int64)

    def gather(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of units, one after another."""
        n = self.n[numbers].astype(np.int64)
        ends = np.cumsum(n)
        return self.ids[np.repeat(self.at[numbers] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]


#: One space at most, then letters only.
_PLAIN = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _encoder(path: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes units with one tokenizers file.

    A plain word is a single piece to the pre-tokenizer, so it goes straight to
    the file's model, which is several times faster; all else takes the full way.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    shown, model = _byte_characters(), tokenizer.model

    def plain(text: str) -> list[int]:
        raw = (text.lower() if lower else text).encode()
        return [t.id for t in model.tokenize(raw.decode("latin-1").translate(shown))]

    def full(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    samples = ["Hello", "straße", "Été", "a", "unbelievably"]
    if [plain(t) for t in samples] != full(samples):
        return lambda texts: flat(full(texts))

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out = [plain(t) if _PLAIN.fullmatch(t) else None for t in texts]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, full([texts[i] for i in rest]), strict=True):
            out[i] = ids
        return flat(out)

    return encode


_open: dict[tuple, UnitTable] = {}


def library_units(path: str) -> UnitTable:
    """The table of this Python worker for one tokenizer file, kept from task to task."""
    return kept_units(("library", path), lambda: _encoder(path))


def kept_units(key: tuple, encode: Callable[[], Callable], most: int = MOST_UNITS, kind: type = np.int32) -> UnitTable:
    """The table of this Python worker for another encoder, made on first use.

    ``key`` starts with what the table is for and the model it belongs to. Tables for
    anything else are dropped, so that a worker never holds those of several jobs.
    """
    if key not in _open:
        for old in [k for k in _open if k[:2] != key[:2]]:
            del _open[old]
        _open[key] = UnitTable(encode(), most, kind)
    return _open[key]


def drop_units() -> None:
    """Free the tables of this Python worker. Workers outlive jobs, so one that needs much memory starts with this."""
    _open.clear()
