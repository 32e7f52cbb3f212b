"""SentencePiece encoding and decoding by a weighted transducer.

The transducer is compiled from a model file: its normaliser writes white space as
a visible mark, its arcs read one piece each, and characters without a piece go
through byte arcs. A pair-merging model never leaves two neighbouring pieces that
it would merge otherwise, so an arc costs nothing after a piece it may follow and
is infinitely dear after any other. Composed with an input, exactly one path is
finite; the shortest-path search over the tropical semiring finds it left to right.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollgate.llm import textbuf as tb
from tollgate.llm.units import Numbers, UnitTable, flat, kept_units, unit_starts

MARK = "▁"
_SPACE = np.zeros(256, bool)
_SPACE[32] = True
MOST_PAIRS = 1 << 20
#: Units up to this many characters are composed together, longer ones by themselves.
SHORT_UNIT = 48
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceTransducer:
    """Arcs of one model file; encodes a unit that starts with its white space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        self.output: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            text = piece.replace(MARK, " ").encode()
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value], text = i, bytes([value])
            elif model.is_control(i) or model.is_unknown(i):
                text = b""
            else:
                self.pieces[piece], self.scores[piece] = i, model.get_score(i)
            self.output.append(text)
        self.longest = max(map(len, self.pieces))
        self.follows: dict[tuple[str, str], bool] = {}
        self.names = {i: piece for piece, i in self.pieces.items()}
        code, lengths = self._characters(list(self.pieces))
        at = np.cumsum(lengths) - lengths
        key = np.zeros(len(lengths), np.uint64)
        for k in range(self.longest):
            more = lengths > k
            key[more] = (key[more] + code[at[more] + k]) * _STEP
        self.arcs = Numbers(1 << 18)
        self.arcs.add(tb.mix(key) | np.uint64(1), np.fromiter(self.pieces.values(), np.int32))
        self.pairs, self.known = Numbers(2 * MOST_PAIRS), 0

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the model's own definition: merge the best neighbours, leftmost first."""
        parts = list(text)
        while True:
            scores = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scores:
                return parts
            _, i = min(scores)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether the arc is free after another; ``before`` is empty at the start."""
        known = self.follows.get((before, piece))
        if known is None:
            if len(self.follows) >= MOST_PAIRS:
                self.follows.clear()
            known = self.follows[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def path(self, text: str) -> list[str]:
        """Pieces on the one finite path."""
        pieces, follows, longest = self.pieces, self.follows, self.longest
        last = [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                piece = text[start:end]
                if piece in pieces or start == end - 1:
                    free = follows.get((last[start], piece))
                    if free or free is None and self.may_follow(last[start], piece):
                        last.append(piece)
                        break
            else:
                return self.merged(text)  # only where pieces tie in score
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _ids(self, text: str) -> list[int]:
        ids = []
        for piece in self.path(text):
            i = self.pieces.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if i is None else [i]
        return ids

    @staticmethod
    def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Code points of all texts, counted from 1 so that none weighs nothing in a hash, and the texts' lengths."""
        return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1), np.fromiter(map(len, texts), np.int64, len(texts))

    def _free(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``may_follow`` for arrays of ids; 0 stands for the start."""
        key = tb.mix(before.astype(np.uint64) << np.uint64(32) | piece.astype(np.uint64)) | np.uint64(1)
        found = self.pairs.find(key)
        new = np.flatnonzero(found < 0)
        if len(new):
            keys, first = np.unique(key[new], return_index=True)
            if self.known + len(keys) > MOST_PAIRS:
                self.pairs, self.known = Numbers(2 * max(MOST_PAIRS, 1 << len(keys).bit_length())), 0
            at = new[first]
            free = [self.merged(self.names.get(a, "") + self.names[b]) == ([self.names[a], self.names[b]] if a else [self.names[b]]) for a, b in zip(before[at].tolist(), piece[at].tolist(), strict=True)]
            self.pairs.add(keys, np.array(free, np.int32))
            self.known += len(keys)
            found[new] = np.array(free, np.int32)[np.searchsorted(keys, key[new])]
        return found == 1

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units as one array, and their lengths.

        Short units are composed with the transducer side by side, one position
        at a time. Those with characters that no piece reads go one by one.
        """
        texts = [t.replace(" ", MARK) for t in texts]
        code, n = self._characters([t if len(t) <= SHORT_UNIT else "" for t in texts])
        first = np.cumsum(n) - n
        place = np.arange(len(code)) - np.repeat(first, n)
        left = np.repeat(n, n) - place
        key = np.zeros(len(code), np.uint64)
        starts, ends, arcs = [], [], []
        for k in range(min(self.longest, SHORT_UNIT)):
            at = np.flatnonzero(left > k)
            key[at] = (key[at] + code[at + k]) * _STEP
            found = self.arcs.find(tb.mix(key[at]) | np.uint64(1))
            hit = found >= 0
            starts.append(at[hit])
            ends.append(at[hit] + k)
            arcs.append(found[hit])
        start, end, arc = np.concatenate(starts), np.concatenate(ends), np.concatenate(arcs)
        order = np.argsort(place[end], kind="stable")
        start, end, arc = start[order], end[order], arc[order]
        steps = np.searchsorted(place[end], np.arange(SHORT_UNIT + 1))
        last, back = np.zeros(len(code), np.int32), np.zeros(len(code), np.int64)
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            s, e, i = start[a:b], end[a:b], arc[a:b]
            before = np.where(place[s] > 0, last[s - 1], 0)
            ok = np.flatnonzero((place[s] == 0) | (before > 0))
            ok = ok[self._free(before[ok], i[ok])]
            last[e[ok]], back[e[ok]] = i[ok], s[ok]
        on = np.zeros(len(code), bool)
        at = (first + n - 1)[n > 0]
        failed = np.zeros(len(texts), bool)
        unit = np.repeat(np.arange(len(texts)), n)
        while len(at):
            failed[unit[at[last[at] == 0]]] = True
            at = at[last[at] > 0]
            on[at] = True
            at = back[at]
            at = at[place[at] > 0] - 1
        failed |= n == 0
        counts = np.bincount(unit[on], minlength=len(texts))
        ids = last[on]
        alone = np.flatnonzero(failed)
        if len(alone):
            parts, sizes = flat([self._ids(texts[u]) for u in alone.tolist()])
            keep = ~failed[unit[on]]
            ids, owner = np.concatenate([ids[keep], parts]), np.concatenate([unit[on][keep], np.repeat(alone, sizes)])
            ids = ids[np.argsort(owner, kind="stable")]
            counts[alone] = sizes
        return ids, counts


def _after_mark(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the visible white-space mark itself may stand before a position."""
    return data[at - 1] == 0x81


_decoders: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _decoder(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all pieces, and each piece's first byte and length."""
    if path not in _decoders:
        texts = PieceTransducer(path).output
        n = np.array([len(t) for t in texts])
        _decoders[path] = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(n) - n, n
    return _decoders[path]


def _decoded(path: str, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of texts from their ids; each text loses its leading space."""
    raw, at, size = _decoder(path)
    n = size[ids]
    ends = np.concatenate([[0], np.cumsum(n)])
    data = raw[np.repeat(at[ids] - ends[:-1], n) + np.arange(ends[-1])]
    offsets = ends[first]
    full = np.flatnonzero(offsets[:-1] < offsets[1:])
    lead = full[data[offsets[full]] == 32]
    gone = np.zeros(len(first), np.int64)
    gone[lead + 1] = 1
    return np.delete(data, offsets[lead]), offsets - np.cumsum(gone)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of each text, and whether they decode to the same text.

    ``model`` is the path of a pair-merging SentencePiece file with byte fallback.
    Null and empty texts have no ids. A text that holds the white-space mark
    itself decodes to one with a space in its place.
    """

    def run(batches):
        table: UnitTable = kept_units(("pieces", model), lambda: PieceTransducer(model).encode)
        for batch in tb.slices(batches, "text"):
            plain, at = tb.buffers(tb.column(batch, "text"))
            full = at[:-1] < at[1:]
            data = np.insert(plain, at[:-1][full], 32)
            offsets = at + np.concatenate([[0], np.cumsum(full)])
            starts = unit_starts(data, offsets, _SPACE, _after_mark, marks=False)
            units = table.numbers(data, starts, np.append(starts[1:], len(data))[: len(starts)])
            ends = np.concatenate([[0], np.cumsum(table.n[units].astype(np.int64))])[np.searchsorted(starts, offsets)]
            ids = table.gather(units)
            back, back_at = _decoded(model, ids, ends)
            if len(back) == len(plain) and (back_at == at).all():
                wrong = np.searchsorted(at, np.flatnonzero(back != plain), side="right") - 1
                same = np.ones(len(at) - 1, bool)
                same[wrong] = False
            else:
                same = np.array([np.array_equal(plain[at[i] : at[i + 1]], back[back_at[i] : back_at[i + 1]]) for i in range(len(at) - 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(same)],
                ["doc_id", "n_tokens", "ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids array<int>, restored boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of rows with ``doc_id`` and ``ids``; null ids give an empty text."""

    def run(batches):
        for batch in batches:
            column = batch.column("ids").fill_null([])
            n = column.value_lengths().to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
            data, offsets = _decoded(model, column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), first)
            text = pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text.cast(pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
