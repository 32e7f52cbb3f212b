"""Counts that describe texts, for all texts of a slice at once."""

from __future__ import annotations

import numpy as np

from tollgate.llm import textbuf as tb

WINDOW_WORDS = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of marks within each text."""
    at = offsets.tolist()
    return np.fromiter((np.count_nonzero(marks[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)), np.int64, len(at) - 1)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    maybe = np.zeros(1 << 18, bool)
    maybe[twice & np.uint64((1 << 18) - 1)] = True
    at = np.flatnonzero(maybe[keys & np.uint64((1 << 18) - 1)])
    i = np.minimum(np.searchsorted(twice, keys[at]), len(twice) - 1)
    out = np.zeros(len(keys), bool)
    out[at[twice[i] == keys[at]]] = True
    return out


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Counts by text, and the words (starts, ends, first word of each text)."""
    starts, ends, first = tb.words(data, offsets)
    docs = len(offsets) - 1
    n_words = np.diff(first)
    letters = (data & 0xC0) != 0x80
    out = {"n_words": n_words, "word_chars": _sums(letters & ~tb.WHITE[data], offsets), "n_symbols": _sums(_SYMBOL[data], offsets)}

    breaks = np.flatnonzero(data == 10)
    # A text's end closes its last line; a break at that very place belongs to the text.
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    spoken = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end = line_start[spoken], line_end[spoken]
    doc = np.searchsorted(offsets, line_start, side="right") - 1
    line = tb.mix(tb.hashes(data, line_start, line_end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(line, kind="stable")
    again = order[1:][line[order[1:]] == line[order[:-1]]]
    out["n_lines"], out["n_dup_lines"] = np.bincount(doc, minlength=docs), np.bincount(doc[again], minlength=docs)

    word = tb.hashes(data, starts, ends)
    owner = np.repeat(np.arange(docs), n_words)
    long = n_words >= WINDOW_WORDS
    covered = np.zeros(len(word) + WINDOW_WORDS, np.int64)
    if long.any():
        run, at = tb.shingles(word, first, WINDOW_WORDS)
        runs = np.diff(at)
        place = np.repeat(first[:-1] - at[:-1], runs) + np.arange(len(run))
        keep = np.repeat(long, runs)
        run, place = run[keep], place[keep]
        place = place[_repeated(tb.mix(run + owner[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
        covered[place] += 1
        covered[place + WINDOW_WORDS] -= 1
    out["n_repeat_words"] = _sums(np.cumsum(covered)[: len(word)] > 0, first)

    pair = np.sort(owner.astype(np.uint64) << np.uint64(40) | word >> np.uint64(24))
    new = np.ones(len(pair), bool)
    new[1:] = pair[1:] != pair[:-1]
    out["n_distinct_words"] = np.bincount((pair[new] >> np.uint64(40)).astype(np.int64), minlength=docs)
    out["n_upper"] = _sums((data - np.uint8(65)) < 26, offsets)
    out["n_digits"] = _sums((data - np.uint8(48)) < 10, offsets)
    lower = (data - np.uint8(97)) < 26
    out["n_wide"] = _sums(data >= 0xC0, offsets)
    out["n_marks"] = out["word_chars"] - _sums(lower, offsets) - out["n_upper"] - out["n_digits"] - out["n_wide"]
    return out, (starts, ends, first)
