"""Quality rules: plain counts, and the perplexity of a character model.

The corpus itself gives a language model for each language: Spark counts the
character sequences of all words, and interpolated modified Kneser-Ney smoothing
turns the counts into probabilities. Texts look these up in sorted arrays of packed
sequences. The arrays hold the most frequent sequences only, so that they fit every
task; texts get the others by a join. A document is rejected if its perplexity is an
outlier among texts of like length in its language: far above is noise, far below is
text of very few words.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.store import stored
from tollgate.llm.textstats import statistics
from tollgate.llm.units import kept_units

ORDER = 5
LEAST_WORDS, MOST_REPEATED = 20, 30
#: The band reaches this many times the distance between quartiles beyond them, the usual bound for outliers.
BAND = 1.5
#: Fewer texts of like length have no sure quartiles; the whole language's are taken.
LEAST_ALIKE = 50
#: So many sequences at most are sent to all tasks; texts get the others by a join.
SENT_SEQUENCES = 1 << 21

#: By the place of a character in its word: which bytes of a sequence are the word's, and blanks for the others.
_OWN = np.array([(1 << 8 * (i + 1)) - 1 for i in range(ORDER)], np.uint64)
_BLANK = np.array([0x2020202020 >> 8 * (i + 1) << 8 * (i + 1) for i in range(ORDER)], np.uint64)


def _sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sequences that end at each byte of each word and at the blank after it, and each word's first.

    Before a word stand blanks only, so that a word's sequences don't depend on its neighbours.
    """
    n = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(at[-1]) - np.repeat(at[:-1], n)
    text = data[np.minimum(np.repeat(starts, n) + place, max(len(data) - 1, 0))].astype(np.uint64)
    text[at[1:] - 1] = 32
    key = text.copy()
    key[1:] |= text[:-1] << np.uint64(8)
    key[2:] |= key[:-2] << np.uint64(16)
    key[4:] |= text[:-4] << np.uint64(32)
    place = np.minimum(place, ORDER - 1)
    key = key & _OWN[place] | _BLANK[place]
    return key, at


def count_sequences(docs: DataFrame) -> DataFrame:
    """Occurrences of character sequences in all documents (lang, text), by language."""

    def total(parts):
        key, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.argsort(key)
        key = key[order]
        new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        return key[new], np.add.reduceat(n[order], new) if len(new) else n

    def count(batches):
        held: dict[str, list] = {}
        for batch in tb.slices(batches, "text", 1 << 20):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            starts, ends, first = tb.words(data, offsets)
            languages = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(languages)), np.diff(first))
            for language in set(languages):
                mine = (languages == language)[owner]
                key, n = np.unique(_sequences(data, starts[mine], ends[mine])[0], return_counts=True)
                parts = held.setdefault(language, [])
                parts.append((key, n))
                if len(parts) == 32:
                    held[language] = [total(parts)]
        for language, parts in held.items():
            key, n = total(parts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(key), pa.string()), tb.int64(key), tb.int64(n)], ["lang", "sequence", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, sequence long, n long")
    return stored(counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "sequence-counts")


def _last(sequence: str, characters) -> str:
    """SQL: the last characters of a packed sequence."""
    return f"({sequence} & (shiftleft(1L, cast(8 * ({characters}) as int)) - 1))"


def smoothed(counts: DataFrame) -> DataFrame:
    """Probability of the last character of each counted sequence (lang, sequence, n), given those before.

    Shorter sequences count the different characters before them. All groups and
    join keys here have 256 rows at most for a language, one for each character.
    """
    shorter = counts.select("lang", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))).alias("size"), F.col("sequence").alias("whole"))
    shorter = shorter.select("lang", "size", F.expr(_last("whole", "size")).alias("sequence"), F.expr(_last("whole", "size + 1")).alias("longer")).distinct()
    shorter = shorter.groupBy("lang", "size", "sequence").agg(F.count("*").alias("n"))
    every = stored(shorter.union(counts.select("lang", F.lit(ORDER).alias("size"), "sequence", "n")), "sequences")

    before = Window.partitionBy("lang", "size", F.shiftright("sequence", 8))
    alike = [F.count_if(c).over(before).alias(f"n{i}") for i, c in enumerate((F.col("n") == 1, F.col("n") == 2, F.col("n") > 2), 1)]
    seen = every.groupBy("lang", "size").agg(*(F.expr(f"greatest(1, count_if(n = {i}))").alias(f"c{i}") for i in (1, 2, 3, 4)))
    cut = [f"greatest(0.1D, least({0.9 * i}D, {i} - {i + 1} * c1 / (c1 + 2 * c2) * c{i + 1} / c{i}))" for i in (1, 2, 3)]
    every = every.select("*", F.sum("n").over(before).alias("total"), *alike).join(seen, ["lang", "size"])
    every = stored(every.select("lang", "size", "sequence", "n", F.expr(f"(n - case n when 1 then {cut[0]} when 2 then {cut[1]} else {cut[2]} end) / total").alias("own"),
                                F.expr(f"(n1 * {cut[0]} + n2 * {cut[1]} + n3 * {cut[2]}) / total").alias("rest")), "sequence-shares")

    known = every.where("size = 1").select("lang", "sequence", "n", F.expr("own + rest / 256").alias("p"))
    for size in range(2, ORDER + 1):
        longer = every.where(F.col("size") == size).withColumn("ending", F.expr(_last("sequence", size - 1)))
        known = longer.join(known.select("lang", F.col("sequence").alias("ending"), F.col("p").alias("below")), ["lang", "ending"]).select("lang", "sequence", "n", F.expr("own + rest * below").alias("p"))
    return stored(known, "sequence-probabilities")


class SentSequences:
    """Log-probabilities of the most frequent sequences, in sorted arrays by language."""

    def __init__(self, known: DataFrame, most: int):
        total = known.count()
        if total > most:
            least = known.approxQuantile("n", [1 - 0.9 * most / total], 0.05 * most / total)[0]
            known = known.where(F.col("n") > least)
        rows = known.select("lang", "sequence", F.log("p").cast("float").alias("p")).toArrow()
        languages = np.array(rows["lang"].to_pylist(), object)
        key, p = rows["sequence"].to_numpy(), rows["p"].to_numpy()
        order = np.argsort(key)
        self.arrays = {name: (key[mine].view(np.uint64), p[mine]) for name in set(languages) for mine in [order[languages[order] == name]]}

    def log_probabilities(self, language: str, sequence: np.ndarray) -> np.ndarray:
        """Of the last character of each sequence, given those before; NaN where not known here."""
        if language not in self.arrays:
            return np.full(len(sequence), np.nan)
        keys, p = self.arrays[language]
        i = np.minimum(np.searchsorted(keys, sequence), len(keys) - 1)
        return np.where(keys[i] == sequence, p[i], np.nan)

    def words(self, language: str, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word; NaN where one of its sequences isn't known here."""
        raw = [t.encode() for t in texts]
        n = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(n)
        sequence, at = _sequences(np.frombuffer(b"".join(raw), np.uint8), ends - n, ends)
        return np.add.reduceat(self.log_probabilities(language, sequence), at[:-1]).astype(np.float32), np.ones(len(raw), np.int32)


#: SQL: texts of like length have up to twice the words of each other.
_LENGTH = "cast(log2(greatest(n_words, 1)) as int)"
#: SQL: how far a text is from its language's middle. The entropy is a mean over the text, so chance moves it less in long texts.
_OFF = "(entropy - middle) * sqrt(n_words)"


def _bands(texts: DataFrame) -> DataFrame:
    """Middle entropy of each language, and quartiles of the distance from it among texts of like length."""
    middle = stored(texts.groupBy("lang").agg(F.percentile_approx("entropy", 0.5, 10000).alias("middle")), "language-middles")
    off = texts.join(middle, "lang").select("lang", F.expr(_LENGTH).alias("length"), F.expr(_OFF).alias("off"))
    quartiles = F.percentile_approx("off", [0.25, 0.75], 10000)
    alike = off.groupBy("lang", "length").agg(F.count("*").alias("n"), quartiles.alias("alike"))
    every = off.groupBy("lang").agg(quartiles.alias("every"))
    return alike.join(every, "lang").join(middle, "lang").select("lang", "length", "middle", F.expr(f"if(n < {LEAST_ALIKE}, every, alike)").alias("q"))


def judged(docs: DataFrame, sent_sequences: int = SENT_SEQUENCES) -> DataFrame:
    """Per document its counts, perplexity, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Documents without
    a language share a model of their own. Columns other than doc_id, text and
    lang are left out. ``sent_sequences`` bounds memory and doesn't change results.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    known = smoothed(count_sequences(docs))
    sent = docs.sparkSession.sparkContext.broadcast(SentSequences(known, sent_sequences))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    name = uuid.uuid4().hex

    def score(batches):
        for batch in tb.slices(batches, "text"):
            data, offsets = tb.buffers(tb.column(batch, "text"))
            found, (starts, ends, first) = statistics(data, offsets)
            languages = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(languages)), found["n_words"])
            each, place, others = np.zeros(len(starts)), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for language in set(languages):
                mine = np.flatnonzero((languages == language)[owner])
                if not len(mine):
                    continue
                table = kept_units(("perplexity", name, language), lambda x=language: lambda texts: sent.value.words(x, texts), 1 << 19, np.float32)
                each[mine] = table.gather(table.numbers(data, starts[mine], ends[mine]))
                part = mine[np.isnan(each[mine])]
                if len(part):
                    sequence, at = _sequences(data, starts[part], ends[part])
                    p = sent.value.log_probabilities(language, sequence)
                    each[part] = np.add.reduceat(np.nan_to_num(p), at[:-1])
                    place.append(owner[np.repeat(part, np.diff(at))[np.isnan(p)]])
                    others.append(sequence[np.isnan(p)])
            place, others = np.concatenate(place), np.concatenate(others)
            others = others[np.argsort(place, kind="stable")]
            sums = np.concatenate([[0], np.cumsum(each)])
            length = np.concatenate([[0], np.cumsum(ends - starts + 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(tb.int64(found[c]) for c in counts), tb.int64(length[first[1:]] - length[first[:-1]]),
                 pa.array(sums[first[1:]] - sums[first[:-1]]), tb.lists(others, np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(languages)))]))],
                ["doc_id", "lang", *counts, "symbols", "sent", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.mapInArrow(score, f"doc_id {kind}, lang string, {', '.join(f'{c} long' for c in counts)}, symbols long, sent double, others array<long>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "text-counts")
    others = texts.select("row", "lang", F.explode("others").alias("sequence")).join(known, ["lang", "sequence"]).groupBy("row").agg(F.sum(F.log("p")).alias("joined"))
    scored = texts.drop("others").join(others, "row", "left").withColumn("entropy", F.expr("-(sent + coalesce(joined, 0)) / greatest(symbols, 1)"))
    scored = stored(scored.withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words")), "text-scores")
    bands = stored(_bands(scored.where("not base_failed")), "language-bands")
    # Once stored, their size is known to Spark, which then sends this small table to the documents.
    kept = F.expr(f"not base_failed and {_OFF} between q[0] - {BAND} * (q[1] - q[0]) and q[1] + {BAND} * (q[1] - q[0])")
    scored = scored.withColumn("length", F.expr(_LENGTH)).join(bands, ["lang", "length"], "left")
    return scored.select("doc_id", *counts, F.exp("entropy").alias("perplexity"), "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"))
