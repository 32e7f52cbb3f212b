"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``threshold``. Such sets must share one of their first few shingles in any
common order. Here frequent shingles come last in that order, so passages that
many documents share hardly ever bring two documents together.

Documents that share an early shingle form a tile with bands of set size. Each
document has a bitmap in which every shingle flips one bit: differing bits of
two bitmaps bound the overlap of the sets from above, and only pairs within the
bound, and with enough early shingles in common, have their sorted shingles intersected. Large families of copies are first
joined to one of their members, and then only pairs of different families meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm import textbuf as tb
from tollgate.llm.store import components, near, stored
from tollgate.llm.units import drop_units

SHINGLE_WORDS = 5
THRESHOLD = 80  # per cent
BITMAP_LONGS = 16
#: Within tiles a bitmap is folded to this many longs. Folded bits differ no more often, so the bound still holds.
FOLDED_LONGS = 4
#: Frequent shingles put last: seen this often in one slice of text, and in all of them.
SLICE_COUNT, TOTAL_COUNT, COUNTED_BYTES = 3, 64, 4 << 20
#: The table of frequent shingles is sent to all tasks. The order needn't be perfect, so rarer ones go beyond this many.
MOST_FREQUENT = 1 << 20
FAMILY_ROUNDS = 2


def _shingles(batch: pa.RecordBatch, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tb.buffers(tb.column(batch, text))
    data = tb.folded(data)
    starts, ends, first = tb.words(data, offsets)
    return tb.shingles(tb.hashes(data, starts, ends), first, size)


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the shingles that recur most over all documents, sorted."""

    def count(batches):
        drop_units()
        for batch in tb.slices(batches, "text", COUNTED_BYTES):
            found, n = np.unique(_shingles(batch, "text", size)[0], return_counts=True)
            often = n >= SLICE_COUNT
            yield pa.RecordBatch.from_arrays([tb.int64(found[often]), tb.int64(n[often])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= TOTAL_COUNT), "frequent-shingles")
    total = counts.count()
    if total > MOST_FREQUENT:
        least = counts.approxQuantile("n", [1 - 0.9 * MOST_FREQUENT / total], 0.0005)[0]
        counts = counts.where(F.col("n") > least)
    return np.sort(np.array([r[0] for r in counts.select("shingle").toLocalIterator()], np.int64).view(np.uint64))


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Per document: set size, two fingerprints of the set, its bitmap and its first shingles in the common order."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))
    one, top = np.uint64(1), np.uint64(1 << 63)
    bits = 64 * BITMAP_LONGS

    def sign(batches):
        drop_units()
        late = frequent.value
        maybe = np.zeros(1 << 20, bool)
        maybe[late & np.uint64(len(maybe) - 1)] = True
        for batch in tb.slices(batches, "text"):
            h, at = _shingles(batch, "text", size)
            key = h >> one
            near = np.flatnonzero(maybe[h & np.uint64(len(maybe) - 1)])
            if len(near):
                i = np.minimum(np.searchsorted(late, h[near]), len(late) - 1)
                key[near[late[i] == h[near]]] |= top
            rows = len(at) - 1
            n, sums, xors = np.zeros(rows, np.int64), np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
            bitmap, early = np.zeros((rows, BITMAP_LONGS), np.uint64), []
            for d in np.flatnonzero(np.diff(at)):
                s = np.unique(key[at[d] : at[d + 1]])
                n[d] = len(s)
                m = tb.mix(s)
                sums[d], xors[d] = m.sum(dtype=np.uint64), np.bitwise_xor.reduce(m)
                odd = np.bincount((m & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
                bitmap[d] = np.packbits(odd).view(np.uint64)
                early.append(s[: len(s) - (-(-threshold * len(s) // 100)) + 1])
            lengths = np.where(n > 0, n - (-(-threshold * n // 100)) + 1, 0)
            flat = np.concatenate(early) if early else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), tb.int64(n), tb.int64(sums), tb.int64(xors)]
                + [tb.int64(bitmap[:, i]) for i in range(BITMAP_LONGS)]
                + [tb.lists(flat, np.concatenate([[0], np.cumsum(lengths)]))],
                [f.name for f in schema],
            )

    longs = ", ".join(f"b{i} long" for i in range(BITMAP_LONGS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = docs.sparkSession.createDataFrame([], f"doc_id {kind}, n long, s long, x long, {longs}, early array<long>").schema
    return stored(docs.select("doc_id", "text").mapInArrow(sign, schema), "signatures")


def _within(a: str, b: str, threshold: int, bitmap: list[str]) -> str:
    """SQL: the sizes and bitmaps of two sets allow the similarity."""
    differ = " + ".join(f"bit_count({a}.{c} ^ {b}.{c})" for c in bitmap)
    size = f"100 * least({a}.n, {b}.n) >= {threshold} * greatest({a}.n, {b}.n)"
    return f"{size} and (100 + {threshold}) * ({differ}) <= (100 - {threshold}) * ({a}.n + {b}.n)"


def _shared_least(threshold: int) -> str:
    """SQL: how many early shingles similar sets have in common at least.

    Up to where the first of two early parts ends, that set lacks no more than the
    shingles that the similarity lets it have alone.
    """
    both = f"ceil({threshold} * (p.n + q.n) / {100 + threshold}.0)"
    early = lambda s: f"({s}.n - ceil({threshold} * {s}.n / 100.0) + 1 - ({s}.n - {both}))"
    return f"greatest(1, least({early('p')}, {early('q')}))"


def _similar(pairs: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose sorted shingles overlap enough."""

    def intersect(batches):
        for whole in batches:
            for batch in tb.slices([whole], "text_a"):
                (ha, fa), (hb, fb) = _shingles(batch, "text_a", size), _shingles(batch, "text_b", size)
                keep = np.zeros(batch.num_rows, bool)
                for i in range(batch.num_rows):
                    x, y = np.unique(ha[fa[i] : fa[i + 1]]), np.unique(hb[fb[i] : fb[i + 1]])
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[i] = both > 0 and 100 * both >= threshold * (len(x) + len(y) - both)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    pairs = stored(pairs, "candidate-pairs")
    text = near(docs.select("doc_id", "text"), pairs.select("a").union(pairs.select("b")), "doc_id").dropDuplicates(["doc_id"])
    joined = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(intersect, pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Per document: number of distinct shingles and the smallest id reachable by links.

    Links are exact. Texts without words, and nulls, have no shingles and link
    with nothing. Rows with a null id are left out; of rows that repeat an id,
    each is returned and the id links what any of them links.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signs = signatures(docs, size, threshold)
    # Only sets that occur again are joined, from a stored table, so that Spark can split a text with very many copies.
    same = signs.where("n > 0").groupBy("n", "s", "x").agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
    same = stored(same.where("copies > 1").drop("copies"), "repeated-sets")
    same = stored(signs.select("doc_id", "n", "s", "x").join(same, ["n", "s", "x"], "left")
                  .select("doc_id", "n", F.coalesce("leader", "doc_id").alias("leader")), "equal-sets")
    leaders = same.where("leader = doc_id and n > 0").select("doc_id").distinct()
    bitmap = [f"b{i}" for i in range(BITMAP_LONGS)]
    heads = signs.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    early = heads.select("doc_id", F.explode("early").alias("shingle"))
    # Rare shingles are dealt out once to find those that two documents share. Frequent
    # ones are negative numbers; they are shared anyway, and could be too many for one task.
    alike = Window.partitionBy("shingle")
    shared = early.where("shingle >= 0").withColumn("lo", F.min("doc_id").over(alike)).withColumn("hi", F.max("doc_id").over(alike))
    posts = stored(shared.where("lo < hi").select("doc_id", "shingle").union(early.where("shingle < 0")), "shared-shingles")
    sketch = stored(signs.select("doc_id", "n", *bitmap).join(posts.select("doc_id").distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "bitmaps")
    family = sketch.select("doc_id", F.col("doc_id").alias("family"))
    links = None

    def joined(pairs: DataFrame) -> DataFrame:
        nonlocal links
        found = _similar(pairs, docs, size, threshold)
        links = stored(found if links is None else links.union(found), "similar-pairs")
        group = components(links)
        return stored(sketch.select("doc_id").join(group, sketch.doc_id == group.id, "left")
                      .select("doc_id", F.coalesce("component", "doc_id").alias("family")), "families")

    def bounded(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that sizes and bitmaps allow."""
        pairs = pairs.join(sketch.alias("p"), F.col("a") == F.col("p.doc_id")).join(sketch.alias("q"), F.col("b") == F.col("q.doc_id"))
        return pairs.where(_within("p", "q", threshold, bitmap)).select("a", "b")

    for _ in range(FAMILY_ROUNDS):
        tiles = posts.join(family, "doc_id")
        first = tiles.groupBy("shingle").agg(F.min(F.struct("family", "doc_id")).alias("first"), F.max("family").alias("last"))
        pairs = (tiles.join(first.where("first.family < last"), "shingle").where("first.family <> family")
                 .select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
        family = joined(bounded(pairs))

    tiles = posts.join(family, "doc_id")
    mixed = tiles.groupBy("shingle").agg(F.min("family").alias("lo"), F.max("family").alias("hi")).where("lo < hi")
    folded = {f"f{i}": F.expr(" ^ ".join(bitmap[i::FOLDED_LONGS])) for i in range(FOLDED_LONGS)}
    tiles = tiles.join(mixed.select("shingle"), "shingle", "left_semi").join(sketch.select("doc_id", "n", *[c.alias(f) for f, c in folded.items()]), "doc_id")
    # The larger of two similar sets lies in the smaller one's band of sizes or in the next.
    ratio = float(np.log(100 / threshold)) * (1 + 1e-9)
    tiles = tiles.withColumn("band", F.floor(F.log("n") / ratio))
    reach = tiles.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1)))
    pairs = (reach.alias("p").join(tiles.alias("q"), F.expr(
        "p.shingle = q.shingle and p.band = q.band and p.family <> q.family and (p.n < q.n or p.n = q.n and p.doc_id < q.doc_id)"
        f" and {_within('p', 'q', threshold, list(folded))}"))
        .groupBy(F.col("p.doc_id").alias("a"), F.col("q.doc_id").alias("b")).agg(F.count("*").alias("shared"), F.first(F.expr(_shared_least(threshold))).alias("least"))
        .where("shared >= least").select("a", "b"))
    family = joined(bounded(pairs))
    # The smallest id of a family is a leader's, since a leader is the smallest id of its equal sets.
    return (same.join(family.toDF("leader", "family"), "leader", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("family", "leader").alias("component_id")))
