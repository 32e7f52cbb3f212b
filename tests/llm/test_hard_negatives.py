import math
import random

import pytest
from pyspark.sql import functions as F

from tollgate.llm import hard_negatives as hn

VECTORS = "vec_id long, embedding array<float>, label int, score string, slot int"


def by_hand(rows):
    """Sort all rows for each anchor and look the windows up."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(fits)]
    return sorted(out)


def vectors():
    """Made up: many equal vectors, ties, vectors of other lengths, and rows that take no part."""
    rng = random.Random(5)
    rows = [(i, [float(F) for F in (rng.choice([0.5, 0.25, -0.5, 1.0]) for _ in range(4))], rng.randrange(3), "clash", 9) for i in range(1, 200)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], i % 2, "clash", 9) for i in range(200, 300)]
    odd = [[float("nan")] * 4, [None, 1.0, 1.0, 1.0], [float("inf")] * 4, None, [], [1.0], [0.5] * 6]
    return rows + [(300 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(400, [1.0] * 4, None, "clash", 9), (None, [1.0] * 4, 1, "clash", 9)]


@pytest.mark.parametrize("block, chunk", [(4096, 1 << 20), (7, 50)])
def test_equals_sorting_all_rows(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hn, "CHUNK_SCORES", chunk)
    rows = vectors()
    got = hn.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_scores_beyond_exact_floats(spark):
    rows = [(10, [3e6, 1.0], 1, "", 0), (11, [3e6, 1.0], 1, "", 0), (12, [3e6, 0.5], 2, "", 0), (13, [2.9e6, 0.5], 2, "", 0)]
    got = hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 10)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hn.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, [1.0], 1, "", 0)], VECTORS)
    assert hn.hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
