import re

import pytest

from tollgate.llm import source_mix

DOCS = "doc_id long, source string, text string, size string, target int"


def filled(sizes: list[int], weights: list[int]) -> list[float]:
    """Divide 150 % of all sizes by weight, and again among the rest while one exceeds twice its size."""
    targets, left, total = [None] * len(sizes), set(range(len(sizes))), 1.5 * sum(sizes)
    while left:
        level = total / sum(weights[i] for i in left)
        over = [i for i in left if level * weights[i] > 2 * sizes[i]]
        if not over:
            for i in left:
                targets[i] = level * weights[i]
            break
        for i in over:
            targets[i] = 2.0 * sizes[i]
            total -= targets[i]
            left.remove(i)
    return targets


def documents():
    """Made up: sources of very different sizes, a null one, blank and null texts, repeated ids."""
    rows, i = [], 0
    for source, n, words in (("b", 900, 7), ("a", 40, 30), (None, 300, 5), ("é", 500, 3), ("empty", 3, 0)):
        for k in range(n):
            i += 1
            rows.append((i, source, " \t".join(["wörd x"] * (words + k % 4 if words else 0)), "clash", 1))
    return rows + [(5, "b", None, "clash", 1), (5, "b", "one two", "clash", 1), (None, "b", "one", None, None)] * 2


@pytest.fixture(scope="module")
def small_cells():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(source_mix, "CELL_ROWS", 100)
        yield


def test_targets_and_copies(spark, small_cells):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS)
    got = source_mix.copies(docs).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((r[0] or 0, size(r[2])) for r in rows)
    names = ["a", "b", "empty", "é", None]
    sizes = [sum(size(r[2]) for r in rows if r[1] == s) for s in names]
    expected = dict(zip(sizes, filled(sizes, [3, 1, 2, 3, 1])))
    for n, target in expected.items():
        mine = [r for r in got if r.source_size == n]
        assert all(r.target == pytest.approx(target) for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - target) <= 2 * max(r.size for r in mine)
        assert {r.copies for r in mine} <= ({int(target / n), -int(-target / n // 1)} if n else {0})
    assert sorted(map(str, got)) == sorted(map(str, source_mix.copies(docs.repartition(7)).collect()))


def test_mixed_repeats_whole_rows(spark, small_cells):
    docs = spark.createDataFrame(documents(), DOCS)
    taken = sum(r.copies for r in source_mix.copies(docs).collect())
    mix = source_mix.mixed(docs)
    assert mix.columns == docs.columns
    assert mix.count() == taken
    assert mix.exceptAll(docs.union(docs)).count() == 0


def test_no_documents(spark):
    assert source_mix.copies(spark.createDataFrame([], DOCS)).count() == 0


def test_plan_has_no_python(spark):
    plan = source_mix.copies(spark.createDataFrame(documents(), DOCS).limit(1500))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString().replace("PythonRDD", "")
