import pytest
from oracle import duck, rows_of_spark

from tollgate.operators.references import reference_candidates
from tollgate.plans.references import GOVERNANCE_TABLES, foreign_key_candidates


def _each_pair(data_dir):
    """The same question asked of every pair of columns, one at a time."""
    con = duck(data_dir)
    columns, keys = [], []
    for t in GOVERNANCE_TABLES:
        for c, kind, *_ in con.execute(f"DESCRIBE {t}").fetchall():
            if kind not in ("VARCHAR", "INTEGER", "BIGINT"):
                continue
            columns.append((t, c, kind))
            rows, filled, different = con.execute(f'SELECT count(*), count("{c}"), count(DISTINCT "{c}") FROM (SELECT DISTINCT * FROM {t})').fetchone()
            if rows == filled == different:
                keys.append((t, c, kind))
    found = []
    for t, c, kind in columns:
        for kt, kc, key_kind in keys:
            if kind == key_kind and (t, c) != (kt, kc):
                n, met = con.execute(f'SELECT count(*), count(*) FILTER (WHERE "{c}" IN (SELECT "{kc}" FROM {kt})) FROM {t} WHERE "{c}" IS NOT NULL').fetchone()
                if n and 10 * (n - met) <= n:
                    found.append((t, c, kt, kc, n, n - met))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_references_equal_each_pair_by_itself(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _each_pair(data_dir)
    assert expected and sorted(rows_of_spark(foreign_key_candidates(spark, data_dir))) == sorted(expected)


def test_repeated_rows_keep_a_key_and_shifted_nulls_do_not(spark):
    keys = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", None, 1), ("c", 2, 2)], "k string, x int, y int")
    twice = spark.createDataFrame([("a", None, 5), ("a", 5, None)], "k string, x int, y int")
    uses = spark.createDataFrame([("a",)] * 9 + [("A",)] + [(None,)], "u string")
    rows = lambda **tables: {tuple(r) for r in reference_candidates(tables).collect()}
    assert rows(keys=keys, uses=uses) == {("uses", "u", "keys", "k", 10, 1)}
    assert rows(keys=twice, uses=uses) == set()
    assert rows(keys=keys.limit(0), uses=uses) == set()
