import random

import pytest
from oracle import rows_of_spark

from tollgate.operators import membership as mb


def _edges(spark, rows):
    return spark.createDataFrame(rows, "member string, group_name string")


def test_cycle_and_diamond(spark):
    ms = _edges(
        spark,
        [("u", "A"), ("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "A"), ("u", "A"), ("S", "S")],
    )
    got = {(m, g): d for m, g, d in rows_of_spark(mb.closure(ms))}
    assert got[("u", "A")] == 1
    assert got[("u", "D")] == 3
    assert got[("A", "A")] == 3  # A -> B -> D -> A
    assert got[("S", "S")] == 1
    cyc = dict(rows_of_spark(mb.cycles(ms)))
    assert cyc == {"A": 3, "B": 3, "C": 3, "D": 3, "S": 1}
    from_u = {(g, d) for _, g, d in rows_of_spark(mb.closure_from(ms, "u"))}
    assert from_u == {("A", 1), ("B", 2), ("C", 2), ("D", 3)}
    into_d = {(m, d) for m, _, d in rows_of_spark(mb.closure_into(ms, "D"))}
    assert into_d == {("B", 1), ("C", 1), ("A", 2), ("u", 3), ("D", 3)}


def test_star_pattern_escapes_regex_characters(spark):
    ps = spark.createDataFrame(
        [("D.X", "GROUP"), ("DAX", "GROUP"), ("d[1]+", "GROUP"), ("dz", "USER"), ("ad", "GROUP")],
        "principal_name string, kind string",
    )
    names = lambda p: sorted(r[0] for r in mb.groups_like(ps, p).collect())
    assert names("D.*") == ["D.X"]
    assert names("d[1]+") == ["d[1]+"]
    assert names("D*") == ["D.X", "DAX", "d[1]+"]
    assert names("*") == ["D.X", "DAX", "ad", "d[1]+"]
