import random
from itertools import combinations

import pytest
from oracle import check_against_sql
from pyspark.sql import functions as F
from tollgate.operators import violation_slices
from tollgate.plans import violations as vi


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_hotspots_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(vi.trip_violation_hotspots(spark, data_dir), data_dir, vi.TRIP_VIOLATION_HOTSPOTS_SQL)


@pytest.mark.parametrize("most_sent", [0, violation_slices.MOST_SENT])
def test_rows_of_a_slice_are_added_up_before_they_are_shuffled(spark, monkeypatch, most_sent):
    monkeypatch.setattr(violation_slices, "MOST_SENT", most_sent)
    cells = spark.range(0, 1000, 1, 4).select(F.lit(2).cast("bigint").alias("_rows"), F.lit("a=1").alias("a"), F.concat(F.lit("b="), F.col("id") % 2).alias("b"))
    candidates = spark.createDataFrame([(1, ["a=1"]), (2, ["a=1"]), (1, ["b=0"])], "position int, slice array<string>")
    counts = violation_slices._element_counts(cells, [F.array("a"), F.array("b")], candidates)
    found = {r["slice"][0]: r["element_count"] for r in counts.collect()}
    assert found == {"a=1": 2000, "b=0": 1000} | ({} if most_sent else {"b=1": 1000})
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    shuffled = plan.split("Exchange hashpartitioning")
    assert len(shuffled) == 3 and all("partial_sum" in part for part in shuffled[1:])  # the final and the initial plan
