import re
from collections import Counter

import pytest
from oracle import check_against_sql, rows_of_spark
from pyspark.sql import functions as F

from tollgate.functions.cards import leaked_numbers, redacted
from tollgate.plans import ingest as ing
from tollgate.plans import sharing as sh
from tollgate.sources.sharing import published_path
from tollgate.sources.storage import BatchTable
from tollgate.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_audited_publish_adds_passing_folders_once(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    paths = {"target_path": str(tmp_path / "target"), "held_path": str(tmp_path / "held")}
    rows = check_against_sql(ing.payments_audited_publish(spark, data_dir, **paths), data_dir, ing.PAYMENTS_AUDITED_PUBLISH_SQL)
    stored = BatchTable(spark, paths["target_path"])
    size = Tables(spark, data_dir).silver_payments.count() + sum(r[1] for r in rows if r[3])
    assert stored.read().count() == size
    held = BatchTable(spark, paths["held_path"]).read().groupBy("folder", "failed_checks").count()
    assert {(f, tuple(c), n) for f, c, n in held.collect()} == {(r[0], r[2], r[1]) for r in rows if not r[3]}
    assert sorted(rows_of_spark(ing.payments_audited_publish(spark, data_dir, **paths))) == sorted(rows)
    assert stored.read().count() == size


def _is_card(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def _redact(text: str) -> str:
    return re.sub("[0-9](?:[ -]?[0-9])*", lambda m: "******" if _is_card(re.sub("[ -]", "", m[0])) else m[0], text)


def test_numbers_are_blotted_out_where_they_stand(spark):
    # Made-up texts around a well-known test card number.
    texts = ["4111111111111111", "a 4111-1111 1111-1111, b 42", "4111 1111 1111 1112", "7 4111111111111111", "x4111111111111111y4111111111111111",
             "", "no digits", None, "4111--1111", "1-2 4111111111111111\n3", " 4111111111111111 "]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(redacted(F.col("t"))).collect()]
    assert found == [None if t is None else _redact(t) for t in texts]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_published_copies_hold_no_card_numbers(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    changed = sh.publish_redacted_shares(spark, data_dir, str(tmp_path)).collect()
    entries = t.share_manifest.where("format = 'parquet' and location is not null").distinct().collect()
    expected = Counter()
    for share, schema, table, location, _ in entries:
        original = spark.read.parquet(f"{data_dir}/{location}")
        copy = BatchTable(spark, published_path(str(tmp_path), share, schema, table, location)).read()
        assert copy.dtypes == original.dtypes and copy.count() == original.count()
        texts = [c for c, kind in copy.dtypes if kind == "string"]
        for c in texts:
            assert copy.where(F.size(leaked_numbers(F.col(c))) > 0).count() == 0
            for (value,) in original.select(c).collect():
                new = "******" if c == "credit_card_number" else value and _redact(value)
                if c == "credit_card_number" or new != value:
                    expected[f"{share}.{schema}.{table}", location, c, new] += 1
        kept = [c for c in copy.columns if c not in texts]
        if kept:
            assert copy.select(kept).exceptAll(original.select(kept)).count() == 0
    assert {tuple(r)[:4]: r[4] for r in changed} == dict(expected) and expected
