import pytest
from pyspark.sql import functions as F
from oracle import check_against_sql, rows_of_spark

from tollgate.operators import ingest as ig
from tollgate.plans import ingest as ing
from tollgate.sources import csv_lines as cl
from tollgate.sources.storage import BatchTable, SchemaMismatch
from tollgate.sources.tables import Tables

CASES = [
    (ing.payment_csv_parse, ing.PAYMENT_CSV_PARSE_SQL),
    (ing.payment_csv_quarantine, ing.PAYMENT_CSV_QUARANTINE_SQL),
    (ing.payment_file_schema_diff, ing.PAYMENT_FILE_SCHEMA_DIFF_SQL),
    (ing.payment_enforced_append, ing.PAYMENT_ENFORCED_APPEND_SQL),
    (ing.payment_file_outcomes, ing.PAYMENT_FILE_OUTCOMES_SQL),
    (ing.payment_evolve_append, ing.PAYMENT_EVOLVE_APPEND_SQL),
    (ing.payment_upsert_by_row_id, ing.PAYMENT_UPSERT_BY_ROW_ID_SQL),
    (ing.silver_overwrite_deduplicated, ing.SILVER_OVERWRITE_DEDUPLICATED_SQL),
    (ing.resent_payment_conflicts, ing.RESENT_PAYMENT_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[3], CASES[6]])
def test_matches_sql_sf001(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def test_parse_law(spark, odd_dir):
    t = Tables(spark, odd_dir)
    lines = t.payment_csv_lines
    good, bad = cl.parse(lines)
    data = lines.where("line_no > 1")
    empty = data.where("regexp_replace(line, '\\r$', '') = ''").count()
    assert good.count() + bad.count() + empty == data.count()


def test_sorted_read_back(spark, sf001):
    ids = [r[0] for r in ing.evolved_payments_sorted(spark, sf001).select("row_id").collect()]
    assert ids == sorted(ids)


def test_append_is_idempotent_per_batch(spark, odd_dir, tmp_path):
    path = str(tmp_path / "target")
    first = ing.payment_enforced_append(spark, odd_dir, target_path=path).count()
    again = ing.payment_enforced_append(spark, odd_dir, target_path=path).count()
    assert first == again
    t = Tables(spark, odd_dir)
    good, outcomes = ing._outcomes(t, ig.STRICT_REJECTS)
    table = BatchTable(spark, path)
    batch = ig.batch_id_of(outcomes.select("file_name"))
    # Re-writing the same batch replaces it instead of adding rows.
    table.append(good.join(outcomes.where("outcome = 'accepted'"), "file_name", "left_semi")
                 .select(*ing.TARGET_COLUMNS), batch)
    assert table.read().count() == first


def test_rejected_write_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    base = spark.createDataFrame([(1, "a")], "id bigint, v string")
    table = BatchTable.create(spark, path, base)
    # A wrong type (DOUBLE into BIGINT) and an unknown column are refused.
    with pytest.raises(SchemaMismatch):
        table.append(spark.createDataFrame([(2.7, "b")], "id double, v string"), "b1")
    with pytest.raises(SchemaMismatch):
        table.append(spark.createDataFrame([(2, "b", "x")], "id bigint, v string, extra string"), "b2")
    with pytest.raises(SchemaMismatch):
        table.append(spark.createDataFrame([(2,)], "id bigint"), "b3")
    assert rows_of_spark(table.read()) == [(1, "a")]
    # Widening INT into BIGINT, reordered and differently cased names are fine.
    table.append(spark.createDataFrame([("c", 3)], "V string, ID int"), "b4")
    table.append(spark.createDataFrame([(4, "d", "x")], "id bigint, v string, extra string"), "b5",
                 merge_schema=True)
    assert sorted(rows_of_spark(table.read())) == [(1, "a", None), (3, "c", None), (4, "d", "x")]
    table.overwrite(table.read().where("id > 1"))
    assert sorted(rows_of_spark(table.read())) == [(3, "c", None), (4, "d", "x")]


def test_empty_batch_append_changes_nothing(spark, tmp_path):
    table = BatchTable.create(spark, str(tmp_path / "t"), spark.createDataFrame([(1, "a")], "id bigint, v string"))
    table.append(spark.createDataFrame([], "id bigint, v string"), "empty")
    assert rows_of_spark(table.read()) == [(1, "a")]


def _outcomes(spark, names):
    return spark.createDataFrame([(n, "accepted", 1, 0, 1) for n in names], "file_name string, outcome string, parsed_rows bigint, quarantined_rows bigint, written_rows bigint")


def test_files_are_appended_once_across_failures_and_overwrites(spark, tmp_path, monkeypatch):
    table = BatchTable.create(spark, str(tmp_path / "t"), spark.createDataFrame([], "id bigint"))
    parsed = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "file_name string, id bigint")
    with monkeypatch.context() as m:
        m.setattr(BatchTable, "_publish", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            ig.append_files(table, parsed, _outcomes(spark, "a"), ["id"])
        with pytest.raises(OSError, match="stopped"):
            table.overwrite(parsed)
    assert table.read().count() == 0
    ig.append_files(table, parsed, _outcomes(spark, "ab"), ["id"])
    table.overwrite(table.read().distinct())
    ig.append_files(table, parsed, _outcomes(spark, "abc"), ["id"])
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]


def test_only_a_missing_path_is_no_table(spark, tmp_path):
    assert not BatchTable(spark, str(tmp_path / "none")).exists()
    (tmp_path / "bad" / "_states").mkdir(parents=True)
    (tmp_path / "bad" / "_states" / "0").write_text("not a state")
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path / "bad")).exists()


def test_odd_lines_numbers_and_card_texts(spark):
    from tollgate.functions import cards
    from tollgate.sources import csv_lines

    lines = spark.createDataFrame([('5" pipe,"a,b",',), ("x\r\r",), ('"q",' * 8000,)], "line string").select(csv_lines.split_fields(csv_lines.strip_cr(F.col("line"))).alias("f")).collect()
    assert lines[0].f == ['5" pipe', "a,b", ""] and lines[1].f == ["x\r"] and len(lines[2].f) == 8001
    numbers = spark.createDataFrame([(t,) for t in ("1.5", "1.5d", "10f", "NaN", "Infinity", "-2e3")], "t string").select(F.col("t").rlike(csv_lines.NUMBER)).collect()
    assert [r[0] for r in numbers] == [True, False, False, False, False, True]
    odd = spark.createDataFrame([("4111111111111111\n",), ("1 " * 20000,)], "t string").select(cards.card_issue(F.col("t")), F.size(cards.leaked_numbers(F.col("t")))).collect()
    assert [r[0] for r in odd] == ["bad_format", "bad_format"] and odd[1][1] == 0


def test_lines_are_split_once_and_not_copied(spark, sf0001):
    plan = ing.payment_csv_quarantine(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan  # as a checkpoint would show
    assert plan.count("regexp_extract_all") == 2  # headers and data lines
