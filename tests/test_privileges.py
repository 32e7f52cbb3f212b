import datetime as dt

import pytest
from oracle import check_against_sql, rows_of_spark
from pyspark.sql import functions as F

from tollgate.operators import privileges as pv
from tollgate.plans import privileges as pp

CASES = [
    (pp.grant_log_apply, pp.GRANT_LOG_APPLY_SQL),
    (pp.grant_log_rejects, pp.GRANT_LOG_REJECTS_SQL),
    (pp.grants_as_of, pp.GRANTS_AS_OF_SQL),
    (pp.show_grants_on_object, pp.SHOW_GRANTS_ON_OBJECT_SQL),
    (pp.show_grants_for_principal, pp.SHOW_GRANTS_FOR_PRINCIPAL_SQL),
    (pp.effective_privileges_for_user, pp.EFFECTIVE_PRIVILEGES_FOR_USER_SQL),
    (pp.effective_access_counts, pp.EFFECTIVE_ACCESS_COUNTS_SQL),
    (pp.guarded_read, pp.GUARDED_READ_SQL),
    (pp.revoke_impact, pp.REVOKE_IMPACT_SQL),
    (pp.privilege_conflicts, pp.PRIVILEGE_CONFLICTS_SQL),
    (pp.objects_without_entries, pp.OBJECTS_WITHOUT_ENTRIES_SQL),
    (pp.inactive_users_with_access, pp.INACTIVE_USERS_WITH_ACCESS_SQL),
    (pp.privilege_drift, pp.PRIVILEGE_DRIFT_SQL),
    (pp.group_power_by_database, pp.GROUP_POWER_BY_DATABASE_SQL),
    (pp.any_file_bypass, pp.ANY_FILE_BYPASS_SQL),
    (pp.privilege_periods, pp.PRIVILEGE_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf001(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[1], CASES[6], CASES[8], *CASES[-3:]])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def _fixture(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda h: t0 + dt.timedelta(hours=h)
    # Invented statements: a late revoke issued before a grant, a repeated grant,
    # a deny beside a grant, an unknown privilege and an empty list.
    log = spark.createDataFrame(
        [
            (5, at(5), "GRANT", ["select"], "TABLE", "db.t", "G"),
            (6, at(1), "REVOKE", ["SELECT"], "TABLE", "db.t", "G"),
            (7, at(6), "GRANT", ["SELECT"], "TABLE", "db.t", "G"),
            (8, at(7), "DENY", ["MODIFY"], "TABLE", "db.t", "G"),
            (9, at(8), "GRANT", ["ALL PRIVILEGES"], "DATABASE", "db", "G"),
            (10, at(9), "REVOKE", ["USAGE"], "DATABASE", "db", "G"),
            (11, at(9), "GRANT", ["WRITE"], "TABLE", "db.t", "G"),
            (12, at(9), "GRANT", [], "TABLE", "db.t", "G"),
            (13, at(9), "GRANT", ["SELECT"], "VIEW", "db.t", "G"),
            (14, at(9), "GRANT", ["SELECT"], "TABLE", "db.t", "nobody"),
        ],
        "stmt_id bigint, issued_ts timestamp, action string, privileges array<string>, "
        "object_type string, object_key string, principal string",
    )
    sec = spark.createDataFrame(
        [("main", "CATALOG", None), ("db", "DATABASE", "main"), ("db.t", "TABLE", "db")],
        "object_key string, object_type string, parent_key string",
    )
    prin = spark.createDataFrame([("G", "GROUP"), ("u", "USER")], "principal_name string, kind string")
    return log, sec, prin


def test_replay_rules(spark):
    log, sec, prin = _fixture(spark)
    got = sorted(rows_of_spark(pv.apply_log(log, sec, prin)))
    expected = sorted(
        [("G", "GRANT", "SELECT", "TABLE", "db.t"), ("G", "DENY", "MODIFY", "TABLE", "db.t")]
        + [("G", "GRANT", p, "DATABASE", "db") for p in ["SELECT", "CREATE", "MODIFY", "READ_METADATA"]]
    )
    assert got == expected
    reasons = dict(rows_of_spark(pv.rejected(log, sec, prin)))
    assert reasons == {11: "unknown_privilege", 12: "empty_privileges", 13: "type_mismatch", 14: "unknown_principal"}


def test_replay_ignores_arrival_order(spark):
    log, sec, prin = _fixture(spark)
    shuffled = log.orderBy("issued_ts", ascending=False).repartition(3)
    assert sorted(rows_of_spark(pv.apply_log(shuffled, sec, prin))) == sorted(
        rows_of_spark(pv.apply_log(log, sec, prin))
    )


def test_deny_never_widens_access(spark, sf001):
    from pyspark.sql import functions as F
    from tollgate.sources.tables import Tables

    t = Tables(spark, sf001)
    ents = pp.entries(spark, sf001)
    before = {(r[0], r[1]): r[2] for r in pv.access_counts(t.memberships, t.principals, ents, t.securables).collect()}
    extra = ents.where(F.col("effect") == "GRANT").limit(3).withColumn("effect", F.lit("DENY"))
    after = {
        (r[0], r[1]): r[2]
        for r in pv.access_counts(t.memberships, t.principals, ents.unionByName(extra), t.securables).collect()
    }
    assert before.keys() == after.keys()
    assert all(after[k] <= before[k] for k in before)


def test_revoke_all_statement_matches_revoke_impact_shortcut(spark, sf001):
    from pyspark.sql import functions as F
    from tollgate.sources.tables import Tables

    t = Tables(spark, sf001)
    last = t.grant_log.agg(F.max("issued_ts"), F.max("stmt_id")).first()
    revoke = pv.revoke_all(spark, "DATABASE", "logistics", "DC_CHAMPS", last[1] + 1,
                           last[0] + dt.timedelta(seconds=1))
    after = pv.apply_log(t.grant_log.unionByName(revoke), t.securables, t.principals)
    before = pp.entries(spark, sf001)
    shortcut = before.where(~((F.col("principal") == "DC_CHAMPS") & (F.col("object_key") == "logistics")))
    assert sorted(rows_of_spark(after)) == sorted(rows_of_spark(shortcut))


def test_written_results_are_found_again(spark, sf0001, tmp_path):
    from tollgate.plans import ingest
    from tollgate.session import results_path
    from tollgate.sources.storage import BatchTable

    for grants, rejects in ((None, None), (str(tmp_path / "g"), str(tmp_path / "r"))):
        for _ in range(2):  # a second run replaces what the first wrote
            current = rows_of_spark(pp.grant_log_apply(spark, sf0001, grants, rejects))
        stored = BatchTable(spark, grants or results_path(spark, sf0001, "grants")).read()
        assert sorted(rows_of_spark(stored)) == sorted(current)
        kept = BatchTable(spark, rejects or results_path(spark, sf0001, "grant_log_rejects")).read()
        assert sorted(rows_of_spark(kept)) == sorted(rows_of_spark(pp.grant_log_rejects(spark, sf0001)))
    ingest.payment_csv_parse(spark, sf0001, str(tmp_path / "bad"))
    bad = BatchTable(spark, str(tmp_path / "bad")).read()
    assert sorted(rows_of_spark(bad)) == sorted(rows_of_spark(ingest.payment_csv_quarantine(spark, sf0001)))


def test_one_object_is_looked_up_in_the_log_scan(spark, sf0001):
    for job in (pp.show_grants_on_object, pp.show_grants_for_principal):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "grant_log" in line]
        assert scans and all("In(object_key" in line.split("PushedFilters")[1] for line in scans)


def test_lineage_ends_on_cycles_and_unknown_objects(spark):
    sec = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("d", None)], "object_key string, parent_key string")
    assert pv.lineage(sec, ["a", "nowhere"]) == ["a", "b", "c", "nowhere"]
    assert pv.lineage(sec, []) == []


@pytest.mark.parametrize("day", ["2024-02-10", "2024-07-01", "2024-11-30"])
def test_periods_give_the_entries_of_any_moment(spark, odd_dir, day):
    moment = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    held = pp.privilege_periods(spark, odd_dir).where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    assert sorted(rows_of_spark(held.select(*pv.ENTRY_COLUMNS))) == sorted(rows_of_spark(pp.grants_as_of(spark, odd_dir, moment)))


def test_periods_of_statements_in_one_moment(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    # Invented statements: granted twice, revoked and granted again in one moment, revoked, granted and revoked in one moment.
    log = [(1, 1, "GRANT"), (2, 2, "GRANT"), (3, 3, "REVOKE"), (4, 3, "GRANT"), (5, 5, "REVOKE"), (6, 7, "GRANT"), (7, 7, "REVOKE"), (8, 9, "DENY")]
    rows = spark.createDataFrame([(s, day(d), a, "G", "t", "TABLE", "SELECT") for s, d, a in log],
                                 "stmt_id long, issued_ts timestamp, action string, principal string, object_key string, object_type string, privilege string")
    got = {(r.effect, r.valid_from.day, r.valid_to and r.valid_to.day) for r in pv.entry_periods(rows).collect()}
    assert got == {("GRANT", 1, 5), ("DENY", 9, None)}
