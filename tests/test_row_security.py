import pytest
from oracle import check_against_sql, duck, rows_of_spark
from pyspark.sql import functions as F

from tollgate.functions.identity import set_principal
from tollgate.operators import row_policy as rp
from tollgate.plans import row_security as rs


@pytest.fixture(params=["sf001", "odd_dir"])
def ddir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job,sql",
    [
        (rs.secure_orders_for_user, rs.SECURE_ORDERS_FOR_USER_SQL),
        (rs.secure_orders_entitlement_join, rs.SECURE_ORDERS_ENTITLEMENT_JOIN_SQL),
        (rs.rls_visible_totals_all_users, rs.RLS_VISIBLE_TOTALS_ALL_USERS_SQL),
        (rs.rls_coverage_by_sub_region, rs.RLS_COVERAGE_BY_SUB_REGION_SQL),
        (rs.entitlement_rule_audit, rs.ENTITLEMENT_RULE_AUDIT_SQL),
        (rs.users_without_entitlement, rs.USERS_WITHOUT_ENTITLEMENT_SQL),
        (rs.rls_visible_totals_as_of, rs.RLS_VISIBLE_TOTALS_AS_OF_SQL),
        (rs.entitlements_as_of, rs.ENTITLEMENTS_AS_OF_SQL),
        (rs.rls_access_when_placed, rs.RLS_ACCESS_WHEN_PLACED_SQL),
    ],
)
def test_matches_sql(spark, ddir, job, sql):
    check_against_sql(job(spark, ddir), ddir, sql)


def _small(spark):
    # Invented rows: a NULL geography, an exact duplicate fact row, a quote in a name.
    facts = spark.createDataFrame(
        [
            (1, "C1", "S1", 10.0),
            (1, "C1", "S1", 10.0),
            (2, "C2", "S1", 5.0),
            (3, "C3", "S2", 1.0),
            (4, None, None, 7.0),
        ],
        "order_id bigint, country_code string, sub_region string, amount double",
    )
    rules = spark.createDataFrame(
        [
            ("o'neil", "Country", "C1"),
            ("o'neil", "Sub Region", "S1"),
            ("all", "Region", None),
            ("case", "country", "C1"),
            ("blank", "Country", "C1 "),
            ("nullv", "Country", None),
            ("planet", "Planet", "S1"),
        ],
        "username string, restriction_level string, data_restriction_level string",
    )
    return facts, rules


def test_policy_edge_cases(spark):
    facts, rules = _small(spark)
    ids = lambda u: sorted(r[0] for r in rp.secure_rows(facts, rules, u).select("order_id").collect())
    assert ids("o'neil") == [1, 1, 2]
    assert ids("all") == [1, 1, 2, 3, 4]
    for u in ["case", "blank", "nullv", "planet", "nobody"]:
        assert ids(u) == []
    joined = rp.entitlement_join(facts, rules, "o'neil")
    assert joined.count() == 5  # two rows of order 1 times two rules, plus order 2 once


def test_adding_a_rule_never_removes_rows(spark):
    facts, rules = _small(spark)
    before = rp.secure_rows(facts, rules, "o'neil").count()
    more = rules.unionByName(
        spark.createDataFrame([("o'neil", "Country", "C3")], rules.schema)
    )
    assert rp.secure_rows(facts, more, "o'neil").count() == before + 1


def test_view_rebinds_the_caller_per_query(spark, sf001):
    first = rs.secure_orders_for_user(spark, sf001)
    n_first = first.count()
    set_principal(spark, "nobody-at-all")
    assert spark.table(rs.SECURE_VIEW).count() == 0
    assert first.count() == n_first


def test_totals_agree_with_secure_rows(spark, sf001):
    t = rs.register_inputs(spark, sf001)
    totals = {r[0]: (r[1], r[2]) for r in rs.rls_visible_totals_all_users(spark, sf001).collect()}
    users = sorted(totals)[:5]
    for u in users:
        rows = rp.secure_rows(t.geo_orders, t.entitlements, u).agg(
            F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0.0))
        ).first()
        assert totals[u][0] == rows[0]
        assert totals[u][1] == pytest.approx(rows[1])


def test_secure_view_streams_facts_without_shuffle(spark, sf001):
    df = rs.secure_orders_for_user(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ExistenceJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_fact_column_named_like_the_session_variable(spark):
    from tollgate.functions.identity import PRINCIPAL_VARIABLE

    # Invented rows: the fact carries a column with the same name as the caller variable.
    facts = spark.createDataFrame(
        [(1, "C1", "S1", "someone-else"), (2, "C2", "S2", "ann")],
        f"order_id bigint, country_code string, sub_region string, {PRINCIPAL_VARIABLE} string",
    )
    rules = spark.createDataFrame(
        [("ann", "Country", "C1")], "username string, restriction_level string, data_restriction_level string"
    )
    facts.createOrReplaceTempView("shadow_facts")
    rules.createOrReplaceTempView("shadow_rules")
    rp.publish_secure_view(spark, "shadow_secure", "shadow_facts", "shadow_rules")
    set_principal(spark, "ann")
    assert [r[0] for r in spark.table("shadow_secure").select("order_id").collect()] == [1]


def test_views_and_rows_follow_removed_rules(spark, tmp_path):
    facts, rules = _small(spark)
    for name, df in (("geo_orders", facts), ("entitlements", rules)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    view = rs.secure_orders_for_user(spark, str(tmp_path), "all").select("order_id")
    assert view.count() == 5
    rules.where("username <> 'all'").write.mode("overwrite").parquet(str(tmp_path / "entitlements.parquet"))
    spark.catalog.refreshByPath(str(tmp_path / "entitlements.parquet"))
    assert spark.table(rs.SECURE_VIEW).count() == 0


def test_visible_customers_within_five_percent(spark, ddir):
    exact = dict(duck(ddir).execute("""
        SELECT e.username, count(DISTINCT g.customer_id) FROM entitlements e LEFT JOIN geo_orders g ON e.restriction_level = 'Region'
          OR (e.restriction_level = 'Sub Region' AND e.data_restriction_level = g.sub_region)
          OR (e.restriction_level = 'Country' AND e.data_restriction_level = g.country_code) GROUP BY ALL""").fetchall())
    got = dict(rows_of_spark(rs.rls_visible_customers_all_users(spark, ddir)))
    assert set(got) == set(exact)
    assert all(abs(got[u] - n) <= 0.05 * n for u, n in exact.items())


def test_past_access_is_counted_without_comparing_all_rows(spark, sf001):
    plan = rs.rls_access_when_placed(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
