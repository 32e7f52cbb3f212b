import pytest

from tollgate.functions.identity import set_principal
from tollgate.operators import masking as mk
from tollgate.plans import governed_views as gv
from tollgate.sources.tables import path_sql

EDGES = "member string, group_name string"


def _publish(spark, database):
    # Invented people: bo reaches SEC_ADMINS through a chain of groups with a cycle in it.
    members = [("bo", "g1"), ("g1", "g2"), ("g2", "g1"), ("g2", "g3"), ("g3", "SEC_ADMINS"), ("cy", "other")]
    tables = {
        "geo_orders": spark.createDataFrame([(1, "C1", "S1"), (2, "C2", None)], "order_id long, country_code string, sub_region string"),
        "entitlements": spark.createDataFrame([("bo", "Country", "C1")], "username string, restriction_level string, data_restriction_level string"),
        "card_holders": spark.createDataFrame([(1, "4111", "free text"), (2, None, None)], "customer_id long, credit_card_number string, notes string"),
        "memberships": spark.createDataFrame(members, EDGES),
    }
    gv.publish(spark, database, tables)


def test_is_member_function(spark, tmp_path):
    path = str(tmp_path / "memberships")
    spark.createDataFrame([("ann", "a"), ("a", "b"), ("b", "a"), ("b", "c's")], EDGES).write.parquet(path)
    mk.register_is_member(spark, path_sql(path))
    check = lambda g: spark.sql(f"SELECT {mk.IS_MEMBER_FUNCTION}(:g)", args={"g": g}).first()[0]
    set_principal(spark, "ann")
    assert [check(g) for g in ("a", "b", "c's", "d", "ann")] == [True, True, True, False, False]
    set_principal(spark, "nobody")
    assert not check("a")
