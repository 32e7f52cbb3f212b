import pytest
from oracle import check_against_sql, rows_of_spark

from tollgate.functions import cards as fc
from tollgate.functions.identity import set_principal
from tollgate.plans import cards as cd

CASES = [
    (cd.masked_card_holders_for_user, cd.MASKED_CARD_HOLDERS_FOR_USER_SQL),
    (cd.secure_masked_order_report, cd.SECURE_MASKED_ORDER_REPORT_SQL),
    (cd.card_number_validation, cd.CARD_NUMBER_VALIDATION_SQL),
    (cd.card_number_leak_scan, cd.CARD_NUMBER_LEAK_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_sf001(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_luhn_and_leaks(spark):
    # Invented numbers: a valid test number written three ways, a bad check digit, a short run.
    df = spark.createDataFrame(
        [
            (1, "4111111111111111", "call 4111 1111 1111 1111 or 4111-1111-1111-1112; ref 12345"),
            (2, "4111 1111-1111 1111", None),
            (3, None, "card 4111111111111111, ext  4111  1111"),
            (4, "4111111111111112", "x"),
            (5, "41111", "digits 378282246310005 end"),
        ],
        "id int, card string, notes string",
    )
    out = df.select(
        "id",
        fc.card_issue(df.card).alias("issue"),
        fc.leaked_numbers(df.notes).alias("leaks"),
    )
    got = {r[0]: (r[1], r[2]) for r in rows_of_spark(out)}
    assert got[1] == (None, ("4111111111111111",))
    assert got[2][0] is None
    assert got[3] == ("missing", ("4111111111111111",))
    assert got[4][0] == "bad_check_digit"
    assert got[5] == ("bad_format", ("378282246310005",))


def test_masked_view_follows_the_caller(spark, sf001):
    view = cd.masked_card_holders_for_user(spark, sf001, user="nobody-here")
    assert {r[0] for r in view.select("credit_card_number").distinct().collect()} == {"******"}
    set_principal(spark, "nobody-here")
    assert spark.table(cd.MASKED_VIEW).count() == view.count()
