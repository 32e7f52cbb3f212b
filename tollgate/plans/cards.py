"""Card-holder jobs: per-caller masking, masked secure order reports, number checks and leak scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import cards as fc
from tollgate.functions.identity import set_principal
from tollgate.operators import masking as mk
from tollgate.operators import row_policy as rp
from tollgate.plans import principals as pr
from tollgate.plans import row_security as rs
from tollgate.session import results_path
from tollgate.sources.storage import write_quarantine
from tollgate.sources.tables import Tables, path_sql

ADMIN_GROUP = "SEC_ADMINS"
MASKED_VIEW = "card_holders_masked"


def masked_card_holders_for_user(
    spark: SparkSession, data_dir: str, user: str | None = None, group: str = ADMIN_GROUP
) -> DataFrame:
    """Card holders as one caller sees them, through a view that checks membership per query."""
    t = Tables(spark, data_dir)
    mk.publish_masked_view(
        spark, MASKED_VIEW, path_sql(t.path("card_holders")), t.card_holders.columns, {"credit_card_number": group}, path_sql(t.path("memberships"))
    )
    user = user if user is not None else pr.first_member(t.memberships)
    set_principal(spark, user)
    return spark.table(MASKED_VIEW)


MASKED_CARD_HOLDERS_FOR_USER_SQL = pr._CLOSURE_CTE + """
SELECT customer_id, customer_name, city, state, zip_code, brand,
  CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.member = (SELECT min(member) FROM memberships)
                    AND c.group_name = 'SEC_ADMINS')
       THEN credit_card_number ELSE '******' END AS credit_card_number,
  notes
FROM card_holders
"""


def secure_masked_order_report(
    spark: SparkSession, data_dir: str, user: str | None = None, group: str = ADMIN_GROUP
) -> DataFrame:
    """Orders one user may see with their card holder; card numbers masked unless an admin.

    The row policy runs first, with the rules looked up when the orders are
    read. Membership is resolved once to a literal, so for non-members
    Catalyst drops the card column from the scan entirely.
    """
    t = Tables(spark, data_dir)
    user = user if user is not None else rs.first_username(t.entitlements)
    orders = rp.secure_rows(t.geo_orders, t.entitlements, user)
    visible = mk.is_member(t.memberships, user, group)
    holders = t.card_holders.select("customer_id", "customer_name", "credit_card_number")
    return orders.join(holders, "customer_id", "left").select(
        "order_id", "order_ts", "country_code", "amount", "customer_id", "customer_name",
        fc.masked(F.col("credit_card_number"), F.lit(visible)).alias("credit_card_number"),
    )


SECURE_MASKED_ORDER_REPORT_SQL = pr._CLOSURE_CTE + """,
u AS (SELECT min(username) AS name FROM entitlements),
mine AS (SELECT e.* FROM entitlements e, u WHERE e.username = u.name),
vis AS (
  SELECT g.* FROM geo_orders g
  WHERE EXISTS (
    SELECT 1 FROM mine m
    WHERE m.restriction_level = 'Region'
       OR (m.restriction_level = 'Sub Region' AND m.data_restriction_level = g.sub_region)
       OR (m.restriction_level = 'Country' AND m.data_restriction_level = g.country_code))
)
SELECT v.order_id, v.order_ts, v.country_code, v.amount, v.customer_id, h.customer_name,
  CASE WHEN EXISTS (SELECT 1 FROM c, u WHERE c.member = u.name AND c.group_name = 'SEC_ADMINS')
       THEN h.credit_card_number ELSE '******' END AS credit_card_number
FROM vis v LEFT JOIN card_holders h ON h.customer_id = v.customer_id
"""


def card_number_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Card holders whose number is missing, malformed or fails the check digit, quarantined."""
    holders = Tables(spark, data_dir).card_holders
    flagged = holders.select(
        "customer_id",
        "credit_card_number",
        fc.normalized(F.col("credit_card_number")).alias("normalized"),
        fc.card_issue(F.col("credit_card_number")).alias("issue"),
    ).where(F.col("issue").isNotNull())
    return write_quarantine(spark, flagged, quarantine_path or results_path(spark, data_dir, "card_number_issues"))


def luhn_sql(d: str) -> str:
    digit = f"CAST(substr({d}, length({d}) - i, 1) AS INTEGER)"
    return (
        f"list_sum(list_transform(range(length({d})), lambda i: CASE WHEN i % 2 = 1 THEN "
        f"(CASE WHEN 2 * {digit} > 9 THEN 2 * {digit} - 9 ELSE 2 * {digit} END) ELSE {digit} END)) % 10 = 0"
    )


CARD_NUMBER_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT customer_id, credit_card_number, normalized,
    CASE
      WHEN credit_card_number IS NULL THEN 'missing'
      WHEN NOT regexp_full_match(normalized, '[0-9]{{13,19}}') THEN 'bad_format'
      WHEN NOT ({luhn_sql("normalized")}) THEN 'bad_check_digit'
    END AS issue
  FROM (SELECT *, regexp_replace(credit_card_number, '[ -]', '', 'g') AS normalized FROM card_holders)
) WHERE issue IS NOT NULL
"""


def card_number_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders whose free-text notes hold a valid card number, and whether it is their own."""
    holders = Tables(spark, data_dir).card_holders
    found = holders.select(
        "customer_id",
        fc.leaked_numbers(F.col("notes")).alias("_found"),
        fc.normalized(F.col("credit_card_number")).alias("_own"),
    )
    return found.where(F.size("_found") > 0).select(
        "customer_id",
        F.size("_found").cast("int").alias("leaks"),
        F.coalesce(F.exists("_found", lambda x: x == F.col("_own")), F.lit(False)).alias("matches_own_card"),
    )


CARD_NUMBER_LEAK_SCAN_SQL = f"""
WITH runs AS (
  SELECT customer_id, regexp_replace(credit_card_number, '[ -]', '', 'g') AS own,
         unnest(regexp_extract_all(notes, '[0-9](?:[ -]?[0-9])*')) AS run
  FROM card_holders WHERE notes IS NOT NULL
),
d AS (SELECT customer_id, own, regexp_replace(run, '[ -]', '', 'g') AS digits FROM runs),
ok AS (SELECT * FROM d WHERE length(digits) BETWEEN 13 AND 19 AND {luhn_sql("digits")})
SELECT customer_id, CAST(count(*) AS INTEGER) AS leaks,
  coalesce(bool_or(digits = own), false) AS matches_own_card
FROM ok GROUP BY customer_id
"""
