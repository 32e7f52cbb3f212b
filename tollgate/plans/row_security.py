"""Row-security jobs over the ``geo_orders`` fact and the ``entitlements`` rules.

Each job takes a Spark session and the folder holding the tables. The
``*_SQL`` constants beside them state the same results in plain SQL over
tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.identity import set_principal
from tollgate.functions.timefmt import utc_literal
from tollgate.operators import row_policy as rp
from tollgate.session import results_path
from tollgate.sources.storage import write_quarantine
from tollgate.sources.tables import Tables, path_sql

FACTS_VIEW = "tollgate_geo_orders"
RULES_VIEW = "tollgate_entitlements"
SECURE_VIEW = "orders_secure"


def first_username(entitlements: DataFrame) -> str | None:
    return entitlements.agg(F.min(rp.USER)).first()[0]


def register_inputs(spark: SparkSession, data_dir: str) -> Tables:
    t = Tables(spark, data_dir)
    for view, table in ((FACTS_VIEW, "geo_orders"), (RULES_VIEW, "entitlements")):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {path_sql(t.path(table))}")
    return t


def secure_orders_for_user(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """Orders one caller may see, through a view that re-binds the caller per query."""
    t = register_inputs(spark, data_dir)
    user = user if user is not None else first_username(t.entitlements)
    rp.publish_secure_view(spark, SECURE_VIEW, FACTS_VIEW, RULES_VIEW)
    set_principal(spark, user)
    return spark.table(SECURE_VIEW)


SECURE_ORDERS_FOR_USER_SQL = """
WITH mine AS (
  SELECT * FROM entitlements
  WHERE username = (SELECT min(username) FROM entitlements)
)
SELECT g.* FROM geo_orders g
WHERE EXISTS (
  SELECT 1 FROM mine m
  WHERE m.restriction_level = 'Region'
     OR (m.restriction_level = 'Sub Region' AND m.data_restriction_level = g.sub_region)
     OR (m.restriction_level = 'Country' AND m.data_restriction_level = g.country_code)
)
"""


def secure_orders_entitlement_join(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> DataFrame:
    """Orders joined to each matching rule of the caller, duplicates and rule columns kept."""
    t = Tables(spark, data_dir)
    ents = t.entitlements
    user = user if user is not None else first_username(ents)
    return rp.entitlement_join(t.geo_orders, ents, user)


SECURE_ORDERS_ENTITLEMENT_JOIN_SQL = """
SELECT g.*, e.username, e.restriction_level, e.data_restriction_level, e.granted_ts
FROM geo_orders g
JOIN entitlements e
  ON e.username = (SELECT min(username) FROM entitlements)
 AND (e.restriction_level = 'Region'
      OR (e.restriction_level = 'Sub Region' AND e.data_restriction_level = g.sub_region)
      OR (e.restriction_level = 'Country' AND e.data_restriction_level = g.country_code))
"""


def rls_visible_totals_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount the row policy shows each user with rules."""
    t = Tables(spark, data_dir)
    return rp.visible_totals(t.geo_orders, t.entitlements, "amount")


RLS_VISIBLE_TOTALS_ALL_USERS_SQL = """
SELECT u.username,
       CAST(count(g.order_id) AS BIGINT) AS visible_rows,
       CAST(coalesce(sum(g.amount), 0.0) AS DOUBLE) AS visible_amount
FROM (SELECT DISTINCT username FROM entitlements) u
LEFT JOIN geo_orders g ON EXISTS (
  SELECT 1 FROM entitlements m
  WHERE m.username = u.username
    AND (m.restriction_level = 'Region'
         OR (m.restriction_level = 'Sub Region' AND m.data_restriction_level = g.sub_region)
         OR (m.restriction_level = 'Country' AND m.data_restriction_level = g.country_code)))
GROUP BY u.username
"""


def rls_coverage_by_sub_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-region: its order rows and how many users see at least one of them."""
    t = Tables(spark, data_dir)
    return rp.coverage_by(t.geo_orders, t.entitlements, "sub_region")


RLS_COVERAGE_BY_SUB_REGION_SQL = """
WITH cells AS (SELECT DISTINCT sub_region, country_code FROM geo_orders WHERE sub_region IS NOT NULL),
seen AS (
  SELECT DISTINCT c.sub_region, e.username
  FROM cells c JOIN entitlements e
    ON e.restriction_level = 'Region'
    OR (e.restriction_level = 'Sub Region' AND e.data_restriction_level = c.sub_region)
    OR (e.restriction_level = 'Country' AND e.data_restriction_level = c.country_code)
)
SELECT g.sub_region, CAST(g.n AS BIGINT) AS order_rows,
       CAST((SELECT count(*) FROM seen s WHERE s.sub_region = g.sub_region) AS BIGINT) AS users_with_access
FROM (SELECT sub_region, count(*) AS n FROM geo_orders WHERE sub_region IS NOT NULL GROUP BY sub_region) g
"""


def entitlement_rule_audit(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Entitlement rows that can never grant access, written to a quarantine table."""
    t = Tables(spark, data_dir)
    flagged = rp.rule_issues(t.entitlements, t.principals, t.geo_orders)
    return write_quarantine(spark, flagged, quarantine_path or results_path(spark, data_dir, "entitlement_rule_issues"))


ENTITLEMENT_RULE_AUDIT_SQL = """
SELECT e.username, e.restriction_level, e.data_restriction_level, e.granted_ts,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM principals p WHERE p.principal_name = e.username AND p.kind = 'USER')
      THEN 'unknown_user'
    WHEN e.restriction_level NOT IN ('Region', 'Sub Region', 'Country') THEN 'unknown_level'
    WHEN e.data_restriction_level IS NULL AND e.restriction_level <> 'Region' THEN 'null_value'
    WHEN e.restriction_level = 'Country'
         AND NOT EXISTS (SELECT 1 FROM geo_orders g WHERE g.country_code = e.data_restriction_level)
      THEN 'unmatched_value'
    WHEN e.restriction_level = 'Sub Region'
         AND NOT EXISTS (SELECT 1 FROM geo_orders g WHERE g.sub_region = e.data_restriction_level)
      THEN 'unmatched_value'
  END AS issue
FROM entitlements e
WHERE issue IS NOT NULL
"""


def users_without_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """USER principals that no entitlement row names."""
    t = Tables(spark, data_dir)
    return rp.users_without_rules(t.principals, t.entitlements).select(
        "principal_name", "display_name", "active"
    )


USERS_WITHOUT_ENTITLEMENT_SQL = """
SELECT principal_name, display_name, active FROM principals p
WHERE kind = 'USER' AND NOT EXISTS (SELECT 1 FROM entitlements e WHERE e.username = p.principal_name)
"""


DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def rls_visible_totals_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows and amount each user could see with only the rules granted by ``as_of``, for access audits."""
    t = Tables(spark, data_dir)
    granted = t.entitlements.where(F.col("granted_ts") <= utc_literal(as_of))
    return rp.visible_totals(t.geo_orders, granted, "amount")


RLS_VISIBLE_TOTALS_AS_OF_SQL = """
WITH e AS (SELECT * FROM entitlements WHERE granted_ts <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT u.username,
       CAST(count(g.order_id) AS BIGINT) AS visible_rows,
       CAST(coalesce(sum(g.amount), 0.0) AS DOUBLE) AS visible_amount
FROM (SELECT DISTINCT username FROM e) u
LEFT JOIN geo_orders g ON EXISTS (
  SELECT 1 FROM e m
  WHERE m.username = u.username
    AND (m.restriction_level = 'Region'
         OR (m.restriction_level = 'Sub Region' AND m.data_restriction_level = g.sub_region)
         OR (m.restriction_level = 'Country' AND m.data_restriction_level = g.country_code)))
GROUP BY u.username
"""


def entitlements_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Row-security rules in force at a moment, those revoked since included, with their earliest grant."""
    t = Tables(spark, data_dir)
    at = F.lit(moment)
    columns = [rp.USER, rp.LEVEL, rp.VALUE, "granted_ts"]
    held = t.entitlements.where(F.col("granted_ts") <= at).select(*columns)
    revoked = t.revoked_entitlements.where((F.col("granted_ts") <= at) & (F.col("revoked_ts") > at)).select(*columns)
    return held.union(revoked).groupBy(*columns[:3]).agg(F.min("granted_ts").alias("granted_ts"))


ENTITLEMENTS_AS_OF_SQL = """
SELECT username, restriction_level, data_restriction_level, min(granted_ts) AS granted_ts
FROM (
  SELECT username, restriction_level, data_restriction_level, granted_ts FROM entitlements
  WHERE granted_ts <= TIMESTAMP '2024-07-01'
  UNION ALL
  SELECT username, restriction_level, data_restriction_level, granted_ts FROM revoked_entitlements
  WHERE granted_ts <= TIMESTAMP '2024-07-01' AND revoked_ts > TIMESTAMP '2024-07-01'
) GROUP BY ALL
"""


def rls_access_when_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how the orders they see today differ from those they could see when each was placed."""
    t = Tables(spark, data_dir)
    return rp.access_then_and_now(t.geo_orders, "order_ts", t.entitlements, t.revoked_entitlements)


RLS_ACCESS_WHEN_PLACED_SQL = """
WITH r AS (
  SELECT username, restriction_level, data_restriction_level, granted_ts, NULL AS revoked_ts, true AS held FROM entitlements
  UNION ALL SELECT username, restriction_level, data_restriction_level, granted_ts, revoked_ts, false FROM revoked_entitlements
),
o AS (SELECT row_number() OVER () AS id, order_ts, sub_region, country_code FROM geo_orders),
seen AS (
  SELECT r.username, o.id, bool_or(r.held) AS now,
    bool_or(r.granted_ts <= o.order_ts AND (r.revoked_ts IS NULL OR r.revoked_ts > o.order_ts)) AS then_seen
  FROM r JOIN o ON r.restriction_level = 'Region'
    OR (r.restriction_level = 'Sub Region' AND r.data_restriction_level = o.sub_region)
    OR (r.restriction_level = 'Country' AND r.data_restriction_level = o.country_code)
  GROUP BY ALL
)
SELECT u.username, count(*) FILTER (WHERE now AND then_seen) AS then_and_now,
  count(*) FILTER (WHERE NOT now AND then_seen) AS then_only, count(*) FILTER (WHERE now AND NOT then_seen) AS now_only
FROM (SELECT DISTINCT username FROM r) u LEFT JOIN seen s ON s.username = u.username GROUP BY u.username
"""


def rls_visible_customers_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with rules, about how many different customers they can see."""
    t = Tables(spark, data_dir)
    return rp.visible_distinct(t.geo_orders, "customer_id", t.entitlements).withColumnRenamed("approx_distinct", "approx_customers")
