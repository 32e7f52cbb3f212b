"""Row-secured orders and masked card holders as permanent catalog views.

Every session of the catalog can query the views. They show each caller what
the rules and memberships allow at that moment: both are looked up when the
view is read, nested groups included, so nothing has to be defined again when
a rule or a membership changes. The caller is current_user().
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import masking as mk
from tollgate.operators import row_policy as rp
from tollgate.plans.cards import ADMIN_GROUP
from tollgate.session import run_path
from tollgate.sources import named_tables as nt
from tollgate.sources.tables import path_sql

CALLER = "current_user()"
ORDERS_VIEW = "orders_secure"
HOLDERS_VIEW = "card_holders_masked"
#: Columns that the masked view leaves out, since free text may hold card numbers.
FREE_TEXT = ("notes",)


def publish(spark: SparkSession, database: str, tables: dict[str, DataFrame], group: str = ADMIN_GROUP) -> None:
    """Store geo_orders, entitlements, card_holders and memberships as tables of ``database``, and publish both views over them.

    The views name the tables' files by path: a session remembers which files a
    table had when it first read it, and would go on showing removed rules.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    at = {}
    for name, df in tables.items():
        path = run_path(spark, f"{database}-{name}")
        nt.store(df, f"{database}.{name}", path)
        at[name] = path_sql(path)
    orders = rp.secure_select_sql(at["geo_orders"], at["entitlements"], who=CALLER)
    columns = [c for c in tables["card_holders"].columns if c not in FREE_TEXT]
    holders = mk.masked_select_sql(at["card_holders"], columns, {"credit_card_number": group}, at["memberships"], CALLER)
    for view, query in ((ORDERS_VIEW, orders), (HOLDERS_VIEW, holders)):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")
