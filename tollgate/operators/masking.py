"""Column masking by group membership.

Masking views look the caller's groups up when they are read, nested groups
included, so one view answers each caller differently and follows later
changes of memberships. DataFrame code resolves membership once to a
boolean literal instead; Catalyst then folds the mask, and when the
caller is not a member the masked column is not even read from storage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.cards import masked
from tollgate.functions.identity import declare_principal, principal_sql
from tollgate.operators import membership as mb

IS_MEMBER_FUNCTION = "tollgate_is_member"


def caller_groups_sql(memberships: str, who: str) -> str:
    """SQL: the groups that ``who`` is in, directly or nested, as one array, or NULL for none.

    Views can't loop, so the search runs inside one expression: it follows the
    group-to-group edges from the groups found last until a step finds no new
    one, however deep the nesting. Cycles end it too. It holds the edges between
    groups, not those of users, and runs once per query.
    """
    edges = (
        f"(SELECT coalesce(collect_list(struct({mb.MEMBER}, groups)), array()) FROM (SELECT {mb.MEMBER}, collect_set({mb.GROUP}) AS groups "
        f"FROM {memberships} WHERE {mb.MEMBER} IN (SELECT {mb.GROUP} FROM {memberships}) GROUP BY {mb.MEMBER}))"
    )
    direct = f"(SELECT coalesce(collect_set({mb.GROUP}), array()) FROM {memberships} WHERE {mb.MEMBER} = {who})"
    above = "flatten(transform(filter(edges, e -> array_contains(s.new, e.member)), e -> e.groups))"
    step = f"transform(array(array_except({above}, s.seen)), n -> named_struct('seen', concat(s.seen, n), 'new', n))[0]"
    search = (
        "aggregate(sequence(0, size(edges)), named_struct('seen', direct, 'new', direct), "
        f"(s, i) -> IF(size(s.new) = 0, s, {step})).seen"
    )
    return f"(SELECT any_value(found) FROM (SELECT {search} AS found FROM (SELECT {edges} AS edges, {direct} AS direct FROM range(1))))"


def membership_check_sql(memberships: str, group: str, who: str | None = None) -> str:
    """SQL: is the caller in ``group``? Evaluated once per query, so the masked table is streamed without any join.

    ``memberships`` is a table name or a path such as parquet.`/data/memberships`. A path also finds
    what other sessions wrote since; for a name, Spark remembers the files of its first read.
    """
    quoted = group.replace("\\", "\\\\").replace("'", "\\'")
    return f"((SELECT count(1) FROM range(1) WHERE array_contains({caller_groups_sql(memberships, who or principal_sql())}, '{quoted}')) > 0)"


def register_is_member(spark: SparkSession, memberships: str) -> None:
    """Define the SQL function ``is_member(group)`` over a memberships table or path."""
    declare_principal(spark)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {IS_MEMBER_FUNCTION}(g STRING) RETURNS BOOLEAN "
        f"RETURN coalesce(array_contains({caller_groups_sql(memberships, principal_sql())}, g), false)"
    )


def masked_select_sql(source: str, columns: list[str], masked_columns: dict[str, str], memberships: str, who: str | None = None) -> str:
    """SQL of a query masking ``masked_columns`` (column -> admin group) for non-members."""
    select = []
    for c in columns:
        if c in masked_columns:
            check = membership_check_sql(memberships, masked_columns[c], who)
            select.append(f"CASE WHEN {check} THEN CAST({c} AS STRING) ELSE '******' END AS {c}")
        else:
            select.append(c)
    return f"SELECT {', '.join(select)} FROM {source}"


def publish_masked_view(
    spark: SparkSession, view: str, source: str, columns: list[str], masked_columns: dict[str, str], memberships: str
) -> None:
    """A session view that masks by the session's principal."""
    declare_principal(spark)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {masked_select_sql(source, columns, masked_columns, memberships)}")


def is_member(memberships: DataFrame, user: str, group: str) -> bool:
    """Whether ``user`` reaches ``group`` through direct or nested membership."""
    reach = mb.closure_from(memberships, user)
    return not reach.where(F.col(mb.GROUP) == F.lit(group)).isEmpty()


def mask_columns(df: DataFrame, columns: Iterable[str], visible: bool) -> DataFrame:
    """Replace ``columns`` with the mask unless ``visible``; names and positions are kept."""
    wanted = set(columns)
    return df.select(
        *[masked(F.col(c), F.lit(visible)).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )
