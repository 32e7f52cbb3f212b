"""Row-level security driven by an entitlement table.

An entitlement row ``(username, restriction_level, data_restriction_level)``
lets a user see fact rows. The unrestricted level shows every row, including
rows whose geography is NULL; every other level names the fact column its
value is compared with. Matching is exact and case-sensitive, NULL matches
nothing, unknown levels grant nothing, and a user without rules sees nothing.

Plans are built so the fact table is only ever streamed. The values of a
user's rules become IN-subqueries by level, i.e. existence joins whose build
side is one user's rules. All-user reports first collapse the facts to one
row per geography cell with a partial aggregate, so a hot country costs
nothing extra.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.identity import declare_principal, principal_sql
from tollgate.session import materialize

USER = "username"
LEVEL = "restriction_level"
VALUE = "data_restriction_level"

# Entitlement levels of the geography hierarchy and the fact column each compares.
GEO_LEVELS: Mapping[str, str] = {"Sub Region": "sub_region", "Country": "country_code"}
# The level that shows every row whatever its value.
ALL_ROWS_LEVEL = "Region"
KNOWN_LEVELS = (ALL_ROWS_LEVEL, *GEO_LEVELS)


def rules_of(entitlements: DataFrame, user: str) -> DataFrame:
    return entitlements.where(F.col(USER) == F.lit(user))


def visibility(
    facts: DataFrame,
    rules: DataFrame,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> Column:
    """Boolean predicate over ``facts``: some rule in ``rules`` shows the row.

    ``rules`` holds one principal's entitlement rows. The unrestricted check
    is a scalar subquery evaluated once; each level is an IN-subquery that
    Catalyst plans as an existence join on the level's column.
    """
    unrestricted = (
        rules.where(F.col(LEVEL) == F.lit(all_rows_level)).select(F.count(F.lit(1))).scalar()
    )
    cond = unrestricted > F.lit(0)
    for level, column in levels.items():
        values = rules.where(F.col(LEVEL) == F.lit(level)).select(VALUE)
        cond = cond | facts[column].isin(values)
    return cond


def secure_rows(
    facts: DataFrame,
    entitlements: DataFrame,
    user: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> DataFrame:
    """Fact rows visible to ``user``, each input row once, columns unchanged.

    The rules are looked up when the rows are read, so a rule taken away since
    then no longer shows anything.
    """
    mine = rules_of(entitlements, user).select(LEVEL, VALUE)
    return facts.where(visibility(facts, mine, levels, all_rows_level))


def secure_select_sql(
    facts: str,
    rules: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
    who: str | None = None,
) -> str:
    """SQL of the fact rows that a caller may see: ``who``, or the session's principal."""
    who = who or principal_sql()
    mine = f"SELECT r.{VALUE} FROM {rules} r WHERE r.{USER} = {who} AND r.{LEVEL} = "
    parts = [
        f"(SELECT count(1) FROM {rules} r WHERE r.{USER} = {who} "
        f"AND r.{LEVEL} = '{_quote(all_rows_level)}') > 0"
    ]
    for level, column in levels.items():
        parts.append(f"f.{column} IN ({mine}'{_quote(level)}')")
    where = "\n   OR ".join(parts)
    return f"SELECT f.* FROM {facts} f\nWHERE {where}"


def publish_secure_view(
    spark: SparkSession,
    view: str,
    facts_view: str,
    rules_view: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> None:
    """Register a dynamic view that re-evaluates the row policy for each caller."""
    declare_principal(spark)
    query = secure_select_sql(facts_view, rules_view, levels, all_rows_level)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS\n{query}")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def entitlement_join(
    facts: DataFrame,
    entitlements: DataFrame,
    user: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> DataFrame:
    """Each fact row paired with every rule of ``user`` that shows it.

    Rows matched by several rules repeat, and the rule's columns follow the
    fact columns. A user's rules are gathered by value, so that each fact row
    meets at most one row per level; the gathered rules are then unfolded.
    """
    mine = rules_of(entitlements, user).withColumn("_rule", F.struct(*entitlements.columns))
    gathered = F.collect_list("_rule").alias("_rules")
    found = [mine.where(F.col(LEVEL) == F.lit(all_rows_level)).agg(gathered).scalar()]
    rows = facts
    for i, (level, column) in enumerate(levels.items()):
        shown = mine.where((F.col(LEVEL) == F.lit(level)) & F.col(VALUE).isNotNull()).groupBy(F.col(VALUE).alias(f"_value{i}")).agg(gathered.alias(f"_rules{i}"))
        rows = rows.join(shown, F.col(column) == F.col(f"_value{i}"), "left")
        found.append(F.coalesce(F.col(f"_rules{i}"), F.array()))
    rule = F.explode(F.concat(*found)).alias("_rule")
    return rows.select(*facts.columns, rule).select(*facts.columns, "_rule.*")


def geography_cells(
    facts: DataFrame, keys: list[str], measure: str | None = None
) -> DataFrame:
    """One row per combination of the policy columns, with its row count and measure sum."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if measure:
        aggs.append(F.sum(measure).alias("measure"))
    return facts.groupBy(*keys).agg(*aggs)


def visible_totals(
    facts: DataFrame,
    entitlements: DataFrame,
    measure: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> DataFrame:
    """Per user with rules: rows and the ``measure`` total the policy shows them.

    Visibility depends only on the policy columns, so facts are reduced to
    geography cells first. Users with a rule on the unrestricted level get
    the grand total; the others sum the distinct cells their rules reach,
    so a cell reached by two rules counts once.
    """
    keys = list(dict.fromkeys(levels.values()))
    cells = geography_cells(facts, keys, measure)
    users = entitlements.select(USER).distinct()
    unrestricted = (
        entitlements.where(F.col(LEVEL) == F.lit(all_rows_level))
        .select(USER).distinct().withColumn("_all", F.lit(True))
    )
    reached = None
    for level, column in levels.items():
        vals = (
            entitlements.where((F.col(LEVEL) == F.lit(level)) & F.col(VALUE).isNotNull())
            .select(USER, F.col(VALUE).alias("_v")).distinct()
        )
        hit = vals.join(cells, vals["_v"] == cells[column]).select(USER, *keys, "rows", "measure")
        reached = hit if reached is None else reached.unionByName(hit)
    per_user = (
        reached.dropDuplicates([USER, *keys])
        .groupBy(USER)
        .agg(F.sum("rows").alias("_rows"), F.sum("measure").alias("_measure"))
    )
    total_rows = cells.select(F.sum("rows")).scalar()
    total_measure = cells.select(F.sum("measure")).scalar()
    return (
        users.join(unrestricted, USER, "left")
        .join(per_user, USER, "left")
        .select(
            USER,
            F.when(F.col("_all"), F.coalesce(total_rows, F.lit(0)))
            .otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint").alias("visible_rows"),
            F.when(F.col("_all"), F.coalesce(total_measure, F.lit(0.0)))
            .otherwise(F.coalesce("_measure", F.lit(0.0))).cast("double").alias("visible_amount"),
        )
    )


def coverage_by(
    facts: DataFrame,
    entitlements: DataFrame,
    group_column: str,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> DataFrame:
    """Per non-NULL value of ``group_column``: its fact rows and how many users see any of them.

    Unrestricted users see every group, so they are counted once as a
    constant instead of being paired with each group.
    """
    keys = list(dict.fromkeys([group_column, *levels.values()]))
    present = facts.where(F.col(group_column).isNotNull())
    groups = present.groupBy(group_column).agg(F.count(F.lit(1)).alias("order_rows"))
    cells = present.select(*keys).distinct()
    unrestricted = (
        entitlements.where(F.col(LEVEL) == F.lit(all_rows_level)).select(USER).distinct()
    )
    n_unrestricted = unrestricted.select(F.count(F.lit(1))).scalar()
    reached = None
    for level, column in levels.items():
        vals = (
            entitlements.where((F.col(LEVEL) == F.lit(level)) & F.col(VALUE).isNotNull())
            .select(USER, F.col(VALUE).alias("_v")).distinct()
        )
        hit = vals.join(cells, vals["_v"] == cells[column]).select(USER, group_column)
        reached = hit if reached is None else reached.unionByName(hit)
    counted = (
        reached.join(unrestricted, USER, "left_anti")
        .distinct()
        .groupBy(group_column)
        .agg(F.count(F.lit(1)).alias("_users"))
    )
    return groups.join(counted, group_column, "left").select(
        group_column,
        F.col("order_rows").cast("bigint").alias("order_rows"),
        (F.coalesce("_users", F.lit(0)) + n_unrestricted).cast("bigint").alias("users_with_access"),
    )


def rule_issues(
    entitlements: DataFrame,
    principals: DataFrame,
    facts: DataFrame,
    levels: Mapping[str, str] = GEO_LEVELS,
    all_rows_level: str = ALL_ROWS_LEVEL,
) -> DataFrame:
    """Entitlement rows that can never show anything, each with the first reason.

    Reasons in order: unknown_user, unknown_level, null_value, unmatched_value.
    """
    users = (
        principals.where(F.col("kind") == "USER")
        .select(F.col("principal_name").alias(USER)).distinct().withColumn("_known", F.lit(True))
    )
    known_values = None
    for level, column in levels.items():
        vals = (
            facts.where(F.col(column).isNotNull()).select(F.col(column).alias(VALUE)).distinct()
            .withColumn(LEVEL, F.lit(level))
        )
        known_values = vals if known_values is None else known_values.unionByName(vals)
    known_values = known_values.withColumn("_matched", F.lit(True))
    cols = entitlements.columns
    level = F.col(LEVEL)
    valued_levels = list(levels)
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(~level.isin(all_rows_level, *valued_levels), F.lit("unknown_level"))
        .when(level.isin(*valued_levels) & F.col(VALUE).isNull(), F.lit("null_value"))
        .when(level.isin(*valued_levels) & F.col("_matched").isNull(), F.lit("unmatched_value"))
    )
    return (
        entitlements.join(users, USER, "left")
        .join(known_values, [LEVEL, VALUE], "left")
        .select(*cols, issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def users_without_rules(principals: DataFrame, entitlements: DataFrame) -> DataFrame:
    """USER principals with no entitlement row: the row policy shows them nothing."""
    users = principals.where(F.col("kind") == "USER")
    return users.join(
        entitlements.select(F.col(USER).alias("principal_name")), "principal_name", "left_anti"
    )


def cell_key(levels: Mapping[str, str] = GEO_LEVELS) -> Column:
    """A text that is equal for facts which the row policy can't tell apart, NULLs included."""
    return F.to_json(F.struct(*dict.fromkeys(levels.values())))


def rules_by_cell(rules: DataFrame, cells: DataFrame, levels: Mapping[str, str] = GEO_LEVELS, all_rows_level: str = ALL_ROWS_LEVEL) -> DataFrame:
    """Each rule with every geography cell that it shows, all its columns kept.

    ``cells`` holds one row per combination of the policy columns with its ``cell``.
    """
    every = cells.select(F.collect_list("cell")).scalar()
    everywhere = rules.where(F.col(LEVEL) == all_rows_level).withColumn("cell", F.explode(every))
    for level, column in levels.items():
        mine = rules.where(F.col(LEVEL) == level)
        everywhere = everywhere.union(mine.join(cells.select("cell", F.col(column).alias("_value")), F.col(VALUE) == F.col("_value")).drop("_value"))
    return everywhere


def merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods [start, stop) of each key with overlapping and touching ones joined; a NULL ``stop`` is open."""
    order = Window.partitionBy(*keys).orderBy("start")
    far = F.coalesce("stop", F.lit("9999-12-31").cast("timestamp"))
    before = F.max(far).over(order.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum((F.col("start") > F.coalesce("_before", "start")).cast("int")).over(order)
    return (
        periods.withColumn("_before", before).withColumn("_part", part).groupBy(*keys, "_part")
        .agg(F.min("start").alias("start"), F.when(F.count("stop") == F.count("*"), F.max("stop")).alias("stop")).drop("_part")
    )


def rows_before(facts: DataFrame, points: DataFrame) -> DataFrame:
    """Facts (cell, ts) before each point (cell, ts): ``rows`` per distinct point.

    Whole days are counted once; only the days that a point lies in are looked at
    by the moment. So no cell is sorted in one task.
    """
    day = F.expr("unix_micros(ts) div 86400000000").alias("day")
    points = points.select("cell", "ts", day).distinct()
    days = facts.groupBy("cell", day).agg(F.count("*").alias("n"))
    marked = points.groupBy("cell", "day").agg(F.lit(0).cast("long").alias("n"))
    order = Window.partitionBy("cell").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = days.union(marked).groupBy("cell", "day").agg(F.sum("n").alias("n")).withColumn("earlier", F.sum("n").over(order) - F.col("n"))
    moments = facts.select("cell", "ts", day).join(marked.select("cell", "day"), ["cell", "day"], "left_semi").groupBy("cell", "day", "ts").agg(F.count("*").alias("n"))
    both = moments.select("cell", "day", "ts", "n", F.lit(False).alias("point")).union(points.select("cell", "day", "ts", F.lit(0), F.lit(True)))
    within = Window.partitionBy("cell", "day").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    counted = both.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).where("point")
    return counted.join(whole.select("cell", "day", "earlier"), ["cell", "day"]).select("cell", "ts", (F.col("earlier") + F.col("within")).alias("rows"))


def access_then_and_now(facts: DataFrame, time: str, held: DataFrame, revoked: DataFrame, levels: Mapping[str, str] = GEO_LEVELS) -> DataFrame:
    """Per user with rules, past ones included: facts seen both at their own ``time`` and now, only then, and only now.

    Facts are reduced to geography cells. A user's rules for a cell give periods
    of sight, and each period is the difference of two counts: facts before its end
    and facts before its start.
    """
    placed = facts.select(cell_key(levels).alias("cell"), F.col(time).alias("ts"), *dict.fromkeys(levels.values()))
    cells = materialize(placed.groupBy("cell", *dict.fromkeys(levels.values())).agg(F.count("*").alias("total")))
    now = rules_by_cell(held.select(USER, LEVEL, VALUE).distinct(), cells, levels).select(USER, "cell").distinct().withColumn("now", F.lit(True))
    columns = [USER, LEVEL, VALUE, F.col("granted_ts").alias("start")]
    spells = held.select(*columns, F.lit(None).cast("timestamp").alias("stop")).union(revoked.where("revoked_ts > granted_ts").select(*columns, "revoked_ts"))
    seen = materialize(merged_periods(rules_by_cell(spells.distinct(), cells, levels), [USER, "cell"]))
    points = seen.select("cell", F.col("start").alias("ts")).union(seen.where("stop is not null").select("cell", "stop"))
    before = materialize(rows_before(placed.select("cell", "ts"), points))
    then = (
        seen.join(before.toDF("cell", "start", "_from"), ["cell", "start"]).join(before.toDF("cell", "stop", "_to"), ["cell", "stop"], "left")
        .join(cells.select("cell", "total"), "cell").groupBy(USER, "cell").agg(F.sum(F.coalesce("_to", "total") - F.col("_from")).alias("then"))
    )
    both = now.join(then, [USER, "cell"], "full").join(cells.select("cell", "total"), "cell")
    count = F.coalesce("then", F.lit(0))
    sums = both.groupBy(USER).agg(
        F.sum(F.when(F.col("now"), count).otherwise(0)).alias("then_and_now"),
        F.sum(F.when(F.col("now"), 0).otherwise(count)).alias("then_only"),
        F.sum(F.when(F.col("now"), F.col("total") - count).otherwise(0)).alias("now_only"),
    )
    users = held.select(USER).union(revoked.select(USER)).distinct()
    return users.join(sums, USER, "left").select(USER, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("then_and_now", "then_only", "now_only")])


#: Sketches of 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def visible_distinct(facts: DataFrame, column: str, entitlements: DataFrame, levels: Mapping[str, str] = GEO_LEVELS) -> DataFrame:
    """Per user with rules, about how many different values of ``column`` (``approx_distinct``) they can see.

    One scan makes a sketch for each geography cell. Users who see the same cells
    share one union of sketches.
    """
    cells = materialize(
        facts.groupBy(cell_key(levels).alias("cell"), *dict.fromkeys(levels.values())).agg(F.hll_sketch_agg(column, SKETCH_BITS).alias("sketch"))
    )
    seen = rules_by_cell(entitlements.select(USER, LEVEL, VALUE).distinct(), cells, levels)
    views = materialize(seen.groupBy(USER).agg(F.array_sort(F.collect_set("cell")).alias("cells")))
    counts = (
        views.select("cells").distinct().select("cells", F.explode("cells").alias("cell")).join(cells.select("cell", "sketch"), "cell")
        .groupBy("cells").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    )
    found = views.join(counts, "cells").select(USER, "n")
    return entitlements.select(USER).distinct().join(found, USER, "left").select(USER, F.coalesce("n", F.lit(0)).cast("bigint").alias("approx_distinct"))
