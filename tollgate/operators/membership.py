"""Principals and nested group membership.

Membership edges point from a member (user or group) to the group it
belongs to. The transitive closure is computed breadth-first and
semi-naively: each round joins only the pairs found in the previous round
with the edge table, and an anti-join drops pairs already known, so cycles
and diamonds terminate and every pair is found at its shortest depth. The
rounds are a loop over joins; each round's new pairs are cut from their
lineage with a reliable checkpoint, so every round's plan reads only
checkpointed frontiers, however deep the nesting goes.

For the full closure the group-to-group edges are closed by path doubling
(logarithmically many rounds in the nesting depth); user pairs then come
from a single join of each direct edge with its group's ancestors, so the
iteration cost does not grow with the number of users.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import materialize

MEMBER = "member"
GROUP = "group_name"


def edges_of(memberships: DataFrame) -> DataFrame:
    """Distinct (member, group_name) edges; repeated rows count once."""
    return memberships.select(MEMBER, GROUP).distinct()


def reachable(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Shortest depth from each start member to every group reachable from it.

    ``start`` holds the first hop: (member, group_name) rows, each at depth 1.
    Returns (member, group_name, depth); a member on a cycle reaches itself.
    """
    e = edges.select(F.col(MEMBER).alias("_via"), F.col(GROUP).alias("_next"))
    frontier = materialize(start.select(MEMBER, GROUP).distinct().withColumn("depth", F.lit(1)))
    reach = frontier
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.join(e, frontier[GROUP] == e["_via"])
            .select(MEMBER, F.col("_next").alias(GROUP))
            .distinct()
            .join(reach.select(MEMBER, GROUP), [MEMBER, GROUP], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = materialize(step)
        if step.isEmpty():
            return reach
        reach = reach.unionByName(step)
        frontier = step


def reachable_all(edges: DataFrame) -> DataFrame:
    """Shortest depth between every pair connected by one or more edges, by path doubling.

    Round k holds every pair whose shortest path has at most 2^k edges, with
    that exact length: joining the set with itself and keeping the minimum
    depth per pair doubles the covered length. The loop stops when a round
    adds no pair, after about log2(longest shortest path) rounds.
    """
    reach = materialize(edges.select(MEMBER, GROUP).distinct().withColumn("depth", F.lit(1)))
    size = reach.count()
    while True:
        left = reach.select(MEMBER, F.col(GROUP).alias("_mid"), F.col("depth").alias("_d1"))
        right = reach.select(F.col(MEMBER).alias("_mid"), F.col(GROUP).alias("_to"), F.col("depth").alias("_d2"))
        longer = left.join(right, "_mid").select(
            MEMBER, F.col("_to").alias(GROUP), (F.col("_d1") + F.col("_d2")).alias("depth")
        )
        grown = materialize(
            reach.unionByName(longer).groupBy(MEMBER, GROUP).agg(F.min("depth").cast("int").alias("depth"))
        )
        grown_size = grown.count()
        if grown_size == size:
            return grown
        reach, size = grown, grown_size


def closure(memberships: DataFrame) -> DataFrame:
    """Every (member, group_name, depth) pair reachable over one or more edges."""
    edges = edges_of(memberships)
    groups = edges.select(F.col(GROUP).alias(MEMBER)).distinct()
    group_edges = edges.join(groups, MEMBER, "left_semi")
    ancestors = reachable_all(group_edges)
    up = ancestors.select(
        F.col(MEMBER).alias("_via"), F.col(GROUP).alias("_up"), F.col("depth").alias("_d")
    )
    through = edges.join(up, edges[GROUP] == up["_via"]).select(
        MEMBER, F.col("_up").alias(GROUP), (F.col("_d") + 1).alias("depth")
    )
    direct = edges.withColumn("depth", F.lit(1))
    return (
        direct.unionByName(through)
        .groupBy(MEMBER, GROUP)
        .agg(F.min("depth").cast("int").alias("depth"))
    )


def refreshed(stored: DataFrame, old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a stored closure (member, group_name, depth) from the ``old`` to the ``new`` distinct edges.

    Only members that reach the start of a changed edge can gain, lose or reach
    groups at another depth. Paths are searched among those members alone; where
    one leaves them, the stored pairs of the member it arrives at still hold.
    Returns the affected members and all their pairs as they are now.
    """
    starts = old.subtract(new).union(new.subtract(old)).select(MEMBER).distinct()
    reaching = stored.join(starts.withColumnRenamed(MEMBER, GROUP), GROUP, "left_semi").select(MEMBER)
    affected = materialize(starts.union(reaching).distinct())
    edges = new.join(affected, MEMBER, "left_semi")
    among = edges.join(affected.withColumnRenamed(MEMBER, GROUP), GROUP, "left_semi")
    inside = affected.select(MEMBER, F.col(MEMBER).alias(GROUP), F.lit(0).alias("depth")).unionByName(closure(among))
    onward = edges.select(F.col(MEMBER).alias("_via"), F.col(GROUP).alias("_next"))
    left = inside.join(onward, F.col(GROUP) == F.col("_via")).select(MEMBER, F.col("_next").alias(GROUP), (F.col("depth") + 1).alias("depth"))
    left = left.groupBy(MEMBER, GROUP).agg(F.min("depth").alias("depth"))
    known = stored.join(affected, MEMBER, "left_anti").select(F.col(MEMBER).alias("_via"), F.col(GROUP).alias("_next"), F.col("depth").alias("_more"))
    beyond = left.join(known, F.col(GROUP) == F.col("_via")).select(MEMBER, F.col("_next").alias(GROUP), (F.col("depth") + F.col("_more")).alias("depth"))
    return affected, left.unionByName(beyond).groupBy(MEMBER, GROUP).agg(F.min("depth").cast("int").alias("depth"))


def closure_from(memberships: DataFrame, member: str) -> DataFrame:
    """Groups reachable from one member, with shortest depth."""
    edges = edges_of(memberships)
    return reachable(edges, edges.where(F.col(MEMBER) == F.lit(member)))


def closure_into(memberships: DataFrame, group: str) -> DataFrame:
    """Members (direct or nested) of one group, with shortest depth, as (member, group_name, depth)."""
    edges = edges_of(memberships)
    reversed_edges = edges.select(F.col(GROUP).alias(MEMBER), F.col(MEMBER).alias(GROUP))
    down = reachable(reversed_edges, reversed_edges.where(F.col(MEMBER) == F.lit(group)))
    return down.select(F.col(GROUP).alias(MEMBER), F.col(MEMBER).alias(GROUP), "depth")


def with_direct_flag(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("direct_group", F.col("depth") == 1)


def star_pattern_regex(pattern: str) -> str:
    """Regex for a whole-name match of a ``*`` pattern; other characters match themselves."""
    return "(?s)^" + ".*".join(re.escape(part.lower()) for part in pattern.split("*")) + "$"


def groups_like(principals: DataFrame, pattern: str) -> DataFrame:
    """GROUP principals whose whole name matches ``pattern`` ignoring case."""
    return principals.where(
        (F.col("kind") == "GROUP")
        & F.lower(F.col("principal_name")).rlike(star_pattern_regex(pattern))
    ).select(F.col("principal_name").alias("group_name"))


def users(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("kind") == "USER")


def cycles(memberships: DataFrame) -> DataFrame:
    """Groups reachable from themselves, with the shortest cycle length."""
    return (
        closure(memberships)
        .where(F.col(MEMBER) == F.col(GROUP))
        .select(GROUP, F.col("depth").alias("cycle_length"))
    )


def effective_sizes(memberships: DataFrame, principals: DataFrame) -> DataFrame:
    """Per GROUP principal: distinct USER principals with a direct edge, and reaching it at all."""
    user_names = users(principals).select(F.col("principal_name").alias(MEMBER))
    pairs = closure(memberships).join(user_names, MEMBER, "left_semi")
    sizes = pairs.groupBy(GROUP).agg(
        F.count_distinct(F.when(F.col("depth") == 1, F.col(MEMBER))).alias("_direct"),
        F.count_distinct(MEMBER).alias("_all"),
    )
    groups = principals.where(F.col("kind") == "GROUP").select(F.col("principal_name").alias(GROUP))
    return groups.join(sizes, GROUP, "left").select(
        GROUP,
        F.coalesce("_direct", F.lit(0)).cast("bigint").alias("direct_users"),
        F.coalesce("_all", F.lit(0)).cast("bigint").alias("all_users"),
    )


def edge_issues(memberships: DataFrame, principals: DataFrame) -> DataFrame:
    """Distinct edges pointing at unknown principals or non-groups, or recorded more than once."""
    counted = memberships.groupBy(MEMBER, GROUP).agg(F.count(F.lit(1)).alias("edge_rows"))
    p_member = principals.select(F.col("principal_name").alias(MEMBER), F.lit(True).alias("_m"))
    p_group = principals.select(F.col("principal_name").alias(GROUP), F.col("kind").alias("_gk"))
    issue = (
        F.when(F.col("_m").isNull(), F.lit("unknown_member"))
        .when(F.col("_gk").isNull(), F.lit("unknown_group"))
        .when(F.col("_gk") == "USER", F.lit("not_a_group"))
        .when(F.col("edge_rows") > 1, F.lit("repeated"))
    )
    return (
        counted.join(p_member, MEMBER, "left")
        .join(p_group, GROUP, "left")
        .select(MEMBER, GROUP, issue.alias("issue"), F.col("edge_rows").cast("bigint"))
        .where(F.col("issue").isNotNull())
    )
