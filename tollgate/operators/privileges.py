"""Privilege entries from a statement log, inheritance, and effective access.

Replaying GRANT, DENY and REVOKE statements in issue order looks sequential,
but each entry ``(principal, privilege, object, effect)`` only depends on the
last statement that touches it: a GRANT entry exists when the latest GRANT or
REVOKE of that privilege is a GRANT, and a DENY entry when the latest DENY or
REVOKE is a DENY. So the replay is one grouped ``max`` over
``(issued_ts, stmt_id, action)`` structs: partially aggregated on each
executor, insensitive to the arrival order of late statements, and
idempotent when re-run after a failure.

Effective access joins each user's principals (the user and every group
reaching it through nesting) with the entries on each object and its
ancestors (database, catalog).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.operators import access_blocks as ab
from tollgate.operators import membership as mb
from tollgate.session import materialize

# Privilege names a statement may carry; ALL PRIVILEGES stands for all of them.
PRIVILEGES = ("USAGE", "SELECT", "CREATE", "MODIFY", "READ_METADATA")
ALL_PRIVILEGES = "ALL PRIVILEGES"
# Object types whose rows are read and written, and the privileges audited on them.
DATA_OBJECT_TYPES = ("TABLE", "VIEW")
AUDITED_PRIVILEGES = ("SELECT", "MODIFY")

ENTRY_COLUMNS = ["principal", "effect", "privilege", "object_type", "object_key"]
STATEMENT_SCHEMA = (
    "stmt_id bigint, issued_ts timestamp, action string, privileges array<string>, "
    "object_type string, object_key string, principal string, issued_by string"
)


def statement(
    spark,
    action: str,
    privileges: list[str],
    object_type: str,
    object_key: str,
    principal: str,
    stmt_id: int,
    issued_ts,
    issued_by: str = "",
) -> DataFrame:
    """One GRANT, DENY or REVOKE statement as a log row, to append to a statement log.

    ``REVOKE ALL PRIVILEGES ON <type> <object> FROM <principal>`` is
    ``statement(spark, "REVOKE", ["ALL PRIVILEGES"], ...)``.
    """
    if action not in ("GRANT", "DENY", "REVOKE"):
        raise ValueError(f"unknown action {action!r}")
    return spark.createDataFrame(
        [(stmt_id, issued_ts, action, list(privileges), object_type, object_key, principal, issued_by)],
        STATEMENT_SCHEMA,
    )


def grant(spark, privileges, object_type, object_key, principal, stmt_id, issued_ts, issued_by=""):
    return statement(spark, "GRANT", privileges, object_type, object_key, principal, stmt_id, issued_ts, issued_by)


def deny(spark, privileges, object_type, object_key, principal, stmt_id, issued_ts, issued_by=""):
    return statement(spark, "DENY", privileges, object_type, object_key, principal, stmt_id, issued_ts, issued_by)


def revoke_all(spark, object_type, object_key, principal, stmt_id, issued_ts, issued_by=""):
    return statement(
        spark, "REVOKE", [ALL_PRIVILEGES], object_type, object_key, principal, stmt_id, issued_ts, issued_by
    )


def classify(grant_log: DataFrame, securables: DataFrame, principals: DataFrame) -> DataFrame:
    """The log with ``reason`` (NULL when valid) and ``known_type`` from securables."""
    sec = securables.select(F.col("object_key"), F.col("object_type").alias("known_type"))
    names = principals.select(F.col("principal_name").alias("principal"), F.lit(True).alias("_known"))
    allowed = [*PRIVILEGES, ALL_PRIVILEGES]
    reason = (
        F.when(F.size("privileges") <= 0, F.lit("empty_privileges"))
        .when(
            F.exists("privileges", lambda x: x.isNull() | ~F.upper(x).isin(*allowed)),
            F.lit("unknown_privilege"),
        )
        .when(F.col("known_type").isNull(), F.lit("unknown_object"))
        .when(F.col("object_type") != F.col("known_type"), F.lit("type_mismatch"))
        .when(F.col("_known").isNull(), F.lit("unknown_principal"))
    )
    return (
        grant_log.join(sec, "object_key", "left")
        .join(names, "principal", "left")
        .withColumn("reason", reason)
        .drop("_known")
    )


def rejected(grant_log: DataFrame, securables: DataFrame, principals: DataFrame) -> DataFrame:
    """Statements that cannot be applied, with the first reason."""
    return classify(grant_log, securables, principals).where(F.col("reason").isNotNull()).select(
        "stmt_id", "reason"
    )


def _expanded(privileges: Column) -> Column:
    every = F.array(*[F.lit(p) for p in PRIVILEGES])
    return F.array_distinct(
        F.flatten(
            F.transform(
                privileges,
                lambda x: F.when(F.upper(x) == ALL_PRIVILEGES, every).otherwise(F.array(F.upper(x))),
            )
        )
    )


def statement_privileges(valid: DataFrame) -> DataFrame:
    """One row per valid statement and privilege it names, ALL PRIVILEGES expanded."""
    return valid.select(
        "stmt_id", "issued_ts", "action", "principal", "object_key",
        F.col("known_type").alias("object_type"),
        F.explode(_expanded(F.col("privileges"))).alias("privilege"),
    )


def latest_actions(stmt_privs: DataFrame) -> DataFrame:
    """Per (principal, object, privilege): the latest GRANT-or-REVOKE and DENY-or-REVOKE action."""
    def order(acts):
        return F.max(F.when(F.col("action").isin(*acts), F.struct("issued_ts", "stmt_id", "action")))

    return stmt_privs.groupBy("principal", "object_key", "privilege").agg(
        F.first("object_type").alias("object_type"),
        order(("GRANT", "REVOKE")).alias("_grant_side"),
        order(("DENY", "REVOKE")).alias("_deny_side"),
    )


def entries_from_latest(latest: DataFrame) -> DataFrame:
    effects = F.array(
        F.when(F.col("_grant_side.action") == "GRANT", F.lit("GRANT")),
        F.when(F.col("_deny_side.action") == "DENY", F.lit("DENY")),
    )
    return (
        latest.select("*", F.explode(effects).alias("effect"))
        .where(F.col("effect").isNotNull())
        .select(*ENTRY_COLUMNS)
    )


def apply_log(
    grant_log: DataFrame,
    securables: DataFrame,
    principals: DataFrame,
    as_of=None,
) -> DataFrame:
    """Privilege entries left after applying every valid statement (issued at or before ``as_of``)."""
    log = grant_log
    if as_of is not None:
        log = log.where(F.col("issued_ts") <= F.lit(as_of).cast("timestamp"))
    valid = classify(log, securables, principals).where(F.col("reason").isNull())
    return entries_from_latest(latest_actions(statement_privileges(valid)))


def entry_periods(stmt_privs: DataFrame) -> DataFrame:
    """Unbroken periods in which each entry was in force, from the statements' expanded privileges.

    Statements of one moment count as one: the last of them decides. A period starts
    where an entry comes into force and ends with the next moment that removes it.
    """
    key = ["principal", "effect", "privilege", "object_type", "object_key"]
    sides = F.explode(F.when(F.col("action") == "REVOKE", F.array(F.lit("GRANT"), F.lit("DENY"))).otherwise(F.array("action"))).alias("effect")
    moments = (
        stmt_privs.select("*", sides).groupBy(*key, "issued_ts").agg(F.max(F.struct("stmt_id", "action")).alias("_last"))
        .withColumn("_held", F.col("_last.action") != "REVOKE")
    )
    order = Window.partitionBy(*key).orderBy("issued_ts")
    changes = moments.withColumn("_before", F.coalesce(F.lag("_held").over(order), F.lit(False))).where(F.col("_held") != F.col("_before"))
    return (
        changes.withColumn("valid_to", F.lead("issued_ts").over(order)).where(F.col("_held"))
        .select(*key, F.col("issued_ts").alias("valid_from"), "valid_to")
    )


def ancestors(securables: DataFrame) -> DataFrame:
    """(object_key, ancestor_key) for every object and each object above it, itself included."""
    edges = securables.where(F.col("parent_key").isNotNull()).select(
        F.col("object_key").alias(mb.MEMBER), F.col("parent_key").alias(mb.GROUP)
    )
    up = mb.reachable(edges, edges).select(
        F.col(mb.MEMBER).alias("object_key"), F.col(mb.GROUP).alias("ancestor_key")
    )
    own = securables.select("object_key", F.col("object_key").alias("ancestor_key"))
    return materialize(own.unionByName(up).distinct())


def database_of(securables: DataFrame, anc: DataFrame) -> DataFrame:
    """(object_key, database_key): the DATABASE above or at each object."""
    dbs = securables.where(F.col("object_type") == "DATABASE").select(
        F.col("object_key").alias("ancestor_key")
    )
    return anc.join(dbs, "ancestor_key").select(
        "object_key", F.col("ancestor_key").alias("database_key")
    )


def objects_below(securables: DataFrame, object_types: tuple[str, ...] = DATA_OBJECT_TYPES, anc: DataFrame | None = None) -> DataFrame:
    """Each object of these types with the keys ``above`` it, itself included, and its ``databases``."""
    objects = securables.where(F.col("object_type").isin(*object_types)).select("object_key", "object_type")
    kinds = securables.select(F.col("object_key").alias("ancestor_key"), F.col("object_type").alias("_kind"))
    return materialize(
        (anc if anc is not None else ancestors(securables)).join(objects, "object_key").join(kinds, "ancestor_key", "left")
        .groupBy("object_key", "object_type").agg(
            F.collect_set("ancestor_key").alias("above"),
            F.collect_set(F.when(F.col("_kind") == "DATABASE", F.col("ancestor_key"))).alias("databases"),
        )
    )


def user_principals(memberships: DataFrame, principals: DataFrame, user: str | None = None) -> DataFrame:
    """(username, principal): each USER with itself and every group reaching it."""
    users = principals.where(F.col("kind") == "USER").select(F.col("principal_name").alias("username"))
    if user is not None:
        users = users.where(F.col("username") == F.lit(user))
        groups = mb.closure_from(memberships, user)
    else:
        groups = mb.closure(memberships)
    via = groups.select(F.col(mb.MEMBER).alias("username"), F.col(mb.GROUP).alias("principal")).join(
        users, "username", "left_semi"
    )
    return materialize(users.select("username", F.col("username").alias("principal")).unionByName(via).distinct())


def outcomes(
    subjects: DataFrame,
    entries: DataFrame,
    securables: DataFrame,
    subject_col: str = "username",
    anc: DataFrame | None = None,
) -> DataFrame:
    """Per subject, TABLE/VIEW object and audited privilege with any applicable entry: the outcome.

    ``subjects`` maps a subject (a user, or a set of users acting alike) to
    the principals it acts as. Outcomes: ``denied`` on any applicable DENY,
    ``no_grant`` without an applicable GRANT, ``no_usage`` without a GRANT
    USAGE (or with a DENY USAGE) on the object's database, else ``allowed``.
    """
    anc = anc if anc is not None else ancestors(securables)
    data_objects = securables.where(F.col("object_type").isin(*DATA_OBJECT_TYPES)).select(
        "object_key", "object_type"
    )
    obj_anc = anc.join(data_objects.select("object_key"), "object_key", "left_semi")
    on_audited = entries.where(F.col("privilege").isin(*AUDITED_PRIVILEGES)).select(
        "principal", "effect", "privilege", F.col("object_key").alias("ancestor_key")
    )
    applicable = (
        subjects.join(on_audited, "principal")
        .join(obj_anc, "ancestor_key")
        .groupBy(subject_col, "object_key", "privilege")
        .agg(
            F.max(F.col("effect") == "DENY").alias("_denied"),
            F.max(F.col("effect") == "GRANT").alias("_granted"),
        )
    )
    usage = (
        subjects.join(
            entries.where(F.col("privilege") == "USAGE").select(
                "principal", "effect", F.col("object_key").alias("database_key")
            ),
            "principal",
        )
        .groupBy(subject_col, "database_key")
        .agg(
            F.max(F.col("effect") == "GRANT").alias("_use_grant"),
            F.max(F.col("effect") == "DENY").alias("_use_deny"),
        )
    )
    db = database_of(securables, anc)
    outcome = (
        F.when(F.col("_denied"), F.lit("denied"))
        .when(~F.col("_granted"), F.lit("no_grant"))
        .when(F.coalesce(F.col("_use_grant"), F.lit(False)) & ~F.coalesce(F.col("_use_deny"), F.lit(False)),
              F.lit("allowed"))
        .otherwise(F.lit("no_usage"))
    )
    return (
        applicable.join(data_objects, "object_key")
        .join(db, "object_key", "left")
        .join(usage, [subject_col, "database_key"], "left")
        .select(subject_col, "object_type", "object_key", "privilege", outcome.alias("outcome"))
    )


def profiles_of(acts_as: DataFrame, entries: DataFrame, subject_col: str = "username") -> DataFrame:
    """The set of entry-holding principals that each subject acts as; those without any are left out."""
    return (
        acts_as.join(entries.select("principal").distinct(), "principal", "left_semi")
        .groupBy(subject_col)
        .agg(F.array_sort(F.collect_set("principal")).alias("profile"))
    )


def database_rights(acts_as: DataFrame, entries: DataFrame, securables: DataFrame, anc: DataFrame, subject_col: str) -> DataFrame:
    """Per subject and database with any such entry: ``has_usage``, and ``can_create`` in it."""
    databases = securables.where(F.col("object_type") == "DATABASE").select(F.col("object_key").alias("database_key"))
    above = anc.withColumnRenamed("object_key", "database_key").join(databases, "database_key", "left_semi")
    marks = (
        entries.where(F.col("privilege").isin("USAGE", "CREATE"))
        .select("principal", "effect", "privilege", F.col("object_key").alias("ancestor_key")).join(above, "ancestor_key")
        .where((F.col("privilege") == "CREATE") | (F.col("ancestor_key") == F.col("database_key")))
    )

    def has(privilege: str) -> Column:
        return F.coalesce(F.every(F.when(F.col("privilege") == privilege, F.col("effect") == "GRANT")), F.lit(False))

    return acts_as.join(marks, "principal").groupBy(subject_col, "database_key").agg(
        has("USAGE").alias("has_usage"), (has("USAGE") & has("CREATE")).alias("can_create")
    )


def access_counts(
    memberships: DataFrame, principals: DataFrame, entries: DataFrame, securables: DataFrame
) -> DataFrame:
    """Per TABLE/VIEW object and audited privilege: users allowed, denied, or blocked by usage."""
    profiles = materialize(profiles_of(user_principals(memberships, principals), entries))
    found = ab.in_blocks(
        profiles, entries, objects_below(securables), ab.count_users,
        "object_key string, privilege string, allowed bigint, denied bigint, no_usage bigint",
    )
    counts = found.groupBy("object_key", "privilege").agg(*[F.sum(o).alias(f"_{o}") for o in ab.OUTCOMES])
    grid = securables.where(F.col("object_type").isin(*DATA_OBJECT_TYPES)).select(
        "object_key", F.explode(F.array(*[F.lit(p) for p in AUDITED_PRIVILEGES])).alias("privilege")
    )
    return grid.join(counts, ["object_key", "privilege"], "left").select(
        "object_key",
        "privilege",
        *[
            F.coalesce(F.col(f"_{o}"), F.lit(0)).cast("bigint").alias(f"{o}_users")
            for o in ab.OUTCOMES
        ],
    )


def lineage(securables: DataFrame, object_keys: list[str]) -> list[str]:
    """The named objects and every object above them, by one small lookup for each level of nesting."""
    seen = new = set(object_keys)
    while new:
        above = securables.where(F.col("object_key").isin(*new) & F.col("parent_key").isNotNull())
        new = {r[0] for r in above.select("parent_key").distinct().collect()} - seen
        seen = seen | new
    return sorted(seen)


def conflicts(entries: DataFrame) -> DataFrame:
    """(principal, privilege, object) holding both a GRANT and a DENY entry."""
    return (
        entries.groupBy("principal", "privilege", "object_key")
        .agg(
            F.first("object_type").alias("object_type"),
            F.count_distinct("effect").alias("_effects"),
        )
        .where(F.col("_effects") == 2)
        .select("principal", "privilege", "object_type", "object_key")
    )


def unnamed_objects(securables: DataFrame, entries: DataFrame) -> DataFrame:
    """Tables, views and functions that no entry names directly."""
    return (
        securables.where(F.col("object_type").isin("TABLE", "VIEW", "FUNCTION"))
        .join(entries.select("object_key"), "object_key", "left_anti")
        .select("object_key", "object_type", "owner")
    )


def outcome_changes(
    subjects: DataFrame,
    before: DataFrame,
    after: DataFrame,
    securables: DataFrame,
    anc: DataFrame | None = None,
) -> DataFrame:
    """(username, object_key, privilege, outcome_before, outcome_after) wherever the outcome differs.

    Only entries that differ between ``before`` and ``after`` can change an
    outcome, and only for users acting as their principal, on objects at or
    below their object. Outcomes are computed for that slice alone, not for
    every user and object; a missing outcome is ``no_grant``.
    """
    anc = anc if anc is not None else ancestors(securables)
    changed = materialize(before.select(*ENTRY_COLUMNS).subtract(after.select(*ENTRY_COLUMNS)).unionByName(
        after.select(*ENTRY_COLUMNS).subtract(before.select(*ENTRY_COLUMNS))
    ))
    touched_users = (
        subjects.join(changed.select("principal").distinct(), "principal", "left_semi").select("username").distinct()
    )
    touched_objects = (
        anc.join(changed.select(F.col("object_key").alias("ancestor_key")).distinct(), "ancestor_key", "left_semi")
        .select("object_key").distinct()
    )
    both = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
    profiles = materialize(profiles_of(subjects.join(touched_users, "username", "left_semi"), both))
    objects = materialize(objects_below(securables, anc=anc).join(touched_objects, "object_key", "left_semi"))
    found = ab.in_blocks(
        profiles, both, objects, ab.list_changes,
        "username string, privilege string, outcome_before string, outcome_after string, object_keys array<string>",
    )
    return found.select("username", F.explode("object_keys").alias("object_key"), "privilege", "outcome_before", "outcome_after")


def allowed_objects(subjects: DataFrame, entries: DataFrame, securables: DataFrame) -> DataFrame:
    """(username, object_type, object_key, privilege) for all that each user may read or modify."""
    found = ab.in_blocks(
        materialize(profiles_of(subjects, entries)), entries, objects_below(securables), ab.list_allowed,
        "username string, object_type string, privilege string, object_keys array<string>",
    )
    return found.select("username", "object_type", F.explode("object_keys").alias("object_key"), "privilege")


def redundant_entries(memberships: DataFrame, principals: DataFrame, entries: DataFrame, securables: DataFrame) -> DataFrame:
    """Entries on data objects, databases and catalogs that could each be removed alone without changing any outcome.

    An entry is needed where it is the only one to deny, to grant, or to settle the use
    of a database.
    ``user_count`` is the number of users who act as the entry's principal.
    """
    acts_as = user_principals(memberships, principals)
    scoped = materialize(entries.where(F.col("privilege").isin("USAGE", *AUDITED_PRIVILEGES) & F.col("object_type").isin("CATALOG", "DATABASE", *DATA_OBJECT_TYPES)))
    needed = ab.in_blocks(
        materialize(profiles_of(acts_as, scoped)), scoped, objects_below(securables), ab.needed_entries,
        "principal string, effect string, privilege string, object_key string",
    ).distinct()
    reach = acts_as.groupBy("principal").agg(F.count("*").alias("user_count"))
    return (
        scoped.join(needed, ["principal", "effect", "privilege", "object_key"], "left_anti").join(reach, "principal", "left")
        .select(*ENTRY_COLUMNS, F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"))
    )
