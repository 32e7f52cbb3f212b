"""Privilege jobs over ``grant_log``, ``securables``, ``principals`` and ``memberships``.

The ``*_SQL`` constants restate each result in plain SQL: the log is
replayed with window functions picking the latest statement per entry,
ancestry and membership are recursive queries, and outcomes are correlated
EXISTS checks per user, object and privilege.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import access_blocks as ab
from tollgate.operators import membership as mb
from tollgate.operators import privileges as pv
from tollgate.sources.storage import BatchTable, write_quarantine
from tollgate.session import materialize, results_path
from tollgate.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_PRINCIPAL = "DC_CHAMPS"
DEFAULT_OBJECT = "logistics"
MISSING_VIEW = "sales.no_such_view"


def entries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Privilege entries from the log, computed once per job and reused by later joins."""
    t = Tables(spark, data_dir)
    return materialize(pv.apply_log(t.grant_log, t.securables, t.principals, as_of=as_of))


def first_user(principals: DataFrame) -> str | None:
    return principals.where(F.col("kind") == "USER").agg(F.min("principal_name")).first()[0]


def grant_log_apply(
    spark: SparkSession, data_dir: str, grants_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Current privilege entries after replaying the whole log; rejects are quarantined.

    The entries are a pure function of the log, so a job stopped midway is
    simply run again: no statement can be applied twice.
    """
    t = Tables(spark, data_dir)
    write_quarantine(spark, pv.rejected(t.grant_log, t.securables, t.principals),
                     quarantine_path or results_path(spark, data_dir, "grant_log_rejects"))
    current = pv.apply_log(t.grant_log, t.securables, t.principals)
    table = BatchTable(spark, grants_path or results_path(spark, data_dir, "grants"))
    table.overwrite(current)
    return table.read()


def _entries_sql(as_of: str | None = None, extra_where: str = "", p: str = "") -> str:
    """CTEs ending in ``{p}entries``: the entries left after replaying valid statements."""
    when = f"AND g.issued_ts <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return f"""
{p}valid AS (
  SELECT g.stmt_id, g.issued_ts, g.action, g.principal, g.object_key, s.object_type, g.privileges
  FROM grant_log g
  JOIN securables s ON s.object_key = g.object_key AND s.object_type = g.object_type
  WHERE len(g.privileges) > 0
    AND len(list_filter(g.privileges, lambda x: x IS NULL OR upper(x) NOT IN
        ('USAGE', 'SELECT', 'CREATE', 'MODIFY', 'READ_METADATA', 'ALL PRIVILEGES'))) = 0
    AND EXISTS (SELECT 1 FROM principals p WHERE p.principal_name = g.principal)
    {when} {extra_where}
),
{p}sp AS (
  SELECT DISTINCT stmt_id, issued_ts, action, principal, object_key, object_type,
    unnest(flatten(list_transform(privileges, lambda x: CASE WHEN upper(x) = 'ALL PRIVILEGES'
      THEN ['USAGE', 'SELECT', 'CREATE', 'MODIFY', 'READ_METADATA'] ELSE [upper(x)] END))) AS privilege
  FROM {p}valid
),
{p}g_last AS (
  SELECT *, row_number() OVER (PARTITION BY principal, object_key, privilege
                               ORDER BY issued_ts DESC, stmt_id DESC) AS rn
  FROM {p}sp WHERE action IN ('GRANT', 'REVOKE')
),
{p}d_last AS (
  SELECT *, row_number() OVER (PARTITION BY principal, object_key, privilege
                               ORDER BY issued_ts DESC, stmt_id DESC) AS rn
  FROM {p}sp WHERE action IN ('DENY', 'REVOKE')
),
{p}entries AS (
  SELECT principal, 'GRANT' AS effect, privilege, object_type, object_key FROM {p}g_last
  WHERE rn = 1 AND action = 'GRANT'
  UNION ALL
  SELECT principal, 'DENY' AS effect, privilege, object_type, object_key FROM {p}d_last
  WHERE rn = 1 AND action = 'DENY'
)"""


GRANT_LOG_APPLY_SQL = "WITH " + _entries_sql() + "\nSELECT * FROM entries"


def grant_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that cannot be applied, each with its first reason."""
    t = Tables(spark, data_dir)
    return pv.rejected(t.grant_log, t.securables, t.principals)


GRANT_LOG_REJECTS_SQL = """
SELECT * FROM (
  SELECT g.stmt_id,
    CASE
      WHEN len(g.privileges) = 0 THEN 'empty_privileges'
      WHEN len(list_filter(g.privileges, lambda x: x IS NULL OR upper(x) NOT IN
           ('USAGE', 'SELECT', 'CREATE', 'MODIFY', 'READ_METADATA', 'ALL PRIVILEGES'))) > 0
        THEN 'unknown_privilege'
      WHEN s.object_key IS NULL THEN 'unknown_object'
      WHEN s.object_type <> g.object_type THEN 'type_mismatch'
      WHEN NOT EXISTS (SELECT 1 FROM principals p WHERE p.principal_name = g.principal)
        THEN 'unknown_principal'
    END AS reason
  FROM grant_log g LEFT JOIN securables s ON s.object_key = g.object_key
) WHERE reason IS NOT NULL
"""


def grants_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Privilege entries as they stood at ``as_of``."""
    return entries(spark, data_dir, as_of=as_of)


GRANTS_AS_OF_SQL = "WITH " + _entries_sql(as_of="2024-07-01 00:00:00+00") + "\nSELECT * FROM entries"

_ANCESTRY_CTE = """
anc(object_key, ancestor_key) AS (
  SELECT object_key, object_key FROM securables
  UNION
  SELECT a.object_key, s.parent_key FROM anc a JOIN securables s ON s.object_key = a.ancestor_key
  WHERE s.parent_key IS NOT NULL
)"""


def show_grants_on_object(spark: SparkSession, data_dir: str, object_key: str = DEFAULT_OBJECT) -> DataFrame:
    """Everyone's entries bearing on one object, including those on its ancestors."""
    t = Tables(spark, data_dir)
    log = t.grant_log.where(F.col("object_key").isin(*pv.lineage(t.securables, [object_key])))
    return pv.apply_log(log, t.securables, t.principals)


SHOW_GRANTS_ON_OBJECT_SQL = "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + """
SELECT e.* FROM entries e
WHERE e.object_key IN (SELECT ancestor_key FROM anc WHERE object_key = 'logistics')
"""


def show_grants_for_principal(
    spark: SparkSession,
    data_dir: str,
    principal: str = DEFAULT_PRINCIPAL,
    object_key: str = DEFAULT_OBJECT,
) -> DataFrame:
    """One principal's own entries on an object and its ancestors."""
    t = Tables(spark, data_dir)
    log = t.grant_log.where(
        (F.col("principal") == F.lit(principal)) & F.col("object_key").isin(*pv.lineage(t.securables, [object_key]))
    )
    return pv.apply_log(log, t.securables, t.principals)


SHOW_GRANTS_FOR_PRINCIPAL_SQL = "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + """
SELECT e.* FROM entries e
WHERE e.object_key IN (SELECT ancestor_key FROM anc WHERE object_key = 'logistics')
  AND e.principal = 'DC_CHAMPS'
"""


def effective_privileges_for_user(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """What one user may do on every table and view; pairs without any grant are left out."""
    t = Tables(spark, data_dir)
    user = user if user is not None else first_user(t.principals)
    subjects = pv.user_principals(t.memberships, t.principals, user)
    log = t.grant_log.join(subjects.select("principal"), "principal", "left_semi")
    out = pv.outcomes(subjects, materialize(pv.apply_log(log, t.securables, t.principals)), t.securables)
    return out.where(F.col("outcome") != "no_grant")


# Principals of each user in CTE ``u``, the audited objects and their databases.
_SUBJECT_SQL = """
closure(member, group_name, depth) AS (
  SELECT DISTINCT member, group_name, 1 FROM memberships
  UNION
  SELECT c.member, m.group_name, c.depth + 1 FROM closure c JOIN memberships m ON m.member = c.group_name
  WHERE c.depth < (SELECT count(*) FROM memberships)
),
subj AS (
  SELECT name AS username, name AS principal FROM u
  UNION
  SELECT u.name, c.group_name FROM u JOIN closure c ON c.member = u.name
),
objs AS (SELECT object_key, object_type FROM securables WHERE object_type IN ('TABLE', 'VIEW')),
privs AS (SELECT unnest(['SELECT', 'MODIFY']) AS privilege),
dbof AS (
  SELECT a.object_key, a.ancestor_key AS db FROM anc a
  JOIN securables s ON s.object_key = a.ancestor_key AND s.object_type = 'DATABASE'
)"""


def _outcome_sql(entries_cte: str = "entries", name: str = "outcomes") -> str:
    """CTEs giving the outcome of every (user, object, privilege) under one set of entries."""
    return f"""
{name}_applicable AS (
  SELECT sj.username, a.object_key, e.privilege, e.effect
  FROM subj sj JOIN {entries_cte} e ON e.principal = sj.principal
  JOIN anc a ON a.ancestor_key = e.object_key
),
{name}_usage AS (
  SELECT sj.username, d.object_key, e.effect
  FROM subj sj JOIN {entries_cte} e ON e.principal = sj.principal AND e.privilege = 'USAGE'
  JOIN dbof d ON d.db = e.object_key
),
{name} AS (
  SELECT u.name AS username, o.object_type, o.object_key, p.privilege,
    CASE
      WHEN EXISTS (SELECT 1 FROM {name}_applicable x WHERE x.username = u.name
                   AND x.object_key = o.object_key AND x.privilege = p.privilege AND x.effect = 'DENY')
        THEN 'denied'
      WHEN NOT EXISTS (SELECT 1 FROM {name}_applicable x WHERE x.username = u.name
                   AND x.object_key = o.object_key AND x.privilege = p.privilege AND x.effect = 'GRANT')
        THEN 'no_grant'
      WHEN EXISTS (SELECT 1 FROM {name}_usage x WHERE x.username = u.name
                   AND x.object_key = o.object_key AND x.effect = 'GRANT')
       AND NOT EXISTS (SELECT 1 FROM {name}_usage x WHERE x.username = u.name
                   AND x.object_key = o.object_key AND x.effect = 'DENY')
        THEN 'allowed'
      ELSE 'no_usage'
    END AS outcome
  FROM u, objs o, privs p
)"""


_OUTCOME_SQL = _SUBJECT_SQL + "," + _outcome_sql()

EFFECTIVE_PRIVILEGES_FOR_USER_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT min(principal_name) AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL
    + "\nSELECT * FROM outcomes WHERE outcome <> 'no_grant'"
)


def effective_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table/view and privilege: users allowed, denied, or blocked by database usage."""
    t = Tables(spark, data_dir)
    return pv.access_counts(t.memberships, t.principals, entries(spark, data_dir), t.securables)


EFFECTIVE_ACCESS_COUNTS_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL
    + """
SELECT o.object_key, p.privilege,
  CAST(count(*) FILTER (WHERE x.outcome = 'allowed') AS BIGINT) AS allowed_users,
  CAST(count(*) FILTER (WHERE x.outcome = 'denied') AS BIGINT) AS denied_users,
  CAST(count(*) FILTER (WHERE x.outcome = 'no_usage') AS BIGINT) AS no_usage_users
FROM objs o CROSS JOIN privs p
LEFT JOIN outcomes x ON x.object_key = o.object_key AND x.privilege = p.privilege
GROUP BY o.object_key, p.privilege
"""
)


def default_read_keys(securables: DataFrame) -> list[str]:
    views = (
        securables.where(F.col("object_type") == "VIEW").select("object_key")
        .orderBy("object_key").limit(5).collect()
    )
    return [r[0] for r in views] + [MISSING_VIEW]


def guarded_read(
    spark: SparkSession,
    data_dir: str,
    user: str | None = None,
    object_keys: list[str] | None = None,
) -> DataFrame:
    """Per requested object: refused (and why) or served to one user; only the named object is checked."""
    t = Tables(spark, data_dir)
    user = user if user is not None else first_user(t.principals)
    keys = object_keys if object_keys is not None else default_read_keys(t.securables)
    requested = spark.createDataFrame([(k,) for k in keys], "object_key string")
    subjects = pv.user_principals(t.memberships, t.principals, user)
    on_path = F.col("object_key").isin(*pv.lineage(t.securables, keys))
    securables = t.securables.where(on_path)
    log = t.grant_log.where(on_path).join(subjects.select("principal"), "principal", "left_semi")
    select_outcome = (
        pv.outcomes(subjects, materialize(pv.apply_log(log, securables, t.principals)), securables)
        .where(F.col("privilege") == "SELECT")
        .select("object_key", F.col("outcome").alias("_outcome"))
    )
    known = t.securables.select("object_key", F.col("object_type").alias("_type"))
    outcome = (
        F.when(F.col("_type").isNull(), F.lit("unknown_object"))
        .when(~F.col("_type").isin(*pv.DATA_OBJECT_TYPES), F.lit("not_readable"))
        .otherwise(F.coalesce(F.col("_outcome"), F.lit("no_grant")))
    )
    return (
        requested.join(known, "object_key", "left")
        .join(select_outcome, "object_key", "left")
        .select("object_key", outcome.alias("outcome"))
    )


GUARDED_READ_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT min(principal_name) AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL
    + """,
req AS (
  (SELECT object_key FROM securables WHERE object_type = 'VIEW' ORDER BY object_key LIMIT 5)
  UNION ALL SELECT 'sales.no_such_view'
)
SELECT r.object_key,
  CASE
    WHEN s.object_key IS NULL THEN 'unknown_object'
    WHEN s.object_type NOT IN ('TABLE', 'VIEW') THEN 'not_readable'
    ELSE (SELECT x.outcome FROM outcomes x WHERE x.object_key = r.object_key AND x.privilege = 'SELECT')
  END AS outcome
FROM req r LEFT JOIN securables s ON s.object_key = r.object_key
"""
)


def revoke_impact(
    spark: SparkSession,
    data_dir: str,
    principal: str = DEFAULT_PRINCIPAL,
    object_key: str = DEFAULT_OBJECT,
) -> DataFrame:
    """Which users' outcomes on which objects a REVOKE ALL would change, before applying it."""
    t = Tables(spark, data_dir)
    before = entries(spark, data_dir)
    after = before.where(~((F.col("principal") == F.lit(principal)) & (F.col("object_key") == F.lit(object_key))))
    subjects = pv.user_principals(t.memberships, t.principals)
    return pv.outcome_changes(subjects, before, after, t.securables)


REVOKE_IMPACT_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL
    + """,
entries_after AS (
  SELECT * FROM entries WHERE NOT (principal = 'DC_CHAMPS' AND object_key = 'logistics')
),"""
    + _outcome_sql("entries_after", "outcomes_after")
    + """
SELECT b.username, b.object_key, b.privilege, b.outcome AS outcome_before, a.outcome AS outcome_after
FROM outcomes b JOIN outcomes_after a
  ON a.username = b.username AND a.object_key = b.object_key AND a.privilege = b.privilege
WHERE a.outcome <> b.outcome
"""
)


def privilege_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals holding both a GRANT and a DENY of one privilege on one object."""
    return pv.conflicts(entries(spark, data_dir))


PRIVILEGE_CONFLICTS_SQL = "WITH " + _entries_sql() + """
SELECT g.principal, g.privilege, g.object_type, g.object_key
FROM entries g JOIN entries d
  ON d.principal = g.principal AND d.privilege = g.privilege AND d.object_key = g.object_key
WHERE g.effect = 'GRANT' AND d.effect = 'DENY'
"""


def objects_without_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables, views and functions that only inherit rights."""
    t = Tables(spark, data_dir)
    return pv.unnamed_objects(t.securables, entries(spark, data_dir))


OBJECTS_WITHOUT_ENTRIES_SQL = "WITH " + _entries_sql() + """
SELECT object_key, object_type, owner FROM securables s
WHERE object_type IN ('TABLE', 'VIEW', 'FUNCTION')
  AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.object_key = s.object_key)
"""


def inactive_users_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive user principals still allowed to read or modify a table or view, for access reviews."""
    t = Tables(spark, data_dir)
    inactive = t.principals.where((F.col("kind") == "USER") & ~F.col("active"))
    subjects = pv.user_principals(t.memberships, t.principals).join(
        inactive.select(F.col("principal_name").alias("username")), "username", "left_semi"
    )
    return pv.allowed_objects(subjects, entries(spark, data_dir), t.securables)


INACTIVE_USERS_WITH_ACCESS_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER' AND NOT active),"
    + _OUTCOME_SQL
    + "\nSELECT username, object_type, object_key, privilege FROM outcomes WHERE outcome = 'allowed'"
)

DRIFT_FROM = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DRIFT_TO = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def privilege_drift(
    spark: SparkSession, data_dir: str, start: dt.datetime = DRIFT_FROM, end: dt.datetime = DRIFT_TO
) -> DataFrame:
    """Per user, table/view and privilege: outcomes that changed between two moments of the log."""
    t = Tables(spark, data_dir)
    subjects = pv.user_principals(t.memberships, t.principals)
    then = entries(spark, data_dir, as_of=start)
    now = entries(spark, data_dir, as_of=end)
    return pv.outcome_changes(subjects, then, now, t.securables)


PRIVILEGE_DRIFT_SQL = (
    "WITH RECURSIVE " + _entries_sql(as_of="2024-04-01 00:00:00+00") + ","
    + _entries_sql(as_of="2024-10-01 00:00:00+00", p="later_") + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL + ","
    + _outcome_sql("later_entries", "outcomes_after")
    + """
SELECT b.username, b.object_key, b.privilege, b.outcome AS outcome_before, a.outcome AS outcome_after
FROM outcomes b JOIN outcomes_after a
  ON a.username = b.username AND a.object_key = b.object_key AND a.privilege = b.privilege
WHERE a.outcome <> b.outcome
"""
)


def group_power_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each group may do in each database, and how many of its tables and views it can read or modify."""
    t = Tables(spark, data_dir)
    held = entries(spark, data_dir)
    groups = t.principals.where(F.col("kind") == "GROUP").select(F.col("principal_name").alias("group_name"))
    above = mb.closure(t.memberships).select(F.col(mb.MEMBER).alias("group_name"), F.col(mb.GROUP).alias("principal"))
    acts_as = groups.withColumn("principal", F.col("group_name")).union(above.join(groups, "group_name", "left_semi"))
    acts_as, anc = materialize(acts_as), pv.ancestors(t.securables)
    reached = ab.in_blocks(
        materialize(pv.profiles_of(acts_as, held, "group_name")), held, pv.objects_below(t.securables, anc=anc), ab.count_by_database,
        "group_name string, database_key string, readable bigint, modifiable bigint",
    ).groupBy("group_name", "database_key").agg(F.sum("readable").alias("readable"), F.sum("modifiable").alias("modifiable"))
    rights = pv.database_rights(acts_as, held, t.securables, anc, "group_name")
    databases = t.securables.where(F.col("object_type") == "DATABASE").select(F.col("object_key").alias("database_key"))
    key = ["group_name", "database_key"]
    # A row for each group and database is what the comparison asks for.
    return groups.crossJoin(databases).join(rights, key, "left").join(reached, key, "left").select(
        *key, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_usage", "can_create")],
        F.coalesce("readable", F.lit(0)).alias("readable_objects"), F.coalesce("modifiable", F.lit(0)).alias("modifiable_objects"),
    )


GROUP_POWER_BY_DATABASE_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'GROUP'),"
    + _OUTCOME_SQL
    + """,
held AS (
  SELECT sj.username, a.object_key AS db, e.object_key, e.privilege, e.effect FROM subj sj JOIN entries e ON e.principal = sj.principal
  JOIN anc a ON a.ancestor_key = e.object_key JOIN securables s ON s.object_key = a.object_key AND s.object_type = 'DATABASE'
),
r AS (
  SELECT u.name, d.object_key AS db,
    coalesce(bool_or(h.effect = 'GRANT') FILTER (WHERE h.privilege = 'USAGE' AND h.object_key = h.db), false)
      AND NOT coalesce(bool_or(h.effect = 'DENY') FILTER (WHERE h.privilege = 'USAGE' AND h.object_key = h.db), false) AS has_usage,
    coalesce(bool_or(h.effect = 'GRANT') FILTER (WHERE h.privilege = 'CREATE'), false)
      AND NOT coalesce(bool_or(h.effect = 'DENY') FILTER (WHERE h.privilege = 'CREATE'), false) AS creates
  FROM u CROSS JOIN (SELECT object_key FROM securables WHERE object_type = 'DATABASE') d
  LEFT JOIN held h ON h.username = u.name AND h.db = d.object_key GROUP BY ALL
),
o AS (
  SELECT x.username, b.db, count(*) FILTER (WHERE privilege = 'SELECT') AS readable, count(*) FILTER (WHERE privilege = 'MODIFY') AS modifiable
  FROM outcomes x JOIN dbof b ON b.object_key = x.object_key WHERE x.outcome = 'allowed' GROUP BY ALL
)
SELECT r.name AS group_name, r.db AS database_key, r.has_usage, r.has_usage AND r.creates AS can_create,
  coalesce(o.readable, 0) AS readable_objects, coalesce(o.modifiable, 0) AS modifiable_objects
FROM r LEFT JOIN o ON o.username = r.name AND o.db = r.db
"""
)


def any_file_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, whether they may read files directly, and the tables refused to them that this would open."""
    t = Tables(spark, data_dir)
    held = entries(spark, data_dir)
    acts_as = pv.user_principals(t.memberships, t.principals)
    tables = ab.in_blocks(
        materialize(pv.profiles_of(acts_as, held)), held, pv.objects_below(t.securables, ("TABLE",)), ab.count_objects,
        "username string, allowed bigint, denied bigint, no_usage bigint",
    ).groupBy("username").agg(*[F.sum(o).alias(o) for o in ab.OUTCOMES])
    on_files = held.where((F.col("object_key") == "ANY FILE") & (F.col("privilege") == "SELECT"))
    files = acts_as.join(on_files, "principal").groupBy("username").agg(F.every(F.col("effect") == "GRANT").alias("reads_files"))
    every = t.securables.where(F.col("object_type") == "TABLE").select(F.count(F.lit(1))).scalar()
    users = t.principals.where(F.col("kind") == "USER").select(F.col("principal_name").alias("username"))
    allowed, denied, no_usage = (F.coalesce(o, F.lit(0)) for o in ab.OUTCOMES)
    return users.join(tables, "username", "left").join(files, "username", "left").select(
        "username", F.coalesce("reads_files", F.lit(False)).alias("reads_files"), denied.alias("denied_tables"),
        (every - allowed - denied - no_usage).alias("no_grant_tables"), no_usage.alias("no_usage_tables"),
    )


ANY_FILE_BYPASS_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER'),"
    + _OUTCOME_SQL
    + """,
f AS (
  SELECT sj.username, bool_and(e.effect = 'GRANT') AS reads FROM subj sj JOIN entries e ON e.principal = sj.principal
  WHERE e.object_key = 'ANY FILE' AND e.privilege = 'SELECT' GROUP BY ALL
)
SELECT u.name AS username, coalesce(any_value(f.reads), false) AS reads_files,
  count(*) FILTER (WHERE x.outcome = 'denied') AS denied_tables, count(*) FILTER (WHERE x.outcome = 'no_grant') AS no_grant_tables,
  count(*) FILTER (WHERE x.outcome = 'no_usage') AS no_usage_tables
FROM u LEFT JOIN outcomes x ON x.username = u.name AND x.object_type = 'TABLE' AND x.privilege = 'SELECT'
LEFT JOIN f ON f.username = u.name GROUP BY u.name
"""
)


def privilege_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each privilege entry was in force."""
    t = Tables(spark, data_dir)
    valid = pv.classify(t.grant_log, t.securables, t.principals).where(F.col("reason").isNull())
    return pv.entry_periods(pv.statement_privileges(valid))


PRIVILEGE_PERIODS_SQL = "WITH " + _entries_sql() + """,
e AS (SELECT *, 'GRANT' AS effect FROM sp WHERE action <> 'DENY' UNION ALL SELECT *, 'DENY' FROM sp WHERE action <> 'GRANT'),
m AS (
  SELECT principal, effect, privilege, object_type, object_key, issued_ts, arg_max(action, stmt_id) <> 'REVOKE' AS held FROM e GROUP BY ALL
)
SELECT a.principal, a.effect, a.privilege, a.object_type, a.object_key, a.issued_ts AS valid_from,
  (SELECT min(b.issued_ts) FROM m b WHERE b.principal = a.principal AND b.effect = a.effect AND b.privilege = a.privilege
   AND b.object_key = a.object_key AND b.issued_ts > a.issued_ts AND NOT b.held) AS valid_to
FROM m a
WHERE a.held AND NOT coalesce((SELECT arg_max(b.held, b.issued_ts) FROM m b WHERE b.principal = a.principal AND b.effect = a.effect
  AND b.privilege = a.privilege AND b.object_key = a.object_key AND b.issued_ts < a.issued_ts), false)
"""


def redundant_privilege_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that could each be removed without changing what anyone can read or modify, for clean-ups before an audit."""
    t = Tables(spark, data_dir)
    return pv.redundant_entries(t.memberships, t.principals, entries(spark, data_dir), t.securables)


REDUNDANT_PRIVILEGE_ENTRIES_SQL = (
    "WITH RECURSIVE " + _entries_sql() + "," + _ANCESTRY_CTE + ",\n"
    + "u AS (SELECT principal_name AS name FROM principals WHERE kind = 'USER'),"
    + _SUBJECT_SQL
    + """,
scoped AS (
  SELECT row_number() OVER () AS id, * FROM entries
  WHERE privilege IN ('USAGE', 'SELECT', 'MODIFY') AND object_type IN ('CATALOG', 'DATABASE', 'TABLE', 'VIEW')
),
hits AS (
  SELECT j.username, o.object_key, e.privilege, count(*) FILTER (WHERE e.effect = 'DENY') AS denies, count(*) FILTER (WHERE e.effect = 'GRANT') AS grants,
    max(e.id) FILTER (WHERE e.effect = 'DENY') AS a_deny, max(e.id) FILTER (WHERE e.effect = 'GRANT') AS a_grant
  FROM subj j JOIN scoped e ON e.principal = j.principal AND e.privilege <> 'USAGE'
  JOIN anc a ON a.ancestor_key = e.object_key JOIN objs o ON o.object_key = a.object_key
  GROUP BY ALL
),
usages AS (
  SELECT j.username, e.object_key AS db, count(*) FILTER (WHERE e.effect = 'DENY') AS denies, count(*) FILTER (WHERE e.effect = 'GRANT') AS grants,
    max(e.id) FILTER (WHERE e.effect = 'DENY') AS a_deny, max(e.id) FILTER (WHERE e.effect = 'GRANT') AS a_grant
  FROM subj j JOIN scoped e ON e.principal = j.principal AND e.privilege = 'USAGE'
  GROUP BY ALL
),
open AS (SELECT DISTINCT h.username, d.db FROM hits h JOIN dbof d ON d.object_key = h.object_key WHERE h.denies = 0 AND h.grants > 0),
needed AS (
  SELECT a_deny AS id FROM hits WHERE denies = 1
  UNION SELECT a_grant FROM hits WHERE denies = 0 AND grants = 1
  UNION SELECT a_deny FROM usages JOIN open USING (username, db) WHERE denies = 1 AND grants > 0
  UNION SELECT a_grant FROM usages JOIN open USING (username, db) WHERE denies = 0 AND grants = 1
)
SELECT principal, effect, privilege, object_type, object_key,
  (SELECT count(*) FROM subj j WHERE j.principal = e.principal) AS user_count
FROM scoped e WHERE id NOT IN (SELECT id FROM needed)
"""
)
