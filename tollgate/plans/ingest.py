"""Payment CSV ingestion jobs over ``payment_csv_lines`` into the ``silver_payments`` target.

Jobs that change the target work on a target table in the shared work
folder (by default a fresh copy of ``silver_payments``, since source data
folders are read-only), and return the table as stored after the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import expectations as ex
from tollgate.operators import ingest as ig
from tollgate.session import materialize, results_path, run_path
from tollgate.sources import csv_lines as cl
from tollgate.sources.storage import BatchTable, write_quarantine
from tollgate.sources.tables import Tables

TARGET_COLUMNS = ["date_transaction", "row_id", "loan_id", "currency", "funded_amount", "paid_amount", "status"]
EVOLVED_COLUMNS = TARGET_COLUMNS + ["rogue_column"]
# Columns compared when a stored row is sent again, in target column order.
COMPARED_COLUMNS = ["date_transaction", "loan_id", "currency", "funded_amount", "paid_amount", "status"]


def _target(spark: SparkSession, t: Tables, target_path: str | None) -> BatchTable:
    """The target table at ``target_path``, created from ``silver_payments`` when absent."""
    table = BatchTable(spark, target_path or run_path(spark, "silver_payments"))
    if not table.exists():
        BatchTable.create(spark, table.path, t.silver_payments.select(*TARGET_COLUMNS))
    return table


def _parse(t: Tables) -> tuple[DataFrame, DataFrame]:
    return cl.parse(t.payment_csv_lines)


def payment_csv_parse(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed rows of every payment file, columns matched by header name; bad lines quarantined."""
    good, bad = _parse(Tables(spark, data_dir))
    write_quarantine(spark, bad, quarantine_path or results_path(spark, data_dir, "payment_csv_quarantine"))
    return good


_SPLIT = (
    "list_transform(string_split(array_to_string(list_transform(string_split({x}, '\"'), "
    "lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), ''), ','), "
    "lambda f: replace(f, chr(1), ','))"
)


def _raw(name: str) -> str:
    return (
        f"CASE WHEN list_position(hdr, '{name}') > 0 "
        f"THEN nullif(flds[list_position(hdr, '{name}')], '') END AS s_{name}"
    )


_ISO = "regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL"

# Parsed and quarantined payment lines in plain SQL: CTEs ``h`` (headers), ``v`` (typed lines).
_PARSE_CTE = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS clean FROM payment_csv_lines),
h AS (
  SELECT DISTINCT file_name, list_transform({_SPLIT.format(x="clean")}, lambda f: lower(trim(f))) AS hdr
  FROM l WHERE line_no = 1
),
d AS (
  SELECT l.file_name, l.line_no, l.line, h.hdr, {_SPLIT.format(x="l.clean")} AS flds
  FROM l JOIN h ON h.file_name = l.file_name WHERE l.line_no > 1 AND l.clean <> ''
),
r AS (
  SELECT *, {", ".join(_raw(c) for c in EVOLVED_COLUMNS)} FROM d
),
v AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(s_date_transaction, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(try_strptime(s_date_transaction, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(s_date_transaction, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(s_date_transaction, '%m/%d/%Y') AS DATE)
    END AS date_transaction,
    TRY_CAST(s_row_id AS BIGINT) AS row_id, TRY_CAST(s_loan_id AS BIGINT) AS loan_id,
    s_currency AS currency,
    TRY_CAST(s_funded_amount AS DOUBLE) AS funded_amount, TRY_CAST(s_paid_amount AS DOUBLE) AS paid_amount,
    s_status AS status, s_rogue_column AS rogue_column
  FROM r
),
q AS (
  SELECT *,
    CASE
      WHEN len(flds) <> len(hdr) THEN 'field_count'
      WHEN s_date_transaction IS NOT NULL AND date_transaction IS NULL THEN 'bad_date'
      WHEN (s_row_id IS NOT NULL AND row_id IS NULL) OR (s_loan_id IS NOT NULL AND loan_id IS NULL)
        OR (s_funded_amount IS NOT NULL AND funded_amount IS NULL)
        OR (s_paid_amount IS NOT NULL AND paid_amount IS NULL) THEN 'bad_number'
    END AS reason
  FROM v
),
good AS (SELECT * FROM q WHERE reason IS NULL),
tgt AS (
  SELECT * FROM (VALUES ('date_transaction', 'DATE'), ('row_id', 'BIGINT'), ('loan_id', 'BIGINT'),
    ('currency', 'STRING'), ('funded_amount', 'DOUBLE'), ('paid_amount', 'DOUBLE'), ('status', 'STRING'))
    AS t(column_name, target_type)
),
diff AS (
  SELECT DISTINCT file_name, column_name, 'extra' AS issue, CAST(NULL AS VARCHAR) AS target_type,
    'STRING' AS batch_type
  FROM (SELECT file_name, unnest(hdr) AS column_name FROM h)
  WHERE column_name NOT IN (SELECT column_name FROM tgt)
  UNION ALL
  SELECT h.file_name, t.column_name, 'missing', t.target_type, CAST(NULL AS VARCHAR)
  FROM h, tgt t WHERE NOT list_contains(h.hdr, t.column_name)
  UNION ALL
  SELECT DISTINCT file_name, 'date_transaction', 'type_mismatch', 'DATE', 'STRING' FROM r
  WHERE len(flds) = len(hdr) AND s_date_transaction IS NOT NULL
    AND NOT ({_ISO.format(v="s_date_transaction")})
)"""

PAYMENT_CSV_PARSE_SQL = _PARSE_CTE + f"""
SELECT file_name, line_no, {", ".join(EVOLVED_COLUMNS)} FROM good
"""


def payment_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines that cannot be parsed, each with its first reason."""
    _, bad = _parse(Tables(spark, data_dir))
    return bad


PAYMENT_CSV_QUARANTINE_SQL = _PARSE_CTE + """
SELECT file_name, line_no, line, reason FROM q WHERE reason IS NOT NULL
"""


def _issues(t: Tables) -> DataFrame:
    return cl.file_schema_issues(t.payment_csv_lines, t.silver_payments.select(*TARGET_COLUMNS).schema)


def payment_file_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each incoming file's columns differ from the target table's."""
    return _issues(Tables(spark, data_dir))


PAYMENT_FILE_SCHEMA_DIFF_SQL = _PARSE_CTE + "\nSELECT * FROM diff"


def _outcomes(t: Tables, reject_issues) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, per-file outcomes); the lines are split and typed once, into a checkpoint."""
    lines = t.payment_csv_lines
    typed = cl.typed_lines(lines)
    good, _ = cl.parsed_and_quarantined(typed)
    target = t.silver_payments.select(*TARGET_COLUMNS).schema
    issues = cl.file_schema_issues(lines, target, split=typed)
    return good, ig.file_outcomes(lines, typed, issues, reject_issues)


def payment_enforced_append(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Append files whose schema matches the target exactly; mismatched files are rejected whole."""
    t = Tables(spark, data_dir)
    table = _target(spark, t, target_path)
    good, outcomes = _outcomes(t, ig.STRICT_REJECTS)
    ig.append_files(table, good, outcomes, TARGET_COLUMNS)
    return table.read()


PAYMENT_ENFORCED_APPEND_SQL = _PARSE_CTE + f"""
SELECT {", ".join(TARGET_COLUMNS)} FROM silver_payments
UNION ALL
SELECT {", ".join(TARGET_COLUMNS)} FROM good WHERE file_name NOT IN (SELECT file_name FROM diff)
"""


def payment_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: accepted or rejected for schema, with parsed, quarantined and written lines."""
    _, outcomes = _outcomes(Tables(spark, data_dir), ig.STRICT_REJECTS)
    return outcomes


PAYMENT_FILE_OUTCOMES_SQL = _PARSE_CTE + """
SELECT f.file_name,
  CASE WHEN f.file_name IN (SELECT file_name FROM diff) THEN 'rejected' ELSE 'accepted' END AS outcome,
  CAST((SELECT count(*) FROM good g WHERE g.file_name = f.file_name) AS BIGINT) AS parsed_rows,
  CAST((SELECT count(*) FROM q WHERE q.file_name = f.file_name AND q.reason IS NOT NULL) AS BIGINT)
    AS quarantined_rows,
  CAST(CASE WHEN f.file_name IN (SELECT file_name FROM diff) THEN 0
       ELSE (SELECT count(*) FROM good g WHERE g.file_name = f.file_name) END AS BIGINT) AS written_rows
FROM (SELECT DISTINCT file_name FROM payment_csv_lines) f
"""


def payment_evolve_append(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Append files letting the target gain their new column; only wrongly typed files are rejected."""
    t = Tables(spark, data_dir)
    table = _target(spark, t, target_path)
    good, outcomes = _outcomes(t, ig.EVOLVING_REJECTS)
    ig.append_files(table, good, outcomes, EVOLVED_COLUMNS, merge_schema=True, fill_missing=True)
    return table.read()


PAYMENT_EVOLVE_APPEND_SQL = _PARSE_CTE + f"""
SELECT {", ".join(TARGET_COLUMNS)}, CAST(NULL AS VARCHAR) AS rogue_column FROM silver_payments
UNION ALL
SELECT {", ".join(EVOLVED_COLUMNS)} FROM good
WHERE file_name NOT IN (SELECT file_name FROM diff WHERE issue = 'type_mismatch')
"""


def evolved_payments_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evolved payments table read back in row-id order."""
    return payment_evolve_append(spark, data_dir).orderBy("row_id")


def payment_upsert_by_row_id(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge parsed lines into the target by row id: re-sent rows replace stored ones.

    Per row id the line from the greatest file name, then line number, wins.
    The merged table is written in place of the target through a staged overwrite.
    """
    t = Tables(spark, data_dir)
    table = _target(spark, t, target_path)
    good, _ = _parse(t)
    merged = ig.upsert(table.read(), good, "row_id", ["file_name", "line_no"])
    table.overwrite(merged)
    return table.read()


PAYMENT_UPSERT_BY_ROW_ID_SQL = _PARSE_CTE + f""",
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) AS rn FROM good
  ) WHERE rn = 1
)
SELECT {", ".join(TARGET_COLUMNS)} FROM silver_payments
WHERE row_id NOT IN (SELECT row_id FROM good WHERE row_id IS NOT NULL)
UNION ALL
SELECT {", ".join(TARGET_COLUMNS)} FROM win
"""


def silver_overwrite_deduplicated(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Rewrite the payments table at its own location without repeated rows.

    The distinct rows are staged whole before the table folder is replaced,
    so a failure leaves the old table readable.
    """
    t = Tables(spark, data_dir)
    table = _target(spark, t, target_path)
    table.overwrite(table.read().distinct())
    return table.read()


SILVER_OVERWRITE_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM silver_payments"


def resent_payment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows whose row id is stored, with the columns whose values changed."""
    t = Tables(spark, data_dir)
    split = cl.typed_in_place(t.payment_csv_lines).where(F.col("reason").isNull())
    return ig.changed_columns(split, t.silver_payments, "row_id", COMPARED_COLUMNS)


RESENT_PAYMENT_CONFLICTS_SQL = _PARSE_CTE + """
SELECT g.file_name, g.line_no, g.row_id,
  list_filter([
    CASE WHEN list_contains(g.hdr, 'date_transaction') AND g.date_transaction IS DISTINCT FROM s.date_transaction
      THEN 'date_transaction' END,
    CASE WHEN list_contains(g.hdr, 'loan_id') AND g.loan_id IS DISTINCT FROM s.loan_id THEN 'loan_id' END,
    CASE WHEN list_contains(g.hdr, 'currency') AND g.currency IS DISTINCT FROM s.currency THEN 'currency' END,
    CASE WHEN list_contains(g.hdr, 'funded_amount') AND g.funded_amount IS DISTINCT FROM s.funded_amount
      THEN 'funded_amount' END,
    CASE WHEN list_contains(g.hdr, 'paid_amount') AND g.paid_amount IS DISTINCT FROM s.paid_amount
      THEN 'paid_amount' END,
    CASE WHEN list_contains(g.hdr, 'status') AND g.status IS DISTINCT FROM s.status THEN 'status' END
  ], lambda x: x IS NOT NULL) AS changed_columns
FROM good g JOIN (SELECT DISTINCT * FROM silver_payments) s ON s.row_id = g.row_id
"""


def payments_audited_publish(
    spark: SparkSession, data_dir: str, most_unexpected: float = 5.0, target_path: str | None = None, held_path: str | None = None
) -> DataFrame:
    """Landed folders of payment files, each added whole to the target table only if it passes the saved payments suite.

    A check fails with more than ``most_unexpected`` percent unexpected values. By default the
    target is kept for the data folder, so that a later run skips what is already published.
    Held-back rows lie in a table of their own, with the positions of their failed checks.
    """
    t = Tables(spark, data_dir)
    target = _target(spark, t, target_path or results_path(spark, data_dir, "audited_payments"))
    folder = F.regexp_extract("file_name", "(?s)^(.*)/", 1).alias("folder")
    rows = materialize(_parse(t)[0].select(folder, *TARGET_COLUMNS))
    checks = ex.load_suite(t.expectation_suites, "payments_silver")
    verdicts = ig.folder_verdicts(t.payment_csv_lines.select(folder).distinct(), rows, checks, most_unexpected)
    verdicts = materialize(verdicts)
    ig.append_folders(target, rows, verdicts, TARGET_COLUMNS)
    held = rows.join(verdicts.where(~F.col("published")).select("folder", "failed_checks"), "folder")
    write_quarantine(spark, held, held_path or results_path(spark, data_dir, "held_payments"))
    return verdicts


PAYMENTS_AUDITED_PUBLISH_SQL = _PARSE_CTE + """,
batch AS (SELECT regexp_extract(file_name, '^(.*)/', 1, 's') AS folder, * FROM good),
s AS (SELECT DISTINCT * FROM expectation_suites WHERE suite_name = 'payments_silver'),
long AS (
  SELECT folder, 'row_id' AS column_name, row_id IS NULL AS missing, CAST(row_id AS DOUBLE) AS v FROM batch
  UNION ALL SELECT folder, 'date_transaction', date_transaction IS NULL, NULL FROM batch
  UNION ALL SELECT folder, 'paid_amount', paid_amount IS NULL, paid_amount FROM batch
  UNION ALL SELECT folder, 'funded_amount', funded_amount IS NULL, funded_amount FROM batch
  UNION ALL SELECT folder, 'status', status IS NULL, NULL FROM batch
),
failed AS (
  SELECT l.folder, s.position FROM long l JOIN s ON s.column_name = l.column_name
  GROUP BY l.folder, s.position, s.expectation
  HAVING CASE WHEN s.expectation = 'expect_column_values_to_not_be_null' THEN 100.0 * count(*) FILTER (WHERE l.missing) / count(*)
    ELSE 100.0 * count(*) FILTER (WHERE NOT l.missing AND (isnan(l.v) OR coalesce(l.v < s.min_value, false)
      OR coalesce(l.v > s.max_value, false))) / nullif(count(*) FILTER (WHERE NOT l.missing), 0) END > 5
)
SELECT f.folder, (SELECT count(*) FROM batch b WHERE b.folder = f.folder) AS row_count,
  coalesce((SELECT list(CAST(position AS INTEGER) ORDER BY position) FROM failed x WHERE x.folder = f.folder), []) AS failed_checks,
  NOT EXISTS (SELECT 1 FROM failed x WHERE x.folder = f.folder) AS published
FROM (SELECT DISTINCT regexp_extract(file_name, '^(.*)/', 1, 's') AS folder FROM payment_csv_lines) f
"""
