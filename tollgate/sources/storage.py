"""Parquet tables with guarded writes: schema checks, idempotent appends, safe overwrites.

Every write of a :class:`BatchTable` goes to a new folder, and becomes visible by
one small numbered state file that names the columns, the live folder of each
batch, and the records of ingested files. Readers use the newest state. A write
that stops half-way was never visible, an append repeated with the same batch id
replaces its rows, and the old table stays readable until an overwrite is whole.
Folders that a newer state no longer names are left in place.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.sources.files import names_in

BATCH_COLUMN = "ingest_batch"
INITIAL_BATCH = "initial"


def write_quarantine(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the flagged rows kept at ``path`` and return a scan of them."""
    table = BatchTable(spark, path)
    table.overwrite(df)
    return table.read()


# Widening casts that never lose information: batch type -> target types it may fill.
LOSSLESS_WIDENING = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "bigint": set(),
    "float": {"double"},
}


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def types_compatible(target: T.DataType, batch: T.DataType) -> bool:
    """Batch values fit the target column without loss (nested types must match)."""
    t, b = _strip_nullability(target), _strip_nullability(batch)
    if t == b:
        return True
    return t in LOSSLESS_WIDENING.get(b, set())


@dataclass(frozen=True)
class SchemaIssue:
    column_name: str
    issue: str
    target_type: str | None
    batch_type: str | None


SCHEMA_DIFF_SCHEMA = "column_name string, issue string, target_type string, batch_type string"


def schema_issues(target: T.StructType, batch: T.StructType) -> list[SchemaIssue]:
    """Compare a batch schema with a target schema, matching names ignoring case and order."""
    tmap = {f.name.lower(): f for f in target.fields}
    bmap = {f.name.lower(): f for f in batch.fields}
    out: list[SchemaIssue] = []
    for name, bf in bmap.items():
        tf = tmap.get(name)
        if tf is None:
            out.append(SchemaIssue(bf.name, "extra", None, bf.dataType.simpleString().upper()))
        elif not types_compatible(tf.dataType, bf.dataType):
            out.append(
                SchemaIssue(
                    tf.name, "type_mismatch",
                    tf.dataType.simpleString().upper(), bf.dataType.simpleString().upper(),
                )
            )
    for name, tf in tmap.items():
        if name not in bmap:
            out.append(SchemaIssue(tf.name, "missing", tf.dataType.simpleString().upper(), None))
    return out


class SchemaMismatch(ValueError):
    """An append was refused because the batch does not fit the table."""

    def __init__(self, issues: list[SchemaIssue]):
        self.issues = issues
        text = ", ".join(f"{i.column_name}: {i.issue}" for i in issues)
        super().__init__(f"batch schema does not fit the table ({text})")


def align_to(df: DataFrame, schema: T.StructType, fill_missing: bool = False) -> DataFrame:
    """Select ``df``'s columns in ``schema`` order by case-insensitive name, casting losslessly."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            if not fill_missing:
                raise SchemaMismatch([SchemaIssue(f.name, "missing", f.dataType.simpleString().upper(), None)])
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class BatchTable:
    """A Parquet table folder written in idempotent, named batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _state(self) -> dict | None:
        """The newest state, or None where the table was never written. Older ones are listed but not read."""
        for number in reversed(names_in(self.spark, f"{self.path}/_states")):
            if state := self.spark.read.text(f"{self.path}/_states/{number}").first():  # a write under way has no rows yet
                return json.loads(state[0])
        return None

    def _known_state(self) -> dict:
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return state

    def _publish(self, before: dict | None, schema: T.StructType, batches: dict[str, str], ingested: list[str]) -> None:
        number = before["number"] + 1 if before else 0
        state = {"number": number, "schema": schema.jsonValue(), "batches": batches, "ingested": ingested}
        one = self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
        one.write.mode("errorifexists").text(f"{self.path}/_states/{number:010d}")

    def _write(self, df: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        return folder

    def schema(self) -> T.StructType:
        """Declared columns."""
        return T.StructType.fromJson(self._known_state()["schema"])

    def exists(self) -> bool:
        return self._state() is not None

    @classmethod
    def create(cls, spark: SparkSession, path: str, df: DataFrame) -> BatchTable:
        table = cls(spark, path)
        table.overwrite(df)
        return table

    def read(self, with_batch: bool = False, only: list[str] | None = None) -> DataFrame:
        """The table's rows in declared column order (plus the batch id when asked), or those of some batches ``only``."""
        state = self._known_state()
        schema = T.StructType.fromJson(state["schema"])
        folders = [f for b, f in state["batches"].items() if only is None or b in only]
        if not folders:
            full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())] * with_batch)
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in folders))
        if not with_batch:
            return rows
        folder = F.regexp_extract("_metadata.file_path", r"/(rows-[0-9a-f]{32})/", 1)
        names = self.spark.createDataFrame([(f, b) for b, f in state["batches"].items()], f"_folder string, {BATCH_COLUMN} string")
        return rows.withColumn("_folder", folder).join(names, "_folder").select(*schema.fieldNames(), BATCH_COLUMN)

    def ingested(self) -> DataFrame | None:
        """Records of the files appended so far; overwrites keep them."""
        folders = self._known_state()["ingested"]
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in folders)) if folders else None

    def append_or_create(self, df: DataFrame, batch_id: str, **options) -> None:
        """Append a batch, creating the table from ``df``'s schema on first use."""
        if not self.exists():
            BatchTable.create(self.spark, self.path, df.limit(0))
        self.append(df, batch_id, **options)

    def append(
        self,
        df: DataFrame,
        batch_id: str,
        merge_schema: bool = False,
        fill_missing: bool = False,
        ingested: DataFrame | None = None,
    ) -> None:
        """Append ``df`` as batch ``batch_id``; re-running the same batch replaces it.

        Names match ignoring case and order. Extra columns are refused unless
        ``merge_schema`` adds them (nullable, last); wrong types are always
        refused; missing columns are refused unless ``fill_missing``. Records
        in ``ingested`` become visible together with the rows.
        """
        state = self._known_state()
        target = T.StructType.fromJson(state["schema"])
        issues = schema_issues(target, df.schema)
        blocking = [
            i for i in issues
            if i.issue == "type_mismatch"
            or (i.issue == "extra" and not merge_schema)
            or (i.issue == "missing" and not fill_missing)
        ]
        if blocking:
            raise SchemaMismatch(blocking)
        extra = [i.column_name for i in issues if i.issue == "extra"]
        if extra:
            by_lower = {f.name.lower(): f for f in df.schema.fields}
            added = [T.StructField(by_lower[c.lower()].name, by_lower[c.lower()].dataType, True) for c in extra]
            target = T.StructType(target.fields + added)
        folder = self._write(align_to(df, target, fill_missing=True))
        records = state["ingested"] + ([self._write(ingested)] if ingested is not None else [])
        self._publish(state, target, {**state["batches"], batch_id: folder}, records)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's rows with ``df``, which may read this very table."""
        state = self._state()
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
        self._publish(state, schema, {INITIAL_BATCH: self._write(df)}, state["ingested"] if state else [])
