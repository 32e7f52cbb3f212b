"""Compare a Spark result with the same question asked of DuckDB.

Tables of a data folder are registered in DuckDB as views under their own
names. Rows are compared as multisets after normalising values: floats to
nine significant digits, timestamps to naive UTC, dates to ISO text, arrays
to tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b, strict=True))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False):
    if ordered:
        assert len(spark_rows) == len(duck_rows)
        assert all(_close(a, b) for a, b in zip(spark_rows, duck_rows, strict=True))
        return
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = a - b
    only_duck = b - a
    if not only_spark and not only_duck:
        return
    left = sorted(only_spark.elements(), key=_sort_key)
    right = sorted(only_duck.elements(), key=_sort_key)
    assert len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right, strict=True)), (
        f"{len(spark_rows)} vs {len(duck_rows)} rows; "
        f"only in Spark: {left[:5]}; only in DuckDB: {right[:5]}"
    )


def check_against_sql(df, data_dir: str, sql: str, ordered: bool = False):
    con = duck(data_dir)
    try:
        expected = rows_of_duck(con, sql)
        expected_cols = [d[0] for d in con.execute(sql).description]
    finally:
        con.close()
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = rows_of_spark(df)
    assert_same_rows(got, expected, ordered=ordered)
    return got
