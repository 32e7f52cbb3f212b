import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from oracle import rows_of_spark
from tollgate.plans import trip_profile as tp


def _values(sf001, column):
    v = pd.read_parquet(f"{sf001}/taxi_trips.parquet", columns=[column])[column].astype("float64")
    return np.sort(v[~v.isna()].to_numpy())


def test_quantiles_within_rank_error(spark, sf001):
    vals = _values(sf001, "total_amount")
    n = len(vals)
    for p, value in rows_of_spark(tp.trips_amount_quantiles(spark, sf001)):
        assert value in set(vals)
        frac = np.searchsorted(vals, value, side="right") / n
        assert abs(frac - p) <= 0.001 + 1 / n


def test_suggested_bounds_within_rank_error(spark, sf001):
    trips = pd.read_parquet(f"{sf001}/taxi_trips.parquet")
    for col, lo, hi, not_null in rows_of_spark(tp.suggest_expectation_bounds(spark, sf001)):
        vals = _values(sf001, col)
        n = len(vals)
        for target, got in ((0.001, lo), (0.999, hi)):
            lo_rank = np.searchsorted(vals, got, side="left") / n
            hi_rank = np.searchsorted(vals, got, side="right") / n
            assert lo_rank - 0.0005 - 1 / n <= target <= hi_rank + 0.0005 + 1 / n
        assert not_null == (trips[col].isna().sum() <= 0.01 * len(trips))


def test_distinct_customers_within_five_percent(spark, sf001):
    orders = pd.read_parquet(f"{sf001}/geo_orders.parquet")
    exact = orders.groupby("country_code", dropna=False).agg(n=("order_id", "size"), c=("customer_id", "nunique"))
    got = {r[0]: (r[1], r[2]) for r in tp.orders_distinct_customers_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        k = None if (isinstance(key, float) and math.isnan(key)) else key
        assert got[k][0] == row["n"]
        assert abs(got[k][1] - row["c"]) <= 0.05 * row["c"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_monthly_shift_within_its_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    trips = pd.read_parquet(f"{d}/taxi_trips.parquet")
    months = pd.to_datetime(trips.pickup_ts, utc=True).dt.strftime("%Y-%m-01")
    got = {(r[0], str(r[1])): r[2:] for r in tp.trips_monthly_value_shift(spark, d).collect()}
    expected = 0
    for column in tp.SHIFT_MEASURES:
        before = None
        for month, values in trips[column].groupby(months):
            v = np.sort(values.dropna().to_numpy())
            if not len(v):
                continue
            expected += 1
            n, median, p95, shift = got[column, month]
            assert n == len(v)
            for p, q in ((0.5, median), (0.95, p95)):
                assert q in v and (v < q).mean() <= p + 0.005 and (v <= q).mean() >= p - 0.005
            if before is None:
                assert shift is None
            else:
                x = np.concatenate([v, before])
                exact = np.abs(np.searchsorted(v, x, "right") / len(v) - np.searchsorted(before, x, "right") / len(before)).max()
                assert abs(shift - exact) <= 0.02
            before = v
    assert len(got) == expected
