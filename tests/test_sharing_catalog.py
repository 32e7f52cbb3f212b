import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.operators import anomaly as am
from tollgate.plans import anomaly as an
from tollgate.plans import sharing as sh
from tollgate.sources import sharing as sg
from tollgate.sources.tables import Tables


def test_share_read_errors(spark, sf001):
    for url in ["no-hash", "p#a.b", "p#a..c", "p#nope.raw.taxi_trips", "p#legacy.old.archive_2019",
                "p#legacy.old.events_v0"]:
        with pytest.raises(sg.ShareError):
            sh.share_read_table(spark, sf001, url)


def test_share_filters_reach_the_scan(spark, sf001):
    df = sh.share_read_table(spark, sf001).where(F.col("pickup_zone") == 161).select("trip_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(pickup_zone), EqualTo(pickup_zone,161)]" in plan
    assert "ReadSchema: struct<trip_id:bigint,pickup_zone:int>" in plan


def test_anomaly_model_recovers_planted_outliers(spark):
    rng = np.random.default_rng(7)
    n = 4000
    dist = rng.uniform(0.2, 20, n)
    mins = rng.uniform(2, 60, n)
    total = 3.0 + 2.5 * dist + 0.4 * mins + rng.normal(0, 1.0, n)
    planted = rng.choice(n, 20, replace=False)
    total[planted] += rng.choice([-1, 1], 20) * rng.uniform(30, 80, 20)
    # Invented trips: a linear fare with noise and twenty planted outliers.
    rows = [(int(i), float(dist[i]), float(mins[i]), float(total[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "trip_id bigint, trip_distance double, duration_minutes double, "
                                     "total_amount double")
    fit = am.robust_fit(df, an.FEATURES, an.TARGET)
    inliers = np.setdiff1d(np.arange(n), planted)
    x = np.column_stack([np.ones(len(inliers)), dist[inliers], mins[inliers]])
    brute, *_ = np.linalg.lstsq(x, total[inliers], rcond=None)
    assert np.allclose(fit.coefficients, brute, atol=0.05)
    flagged = {r[0] for r in am.score(df, fit, an.TARGET, an.ANOMALY_THRESHOLD).where("is_anomaly")
               .select("trip_id").collect()}
    assert set(planted.tolist()) <= flagged
    assert len(flagged) <= 25


def test_anomaly_job_scores_every_trip(spark, sf001):
    out = an.trip_fare_anomaly_model(spark, sf001)
    trips = Tables(spark, sf001).taxi_trips.select("trip_id").distinct().count()
    assert out.count() == trips
    assert out.where("reason = 'missing_total'").count() > 0
