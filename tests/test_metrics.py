"""Rates, quantiles and alert holds on hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockstat.operators import alerts as Al
from dockstat.operators import metrics as Me
from dockstat.schemas import METRIC_SAMPLES

BASE = dt.datetime(2024, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def samples(spark, metric, values, labels=None, step=10):
    lab = labels or {"instance": "i", "job": "j"}
    rows = [(BASE + dt.timedelta(seconds=step * i), metric, lab, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def rate_at(df, seconds):
    t = BASE + dt.timedelta(seconds=seconds)
    rows = df.filter(F.col("ts") == F.lit(t)).collect()
    assert len(rows) == 1
    return rows[0]["rate"]


def test_rate_steady_counter(spark):
    s = samples(spark, "x_total", [100, 110, 120, 130, 140, 150, 160])
    r = Me.counter_rate(s, range_seconds=60, step_seconds=60)
    assert rate_at(r, 60) == pytest.approx(1.0)


def test_rate_with_counter_reset(spark):
    s = samples(spark, "x_total", [100, 110, 120, 10, 20, 30, 40])
    r = Me.counter_rate(s, range_seconds=60, step_seconds=60)
    assert rate_at(r, 60) == pytest.approx(1.0)


def test_rate_needs_two_samples_and_repeats_count_once(spark):
    s = samples(spark, "x_total", [5])
    s = s.unionByName(s)
    assert Me.counter_rate(s, range_seconds=60, step_seconds=15).count() == 0


def test_rate_of_samples_with_equal_times(spark):
    # The smallest value at the first time and the largest at the last one are the ends: 10 to 70 in a minute.
    s = samples(spark, "x_total", [12, 40, 60], step=30).unionByName(samples(spark, "x_total", [10, 45, 70], step=30))
    assert rate_at(Me.counter_rate(s, range_seconds=60, step_seconds=60), 60) == pytest.approx(1.0)


def test_histogram_quantile_example(spark):
    # Cumulative bucket counts grow linearly, so the 300 s rates keep the ratio 2 : 6 : 10 : 10.
    rows = []
    for le, per_step in [("0.1", 2), ("0.25", 6), ("0.5", 10), ("+Inf", 10)]:
        lab = {"instance": "i", "job": "j", "endpoint": "e", "le": le}
        for i in range(31):
            rows.append((BASE + dt.timedelta(seconds=10 * i), "api_response_seconds_bucket", lab, float(per_step * i)))
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    q = Me.latency_quantiles(df, range_seconds=300, step_seconds=300)
    t = BASE + dt.timedelta(seconds=300)
    got = {r["quantile"]: r["seconds"] for r in q.filter(F.col("ts") == F.lit(t)).collect()}
    assert got[0.5] == pytest.approx(0.2125)
    assert got[0.95] == pytest.approx(0.46875)


def test_quantile_in_lowest_bucket_and_without_finite_buckets(spark):
    rows = []
    for endpoint, le, per_step in [("e", "0.1", 8), ("e", "0.25", 10), ("e", "+Inf", 10), ("bare", "+Inf", 10)]:
        lab = {"endpoint": endpoint, "le": le}
        for i in range(31):
            rows.append((BASE + dt.timedelta(seconds=10 * i), "api_response_seconds_bucket", lab, float(per_step * i)))
    q = Me.latency_quantiles(spark.createDataFrame(rows, METRIC_SAMPLES), range_seconds=300, step_seconds=300)
    t = BASE + dt.timedelta(seconds=300)
    got = {(r["labels"]["endpoint"], r["quantile"]): r["seconds"] for r in q.filter(F.col("ts") == F.lit(t)).collect()}
    assert got["e", 0.5] == pytest.approx(0.0625)
    assert got["bare", 0.5] is None


def test_quantile_in_inf_bucket_and_no_observations(spark):
    rows = []
    for le, per_step in [("0.1", 0), ("0.5", 1), ("+Inf", 5)]:
        lab = {"instance": "i", "job": "j", "endpoint": "e", "le": le}
        for i in range(31):
            rows.append((BASE + dt.timedelta(seconds=10 * i), "api_response_seconds_bucket", lab, float(per_step * i)))
    lab = {"instance": "i", "job": "j", "endpoint": "idle", "le": "+Inf"}
    rows += [(BASE + dt.timedelta(seconds=10 * i), "api_response_seconds_bucket", lab, 3.0) for i in range(31)]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    q = Me.latency_quantiles(df, range_seconds=300, step_seconds=300)
    t = BASE + dt.timedelta(seconds=300)
    got = {(r["labels"]["endpoint"], r["quantile"]): r["seconds"] for r in q.filter(F.col("ts") == F.lit(t)).collect()}
    assert got[("e", 0.99)] == pytest.approx(0.5)
    assert got[("idle", 0.5)] is None


def test_hold_pending_then_firing(spark):
    rows = [(BASE + dt.timedelta(seconds=15 * i), {"instance": "i"}, [("instance", "i")]) for i in range(12)]
    cond = spark.createDataFrame(rows, "ts timestamp, labels map<string,string>, _k array<struct<key:string,value:string>>")
    got = {int((r["ts"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()): r["state"] for r in Al.alert_states(cond, 120, 15).collect()}
    assert all(got[s] == "pending" for s in range(0, 106, 15))
    assert all(got[s] == "firing" for s in range(120, 166, 15))


def test_hold_interrupted_run_restarts(spark):
    seconds = [0, 15, 30, 45, 60, 90, 105, 120, 135, 150, 165, 180, 195, 210]
    rows = [(BASE + dt.timedelta(seconds=s), {"instance": "i"}, [("instance", "i")]) for s in seconds]
    cond = spark.createDataFrame(rows, "ts timestamp, labels map<string,string>, _k array<struct<key:string,value:string>>")
    got = {int((r["ts"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()): r for r in Al.alert_states(cond, 120, 15).collect()}
    assert got[60]["state"] == "pending"
    assert got[195]["state"] == "pending"
    assert got[210]["state"] == "firing"
    assert got[90]["active_since"].replace(tzinfo=dt.timezone.utc) == BASE + dt.timedelta(seconds=90)


def test_counter_series_is_cumulative(spark):
    rows = [
        (BASE + dt.timedelta(seconds=s), "rows_inserted_total", {"table": "t"}, v)
        for s, v in [(5, 1.0), (30, 2.0), (70, 3.0), (65, 4.0), (200, 1.0)]
    ]
    events = spark.createDataFrame(rows, METRIC_SAMPLES)
    got = sorted((r["ts"], r["value"]) for r in Me.counter_series(events, 60).collect())
    assert [v for _, v in got] == [3.0, 10.0, 11.0]
