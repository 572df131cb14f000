"""Properties of the fact and hourly formulas over generated readings."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.schemas import RAW_STATION_STATUS
from dockstat.sources.tables import read_table

BASE = 1709856000

readings = st.lists(
    st.tuples(st.integers(-1, 60), st.integers(0, 60), st.integers(0, 1), st.integers(0, 1), st.integers(0, 7 * 86400)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(readings)
def test_rates_and_flags(spark, rows):
    raw = spark.createDataFrame(
        [("s", b, "[]", d, 1, ret, ren, BASE + t, BASE + t, BASE + t, dt.date(2024, 3, 8), "") for b, d, ret, ren, t in rows],
        RAW_STATION_STATUS,
    )
    for r in status_to_fact(raw).collect():
        total = r["num_bikes_available"] + r["num_docks_available"]
        assert r["num_docks_total"] == total
        if total > 0:
            assert r["occupancy_rate"] + r["availability_rate"] == pytest.approx(1.0)
        else:
            assert r["occupancy_rate"] == 0.0 and r["availability_rate"] == 0.0
        assert r["is_empty"] == int(r["num_bikes_available"] == 0)
        assert r["is_full"] == int(r["num_docks_available"] == 0)
        assert r["is_operational"] == int(r["is_renting"] == 1 and r["is_returning"] == 1)
        assert r["is_critical"] == int(total > 0 and r["num_docks_available"] / total < 0.2)
        assert r["is_weekend"] == int(r["day_of_week"] >= 6)


def test_hourly_counts_sum_to_raw_rows(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "raw_station_status")
    hourly = A.hourly_stats(status_to_fact(raw))
    agg = hourly.agg(
        F.sum("nb_measurements").alias("n"),
        F.max(F.greatest("minutes_empty", "minutes_full", "minutes_critical", "minutes_operational") - F.col("nb_measurements")).alias("over"),
    ).first()
    assert agg["n"] == raw.count()
    assert agg["over"] <= 0
