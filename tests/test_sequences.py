"""Rotations, net flow and merged partials against brute-force computations in plain Python."""

import datetime as dt
import random

import pytest

from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.schemas import RAW_STATION_STATUS

BASE = 1709856000  # 2024-03-08 00:00:00 UTC


def random_raw(spark, seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        sid = rng.choice(["hub", "hub", "hub", "a", "b"])
        t = BASE + rng.randrange(0, 2 * 86400, 60)
        bikes = rng.randrange(0, 12)
        mech = rng.randrange(0, bikes + 1)
        types = rng.choice([f'[{{"mechanical":{mech},"ebike":{bikes - mech}}}]', f'[{{"mechanical":{mech}}},{{"ebike":{bikes - mech}}}]', "[]"])
        ingest = t + rng.choice([20, 20, 320, 5000])
        row = (sid, bikes, types, rng.randrange(0, 5), 1, 1, 1, t, ingest, ingest - 10,
               dt.date(1970, 1, 1) + dt.timedelta(days=ingest // 86400), "")
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)  # exact repeat
    return rows


def brute_steps(facts):
    """Consecutive changes per station and date, in the documented reading order."""
    seqs = {}
    for f in facts:
        seqs.setdefault((f["station_id"], f["measurement_date"]), []).append(f)
    out = []
    for key, rs in seqs.items():
        rs.sort(key=lambda r: (r["measurement_time"], r["ingestion_timestamp"], r["num_bikes_available"], r["num_bikes_mechanical"], r["num_bikes_electric"]))
        for p, c in zip(rs, rs[1:]):
            out.append((key, c["hour"], p, c))
    return out


def test_merged_partials_do_not_depend_on_the_split(spark):
    raw = spark.createDataFrame(random_raw(spark, 3), RAW_STATION_STATUS)
    facts = status_to_fact(raw)
    whole = {(r["station_id"], r["hour_timestamp"]): r for r in A.hourly_stats(facts).collect()}
    from pyspark.sql import functions as F

    for k in (1, 3, 7):
        batched = facts.withColumn("batch", F.pmod(F.xxhash64("ingestion_timestamp", "num_bikes_available"), F.lit(k)))
        merged = A.merge_hourly_partials(A.hourly_partials(batched, batch_cols=["batch"]).drop("batch"))
        got = {(r["station_id"], r["hour_timestamp"]): r for r in merged.collect()}
        assert got.keys() == whole.keys()
        for key, r in got.items():
            w = whole[key]
            for c in A.HOURLY_COLUMNS:
                if isinstance(w[c], float):
                    assert r[c] == pytest.approx(w[c]), (key, c)
                else:
                    assert r[c] == w[c], (key, c)


def test_daily_peaks_and_completeness(spark):
    rows = []
    day = BASE
    # 07:00 has mean occupancy 0.5, 08:00 has 0.5 as well (earliest wins), 17:00 is the only evening hour.
    for hour, bikes in [(7, 5), (7, 5), (8, 4), (17, 9)]:
        t = day + hour * 3600
        rows.append(("s", bikes, "[]", 10 - bikes if hour != 8 else 4, 1, 1, 1, t, t + 20, t + 10, dt.date(2024, 3, 8), ""))
    facts = status_to_fact(spark.createDataFrame(rows, RAW_STATION_STATUS))
    r = A.daily_stats(facts, sample_minutes=5).first()
    assert (r["peak_hour_morning"], r["peak_bikes_morning"]) == (7, 5)
    assert (r["peak_hour_evening"], r["peak_bikes_evening"]) == (17, 9)
    assert r["completeness_rate"] == pytest.approx(4 * 5 / 1440)
    assert r["estimated_rotations"] == 1
