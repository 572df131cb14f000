"""Episodes, nearest stations and forecasts against plain computations."""

import datetime as dt
import math
import random

import pytest

from dockstat import schemas
from dockstat.operators import nearby
from dockstat.operators.aggregates import hourly_stats
from dockstat.operators.episodes import stockout_episodes
from dockstat.operators.facts import dedup_readings, status_to_fact
from dockstat.plans.common import facts
from dockstat.plans.stations import forecast_station_bikes_job

DAY = 86400
START = 1709596800


def readings(spark, rows):
    """Facts of ``(station, time, bikes, docks, ingested)``."""
    raw = [(s, b, "[]", d, 1, 1, 1, t, i, i, dt.date(2024, 3, 5), "") for s, t, b, d, i in rows]
    return status_to_fact(spark.createDataFrame(raw, schemas.RAW_STATION_STATUS))


def test_episodes_go_on_over_midnight_and_silent_days(spark):
    rng, rows = random.Random(4), []
    for station, stay in (("a", 0.5), ("b", 0.97), ("c", 0.999)):
        t, state = START, (0, 5)
        for _ in range(400):
            t += rng.choice([600, 3600, 7200, 2 * DAY if rng.random() < 0.05 else 60])
            state = state if rng.random() < stay else rng.choice([(0, 5), (5, 0), (3, 3), (0, 0)])
            rows.append((station, t, *state, t))
    expected = set()
    for station in "abc":
        own = [r for r in rows if r[0] == station]
        for kind, at in (("empty", 2), ("full", 3)):
            start = None
            for i, row in enumerate([*own, None]):
                if start is not None and (row is None or row[at]):
                    end = row and row[1]
                    expected.add((station, kind, own[start][1], end, i - start, end and (end - own[start][1]) / 60))
                    start = None
                elif start is None and row and not row[at]:
                    start = i
    found = stockout_episodes(dedup_readings(readings(spark, rows + rows[:50]))).selectExpr(
        "station_id", "kind", "unix_seconds(started_at)", "unix_seconds(ended_at)", "readings", "minutes"
    )
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_nearest_stations_are_those_of_all_pairs(spark):
    rng = random.Random(8)
    places = [(rng.uniform(48.8, 48.9), rng.uniform(2.3, 2.4)) for _ in range(60)]
    places += [places[0]] * 3 + [(10.0, 179.999), (10.0, -179.999), (89.99, 5.0), (89.99, -175.0), (-33.9, 18.4), (0.0, 7.0)]
    states, info = [], []
    for i, (lat, lon) in enumerate(places):
        states.append((f"s{i}", rng.choice([0, 4]), rng.choice([0, 4]), rng.choice([0, 1, 1])))
        info.append((f"s{i}", lat, lon))
    got = nearby.nearest_alternatives(
        spark.createDataFrame(states, "station_id string, num_bikes_available int, num_docks_available int, is_operational int"),
        spark.createDataFrame(info, "station_id string, lat double, lon double"),
    ).collect()

    def distance(a, b):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, places[x]) for x in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * nearby.EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))

    known = [i for i, (lat, lon) in enumerate(places) if lat and lon]
    assert {row["station_id"] for row in got} == {f"s{i}" for i in known}
    for row in got:
        own = int(row["station_id"][1:])
        for kind, column in (("bike", 1), ("dock", 2)):
            m, station = min((distance(own, i), f"s{i}") for i in known if i != own and states[i][3] and states[i][column])
            assert (row[f"{kind}_station_id"], row[f"{kind}_distance_m"]) == (station, pytest.approx(m, abs=1e-6))


def test_without_an_offer_there_is_no_alternative(spark):
    states = spark.createDataFrame([("a", 0, 3, 1), ("b", 0, 0, 1)], "station_id string, num_bikes_available int, num_docks_available int, is_operational int")
    info = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], "station_id string, lat double, lon double")
    assert {tuple(row) for row in nearby.nearest_alternatives(states, info).collect()} == {("a", None, None, None, None), ("b", None, None, "a", 0.0)}


@pytest.mark.parametrize("cutoff", ["2024-03-07", "2024-03-08", "2024-03-10"])
def test_forecast_beats_the_mean(spark, data_root, cutoff):
    folder = f"{data_root}/sf0.01"
    found = forecast_station_bikes_job(spark, folder, cutoff)
    past = facts(spark, folder).filter(f"measurement_time < '{cutoff}' AND last_reported != 0")
    means = past.groupBy("station_id").agg({"num_bikes_available": "avg"}).toDF("station_id", "mean")
    assert found.count() == 24 * means.count() and found.where("predicted_bikes IS NULL OR predicted_bikes < 0").isEmpty()
    both = found.join(hourly_stats(facts(spark, folder)), ["station_id", "hour_timestamp"]).join(means, "station_id")
    own, constant = both.selectExpr("avg(abs(predicted_bikes - avg_bikes_available))", "avg(abs(mean - avg_bikes_available))").first()
    assert own <= 0.7 * constant
