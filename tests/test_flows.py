"""Flows between areas: sums, form, and hours that have none."""

import math
import random

import pytest

from dockstat.operators.dimensions import keep_latest_info
from dockstat.operators.flows import zone_flows
from dockstat.plans.stations import zone_flows_job

FLOW = "station_id string, hour int, arrivals long, departures long"
INFO = "station_id string, lat double, lon double"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians((c + 0.5) * 0.01) for c in cell] for cell in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def check(flow, info, found):
    places = {s: (math.floor(lat / 0.01), math.floor(lon / 0.01)) for s, lat, lon in info if lat and lon}
    leaves, comes = {}, {}
    for station, hour, arrivals, departures in flow:
        if station in places:
            for sums, n in ((leaves, departures), (comes, arrivals)):
                if n:
                    cells = sums.setdefault(hour, {})
                    cells[places[station]] = cells.get(places[station], 0) + n
    hours = {}
    for hour, a, b, c, d, trips in found:
        assert ((a, b), (c, d)) not in hours.setdefault(hour, {})
        hours[hour][(a, b), (c, d)] = trips
    assert set(hours) == set(leaves) & set(comes)
    for hour, trips in hours.items():
        out, into = leaves[hour], comes[hour]
        scale = sum(out.values()) / sum(into.values())
        assert set(trips) == {(i, j) for i in out for j in into}
        for i, n in out.items():
            assert math.isclose(sum(trips[i, j] for j in into), n, rel_tol=1e-8)
        for j, n in into.items():
            assert math.isclose(sum(trips[i, j] for i in out), n * scale, rel_tol=1e-8)
        # Without the part that distance explains, every row of the table is a multiple of the first.
        plain = {(i, j): t * (1 + metres(i, j) / 1000) ** 2 for (i, j), t in trips.items()}
        i0, j0 = next(iter(out)), next(iter(into))
        for i, j in plain:
            assert math.isclose(plain[i, j] * plain[i0, j0], plain[i, j0] * plain[i0, j], rel_tol=1e-6)


def test_flows_meet_all_sums_also_between_distant_towns(spark):
    rng = random.Random(3)
    towns = [(48.85, 2.35), (43.3, 5.4), (-33.9, 18.4)]
    info = [(f"s{i}", towns[i % 3][0] + rng.uniform(-0.05, 0.05), towns[i % 3][1] + rng.uniform(-0.05, 0.05)) for i in range(60)]
    info += [("lost", 0.0, 2.0), ("idle", 48.0, 2.0)]
    flow = [(s, hour, rng.choice([0, 1, 5000]), rng.choice([0, 2, 90])) for s, _, _ in info for hour in (0, 7, 23)]
    flow += [("s0", 3, 4, 0), ("s1", 4, 0, 4), ("s2", 5, 3, 3), ("unknown", 6, 3, 3), ("lost", 8, 3, 3)]
    found = zone_flows(spark.createDataFrame(flow, FLOW), spark.createDataFrame(info, INFO)).collect()
    check(flow, info, found)
