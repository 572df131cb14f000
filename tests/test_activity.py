"""Rolling activity from day summaries against exact counts, with late rows, stops and replays."""

import datetime as dt
import random

import pytest

from dockstat import schemas
from dockstat.streaming import activity as SY

DAY, START = 86400, 1709596800


def reading(station, day, bikes, docks):
    at = START + day * DAY + 60
    return (station, bikes, "[]", docks, 1, 1, 1, at, at, at, dt.datetime.fromtimestamp(at, dt.timezone.utc).date(), "")


def some_rows(seed, n):
    """Made-up readings of 45 days with gaps; one station in three has most rows, and one has no name."""
    rng = random.Random(seed)
    days = [d for d in range(45) if d % 11 not in (3, 4)]
    return [reading(rng.choice(["hub", "", f"s{rng.randrange(900)}"]), rng.choice(days), rng.randrange(30), rng.randrange(30)) for _ in range(n)]


def check(rows, found):
    by_day = {}
    for row in rows:
        by_day.setdefault(row[8] // DAY, []).append(row)
    got = {(row["date"], row["days"]): row for row in found}
    assert len(got) == len(found) == 2 * len(by_day)
    for day in by_day:
        for days in (7, 30):
            inside = [row for d in range(day - days + 1, day + 1) for row in by_day.get(d, [])]
            row = got[dt.date(1970, 1, 1) + dt.timedelta(day), days]
            assert row["readings"] == len(inside)
            stations = len({r[0] for r in inside})
            assert abs(row["approx_stations"] - stations) <= max(1, 0.05 * stations)
            rates = sorted(r[1] / (r[1] + r[3]) if r[1] + r[3] else 0.0 for r in inside)
            near = [i for i, rate in enumerate(rates, 1) if rate == row["approx_median_occupancy"]]
            assert min(abs(i - len(rates) / 2) for i in near) <= 0.01 * len(rates) + 1


def test_a_replayed_batch_counts_once_and_a_day_keeps_two_summaries(spark, tmp_dir):
    path, parts = f"{tmp_dir}/days", [some_rows(seed, 50) for seed in range(4)]
    for batch in (0, 1, 1, 2, 3, 3):
        SY.update_days(spark.createDataFrame(parts[batch], schemas.RAW_STATION_STATUS), batch, path)
    check(sum(parts, []), SY.rolling_activity(SY.read_summaries(spark, path)).collect())
    assert spark.read.parquet(path).groupBy("date").count().agg({"count": "max"}).first()[0] == 2


def test_a_reader_goes_on_while_a_summary_is_replaced(spark, tmp_dir):
    path, parts = f"{tmp_dir}/days", [[reading("a", 0, i, 1)] for i in range(3)]
    for batch in (0, 1):
        SY.update_days(spark.createDataFrame(parts[batch], schemas.RAW_STATION_STATUS), batch, path)
    reader = SY.read_summaries(spark, path).select("readings")
    SY.update_days(spark.createDataFrame(parts[2], schemas.RAW_STATION_STATUS), 2, path)
    assert [row[0] for row in reader.collect()] == [2]
    assert SY.read_summaries(spark, path).first()["readings"] == 3
