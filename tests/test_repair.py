"""Repairs from the message log: a stopped run is finished by the next, and other days' files stay."""

import datetime as dt
import json
import os

import pytest

from dockstat import schemas
from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.plans import repair

NOON = 1709726400  # 2024-03-06 12:00 UTC
DAY = 86400


def raw(station, ingested, reported, bikes=3):
    date = dt.datetime.fromtimestamp(ingested, dt.timezone.utc).date()
    return (station, bikes, "[]", 3, 1, 1, 1, reported, ingested, ingested, date, "")


def message(offset, station, ingested, reported, bikes):
    flags = {"is_installed": 1, "is_returning": 1, "is_renting": 1}
    value = {"station_id": station, "num_bikes_available": bikes, "num_docks_available": 3, "last_reported": reported, "ingestion_timestamp": ingested, "api_last_updated": ingested, **flags}
    return ("station_status", 0, offset, None, json.dumps(value).encode(), dt.datetime.fromtimestamp(ingested, dt.timezone.utc))


# Made-up rows: those ingested on 6 March are damaged, and one of them alone stands for 1 March.
ROWS = [raw("a", NOON - DAY, NOON - DAY), raw("a", NOON - DAY, NOON - DAY), raw("a", NOON, NOON, 9), raw("a", NOON, NOON - 5 * DAY), raw("b", NOON + DAY, NOON + DAY), raw("b", NOON + 2 * DAY, NOON + 2 * DAY)]
LOG = [message(0, "a", NOON, NOON, 1), message(0, "a", NOON, NOON, 1), message(1, "c", NOON, NOON - DAY, 2), message(2, "b", NOON + 2 * DAY, NOON, 7)]
REPAIRED = [ROWS[0], ROWS[1], raw("a", NOON, NOON, 1), raw("c", NOON, NOON - DAY, 2), ROWS[4], ROWS[5]]


def daily(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in row) for row in df.select(*A.DAILY_COLUMNS).collect())


def files(root):
    return {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(root) for name in names if "date=" in at and name.endswith(".parquet")}


@pytest.fixture()
def folder(spark, tmp_dir):
    spark.createDataFrame(ROWS, schemas.RAW_STATION_STATUS).write.parquet(f"{tmp_dir}/data/raw_station_status.parquet")
    bad = ("station_status", 0, 9, None, b'{"cut', dt.datetime.fromtimestamp(NOON, dt.timezone.utc))
    spark.createDataFrame([*LOG, bad, bad], schemas.FEED_MESSAGES).write.parquet(f"{tmp_dir}/data/feed_messages.parquet")
    return tmp_dir


def test_repaired_days_reach_every_table_and_other_files_stay(spark, folder):
    root, run = f"{folder}/warehouse", lambda dates: repair.replay_days_from_messages_job(spark, f"{folder}/data", dates, f"{folder}/warehouse")
    assert daily(run([])) == daily(A.daily_stats(status_to_fact(spark.createDataFrame(ROWS, schemas.RAW_STATION_STATUS))))
    before = files(root)
    expected = status_to_fact(spark.createDataFrame(REPAIRED, schemas.RAW_STATION_STATUS))
    assert daily(run(["2024-03-06", "2024-03-07"])) == daily(A.daily_stats(expected))
    after = files(root)
    assert all(after.get(path) == made for path, made in before.items() if "date=2024-03-07" in path or "date=2024-03-08" in path)
    facts = spark.read.parquet(f"{root}/fact_station_availability")
    assert sorted(map(str, facts.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert spark.read.parquet(f"{root}/agg_hourly_stats").filter("date = '2024-03-01'").isEmpty()
    quarantined = spark.read.parquet(repair.current_version(spark, f"{root}/quarantine")).collect()
    assert [row["reason"] for row in quarantined] == ["not_json_object"]
    assert daily(run(["2024-03-06", "2024-03-07"])) == daily(A.daily_stats(expected)) and files(root) == after


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stopped_run_can_be_repeated(spark, folder, monkeypatch, stop_at):
    plain, calls = repair.replace_partitions, []

    def write(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise RuntimeError("stopped for the test")
        plain(*args)

    monkeypatch.setattr(repair, "replace_partitions", write)
    run = lambda: repair.replay_days_from_messages_job(spark, f"{folder}/data", root=f"{folder}/warehouse")
    with pytest.raises(RuntimeError, match="stopped for the test"):
        run()
    assert daily(run()) == daily(A.daily_stats(status_to_fact(spark.createDataFrame(REPAIRED, schemas.RAW_STATION_STATUS))))
