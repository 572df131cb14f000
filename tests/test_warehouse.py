"""Standing warehouses: loads resume, stops lose nothing, and a failed check keeps the old summary."""

import datetime as dt
import json
import os
import random

import pytest

from dockstat import schemas
from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.plans import warehouse as W
from dockstat.plans.ingest import load_raw_status_from_messages_job
from dockstat.plans.layers import build_dim_stations_job, rebuild_from_raw_job
from dockstat.sources import messages as M
from dockstat.sources.tables import current_version, read_table
from dockstat.streaming import facts as SF
from dockstat.streaming import ingest as SI

START = 1709632800


def messages(seed, first, n=60):
    """Made-up messages, some for old hours, some undecodable or of another topic."""
    rng, rows = random.Random(seed), []
    for offset in range(first, first + n):
        t = START + rng.randrange(0, 4 * 3600, 60) - rng.choice([0, 0, 30 * 86400])
        value = {"station_id": f"s{offset % 12}", "num_bikes_available": rng.randrange(9), "num_docks_available": 3, "last_reported": t, "ingestion_timestamp": t + 9}
        body = b'{"cut' if offset % 20 == 7 else json.dumps(value).encode()
        rows.append(("other" if offset % 20 == 9 else "station_status", 0, offset, None, body, dt.datetime.fromtimestamp(t, dt.timezone.utc)))
    return rows


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.FEED_MESSAGES).coalesce(1).write.parquet(f"{folder}/feed_messages.parquet/{name}")


def hours(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.select(*A.HOURLY_COLUMNS).collect())


def chain(spark, folder, root):
    # The files lie one folder down, so that each is a micro-batch of its own.
    stream = spark.readStream.schema(schemas.FEED_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/feed_messages.parquet/*")
    SI.start_warehouse_stream(stream, root, f"{root}/_checkpoint")


@pytest.mark.parametrize("stop_before", ["quarantine", "fact_station_availability", "hourly_partials", "agg_hourly_stats", "loaded_messages"])
def test_chain_equals_batch_after_a_stop_between_two_writes(spark, tmp_dir, monkeypatch, stop_before):
    first, second = messages(1, 0), messages(2, 40)
    second = first[40:] + second[20:]  # the first rows come again
    land(spark, tmp_dir, "a", first)
    land(spark, tmp_dir, "b", second)
    root = f"{tmp_dir}/out"
    plain, seen = SI.write_batch, []

    def write(df, path, *args):
        if path.endswith(stop_before):
            seen.append(path)
            if len(seen) == 2:
                raise RuntimeError("stopped for the test")
        plain(df, path, *args)

    for module in (SI, SF):
        monkeypatch.setattr(module, "write_batch", write)
    with pytest.raises(Exception, match="stopped for the test"):
        chain(spark, tmp_dir, root)
    chain(spark, tmp_dir, root)
    chain(spark, tmp_dir, root)
    every = M.distinct_messages(spark.createDataFrame(first + second, schemas.FEED_MESSAGES))
    raw = M.to_raw_status(every)
    assert hours(SI.read_hourly(spark, root)) == hours(A.hourly_stats(status_to_fact(raw)))
    assert SI.read_loaded(spark, root, "raw_station_status").count() == raw.count()
    assert spark.read.parquet(f"{root}/fact_station_availability").count() == raw.count()
    assert spark.read.parquet(f"{root}/quarantine").count() == M.quarantine(every, "station_status").count() > 0


def test_an_hour_keeps_two_partials_however_many_batches_it_has(spark, tmp_dir):
    partials, hourly = f"{tmp_dir}/partials", f"{tmp_dir}/hourly"
    row = lambda i: ("s", i % 7, "[]", 3, 1, 1, 1, START + i, START + i, START, dt.date(2024, 3, 5), "")
    for batch in [*range(9), 8]:  # the last one is replayed
        SF.update_hours(status_to_fact(spark.createDataFrame([row(batch)], schemas.RAW_STATION_STATUS)), batch, partials, hourly)
    every = spark.createDataFrame([row(i) for i in range(9)], schemas.RAW_STATION_STATUS)
    assert hours(spark.read.parquet(hourly)) == hours(A.hourly_stats(status_to_fact(every)))
    assert {row["batch_id"] for row in spark.read.parquet(partials).collect()} == {7, 8}


def standing(spark, folder, n=12):
    """A warehouse with one reading for each of ``n`` stations, and three waiting messages."""
    at = START + 4 * 3600
    rows = [(f"s{i}", 5, "[]", 5, 1, 1, 1, at - 60, at - 60, at, dt.date(2024, 3, 5), "") for i in range(n)]
    info = spark.createDataFrame([("s0", "", "First", 1.0, 1.0, 9, "[]", START, START, dt.date(2024, 3, 5), "")], schemas.RAW_STATION_INFO)
    W.found_warehouse(spark.createDataFrame(rows, schemas.RAW_STATION_STATUS), info, f"{folder}/warehouse", at)
    land(spark, folder, "a", messages(3, 0, 3))
    return f"{folder}/warehouse", at


def refresh(spark, folder, root, at, least):
    stream = spark.readStream.schema(schemas.FEED_MESSAGES).parquet(f"{folder}/feed_messages.parquet/*")
    return {row["step"]: row["outcome"] for row in W.refresh_summary(stream, root, at, least).collect()}


def test_refreshing_again_changes_nothing(spark, tmp_dir):
    root, at = standing(spark, tmp_dir)
    summaries = []
    for _ in range(2):
        assert refresh(spark, tmp_dir, root, at, 10)["summary"] == "summary replaced"
        summaries.append(sorted(map(tuple, W.read_summary(spark, root).collect())))
    assert summaries[0] == summaries[1]
    assert SI.read_loaded(spark, root, "raw_station_status").count() == 15
    assert {row["station_name"] for row in W.read_summary(spark, root).collect()} == {"First", ""}


def test_a_failed_check_keeps_the_old_summary(spark, tmp_dir):
    root, at = standing(spark, tmp_dir)
    before = sorted(map(tuple, W.read_summary(spark, root).collect()))
    report = refresh(spark, tmp_dir, root, at, 1000)
    assert report["check_station_coverage"] == "failed" and report["check_freshness"] == "passed" and "station_coverage" in report["summary"]
    assert sorted(map(tuple, W.read_summary(spark, root).collect())) == before
    assert SI.read_loaded(spark, root, "raw_station_status").count() == 15


def test_a_load_resumes_after_the_last_message(spark, tmp_dir):
    root = f"{tmp_dir}/loaded"
    spark.createDataFrame(messages(4, 0, 7), schemas.FEED_MESSAGES).write.parquet(f"{tmp_dir}/feed_messages.parquet")
    assert load_raw_status_from_messages_job(spark, tmp_dir, root).count() == 7
    spark.createDataFrame(messages(4, 5, 5)[:2] + messages(5, 21, 4), schemas.FEED_MESSAGES).write.mode("append").parquet(f"{tmp_dir}/feed_messages.parquet")
    assert load_raw_status_from_messages_job(spark, tmp_dir, root).count() == 11


def test_a_rebuild_leaves_the_files_of_other_dates_alone(spark, tmp_dir, data_root):
    folder = f"{data_root}/sf0.001"
    rebuild_from_raw_job(spark, folder, ["2024-03-05", "2024-03-06", "2024-03-07"], root=tmp_dir)
    files = lambda: {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(tmp_dir) for name in names if "date=" in at and name.endswith(".parquet")}
    before = files()
    rows = rebuild_from_raw_job(spark, folder, ["2024-03-06"], root=tmp_dir)
    assert {str(row["date"]) for row in rows.collect()} == {"2024-03-06"}
    after = files()
    same = {path for path in before if after.get(path) == before[path]}
    assert {path for path in before if "2024-03-06" not in path} == same and len(same) == 4


def test_every_table_answers_sql_also_after_publishing_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first, second = (sorted(map(tuple, W.publish_sql_tables_job(spark, folder).collect())) for _ in range(2))
    assert first == second and len(first) == 9
    found = {name: (columns, stations) for name, columns, stations in first}
    raw, stations = read_table(spark, folder, "raw_station_status"), read_table(spark, folder, "raw_station_info")
    assert found["raw_station_status"] == (raw.columns, raw.select("station_id").distinct().count())
    assert found["dim_stations"] == (schemas.DIM_STATIONS.fieldNames(), stations.select("station_id").distinct().count())
    assert found["agg_hourly_stats"][0] == A.HOURLY_COLUMNS and found["agg_daily_stats"][0] == A.DAILY_COLUMNS
    assert found["v_raw_status_count_by_day"] == (["date", "nb_lignes", "nb_stations_distinctes"], None)
    assert spark.sql("SELECT sum(nb_lignes) FROM default.v_raw_status_count_by_day").first()[0] == raw.count()


def test_a_replaced_dimension_keeps_readers_supplied(spark, tmp_dir, data_root):
    folder, stored = f"{data_root}/sf0.001", f"{tmp_dir}/dim_stations"
    versions = []
    for built_at in ("2024-03-10", "2024-03-11"):
        build_dim_stations_job(spark, folder, built_at, root=tmp_dir)
        versions.append(current_version(spark, stored))
        assert {str(row[0]) for row in spark.read.parquet(versions[-1]).select("updated_at").distinct().collect()} == {f"{built_at} 00:00:00"}
    assert versions[0] != versions[1] and spark.read.parquet(versions[0]).count() > 0
