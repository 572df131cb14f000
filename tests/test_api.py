"""Table registration, series union, message folders and the windowed hourly stream."""

import datetime as dt
import os

from dockstat import schemas
from dockstat.operators.alerts import series_or
from dockstat.operators.facts import apply_retention, status_to_fact
from dockstat.sources import messages as M
from dockstat.sources.tables import read_table, register_tables


def test_register_tables_and_debug_views(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    names = register_tables(spark, data_dir)
    assert "v_status_count_by_day" in names
    by_sql = spark.sql("SELECT sum(nb_lignes) AS n FROM v_status_count_by_day").first()["n"]
    assert by_sql == read_table(spark, data_dir, "raw_station_status").count()
    assert spark.sql("SELECT count(*) AS n FROM v_latest_ingestion").first()["n"] == (
        read_table(spark, data_dir, "raw_station_status").select("station_id").distinct().count()
    )


def test_series_or_keeps_left_then_unmatched_right(spark):
    schema = "ts int, _k string, src string"
    left = spark.createDataFrame([(1, "a", "L"), (2, "a", "L")], schema)
    right = spark.createDataFrame([(1, "a", "R"), (1, "b", "R"), (3, "a", "R")], schema)
    got = sorted(tuple(r) for r in series_or(left, right).collect())
    assert got == [(1, "a", "L"), (1, "b", "R"), (2, "a", "L"), (3, "a", "R")]


def test_retention_clamps_to_month_end(spark):
    rows = [(dt.date(2024, 3, 31),), (dt.date(2024, 3, 4),), (dt.date(2024, 8, 31),)]
    df = spark.createDataFrame(rows, "d date")
    kept = sorted(r["d"] for r in apply_retention(df, "d", "2024-09-05 00:00:00", 6).collect())
    assert kept == [dt.date(2024, 3, 31), dt.date(2024, 8, 31)]


def test_message_folder_round_trip(spark, tmp_dir):
    ts = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = [("station_status", 0, i, str(i).encode(), b'{"station_id": "%d"}' % i, ts) for i in range(5)]
    msgs = spark.createDataFrame(rows, schemas.FEED_MESSAGES)
    path = os.path.join(tmp_dir, "topics")
    M.write_messages(msgs.select("topic", "key", "value"), path)
    back = spark.read.parquet(path)
    assert back.count() == 5 and set(back.columns) >= {"topic", "key", "value"}
    folder = os.path.join(tmp_dir, "log")
    msgs.write.parquet(folder)
    assert M.read_messages(spark, folder, streaming=False).count() == 5


def test_retention_job_drops_expired_partitions(spark, data_root):
    from dockstat.plans import layers

    data_dir = os.path.join(data_root, "sf0.001")
    kept = layers.apply_retention_job(spark, data_dir, as_of="2024-09-08 00:00:00")
    dates = {r["ingestion_date"] for r in kept.select("ingestion_date").distinct().collect()}
    assert dates and all(d > dt.date(2024, 3, 8) for d in dates)
    files = kept.inputFiles()
    assert files and not any(f"ingestion_date=2024-03-0{d}" in f for f in files for d in range(4, 9))
    raw = read_table(spark, data_dir, "raw_station_status")
    assert kept.count() == raw.filter(raw["ingestion_date"] > dt.date(2024, 3, 8)).count()


def test_message_folder_keeps_a_station_in_one_partition(spark, tmp_dir):
    ts = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = [("station_status", 0, i, str(i % 5).encode(), b"{}", ts) for i in range(50)]
    path = os.path.join(tmp_dir, "keyed")
    M.write_messages(spark.createDataFrame(rows, schemas.FEED_MESSAGES).select("topic", "key", "value"), path)
    back = spark.read.parquet(path)
    per_key = back.groupBy("key").agg({"partition": "count"}).count()
    assert per_key == 5
    assert back.select("key", "partition").distinct().count() == 5
