"""The consumer loads every message once, however late, across restarts and ways to write a path."""

import datetime as dt
import os

import pytest

from dockstat import schemas
from dockstat.sources import messages as M
from dockstat.streaming import ingest

SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def message(partition, offset, day):
    # Made-up station.
    value = b'{"station_id": "7", "num_bikes_available": 3, "num_docks_available": 4, "last_reported": 5, "ingestion_timestamp": %d}' % (1_700_000_000 + offset)
    return (M.STATUS_TOPIC, partition, offset, b"7", value, dt.datetime(2024, 3, day, 12))


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_late_messages_load_once_across_a_restart(spark, tmp_dir, scheme):
    source, root = os.path.join(tmp_dir, "log"), scheme + os.path.join(tmp_dir, "out")

    def deliver(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        ingest.start_message_ingest(stream, root, os.path.join(root, "_checkpoint"))
        return ingest.read_loaded(spark, root, "raw_station_status").count()

    assert ingest.read_loaded(spark, root, "raw_station_status").count() == 0
    new = [message(0, i, 28) for i in range(5)]
    assert deliver(new + new[:2]) == 5
    old = [message(1, i, 8) for i in range(7)]
    assert deliver(old + new[:3]) == 12
    assert deliver(old[:4]) == 12


def test_hourly_stream_takes_thousands_of_hours_in_one_batch(spark, tmp_dir):
    from pyspark.sql import functions as F

    from dockstat import schemas
    from dockstat.streaming import facts

    source, partials, hourly = (os.path.join(tmp_dir, name) for name in ("raw", "partials", "hourly"))
    schema = schemas.TABLES["raw_station_status"]
    seconds = (F.lit(1_690_000_000) + F.col("id") * 3600).cast("long")
    values = {"station_id": F.lit("7"), "last_reported": seconds, "ingestion_timestamp": seconds, "ingestion_date": F.to_date(F.timestamp_seconds(seconds))}
    rows = spark.range(600).select(*(values.get(f.name, F.lit("0" if f.dataType.simpleString() == "string" else 0)).cast(f.dataType).alias(f.name) for f in schema))
    rows.coalesce(1).write.parquet(source)
    facts.start_hourly_stream(spark.readStream.schema(rows.schema).parquet(source), partials, hourly, os.path.join(tmp_dir, "checkpoint"))
    assert spark.read.parquet(hourly).count() == 600


def test_a_batch_checks_each_value_once(spark, tmp_dir, monkeypatch):
    checks, check = [], M.C.is_json_object
    monkeypatch.setattr(M.C, "is_json_object", lambda text: checks.append(text) or check(text))
    # Made-up messages: one station's status, and one value cut off in the middle.
    values = [b'{"station_id":"a","num_bikes_available":3}', b'{"station_id":"b"']
    at = dt.datetime(2024, 3, 8, 12, tzinfo=dt.timezone.utc)
    rows = [{"topic": M.STATUS_TOPIC, "partition": 0, "offset": i, "key": b"k", "value": v, "timestamp": at} for i, v in enumerate(values)]
    batch = spark.createDataFrame([tuple(r[c] for c in schemas.FEED_MESSAGES.fieldNames()) for r in rows], schemas.FEED_MESSAGES)
    ingest.load_batch(batch, 0, tmp_dir, M.LOADED_TOPICS)
    assert len(checks) == 1
    assert [r["station_id"] for r in ingest.read_loaded(spark, tmp_dir, "raw_station_status").collect()] == ["a"]
    assert [r["reason"] for r in spark.read.parquet(os.path.join(tmp_dir, "quarantine")).collect()] == ["not_json_object"]
