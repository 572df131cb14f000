"""Ingestion jobs: landed feed documents and broker messages into raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dockstat import schemas
from dockstat.operators.aggregates import DEFAULT_AS_OF, hourly_stats
from dockstat.operators.facts import status_to_fact
from dockstat.sources import feeds as Fd
from dockstat.sources import messages as M
from dockstat.sources.tables import append_table, new_work_dir, read_table, replace_table
from dockstat.plans.common import read_back
from dockstat.streaming import ingest as SI
from dockstat.streaming.runner import read_stream

STATUS_FIELDS = [
    "station_id", "num_bikes_available", "num_bikes_available_types", "num_docks_available",
    "is_installed", "is_returning", "is_renting", "last_reported", "ingestion_timestamp", "api_last_updated",
]
INFO_FIELDS = [
    "station_id", "stationCode", "name", "lat", "lon", "capacity", "rental_methods",
    "ingestion_timestamp", "api_last_updated",
]


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def validate_feed_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed document; rejected ones go to a quarantine folder with their reason."""
    validated = Fd.validate_feed(_snapshots(spark, data_dir))
    replace_table(Fd.rejected_documents(validated), new_work_dir(spark, "feed_quarantine"))
    return validated.select(*Fd.VALIDATION_COLUMNS)


def feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each fetch: HTTP 200 and a parsable body, with the station count."""
    return Fd.feed_health(_snapshots(spark, data_dir))


def backfill_from_feed_archive(spark: SparkSession, archive: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fill a warehouse from an archive of bare feed files; returns the hourly statistics.

    Writes both raw tables, the fact table, the hourly table, and the rejected
    files with path and reason to ``root``, which must hold none of them yet.
    """
    root = root or new_work_dir(spark, "backfill")
    at = lambda table: os.path.join(root, table)
    validated = Fd.validate_feed(Fd.read_feed_archive(spark, archive)).persist()
    try:
        replace_table(Fd.rejected_documents(validated), at("feed_quarantine"))
        append_table(Fd.explode_status_feed(validated), at("raw_station_status"), "ingestion_date", ["station_id", "ingestion_timestamp"])
        append_table(Fd.explode_info_feed(validated), at("raw_station_info"), "ingestion_date", ["station_id", "ingestion_timestamp"])
    finally:
        validated.unpersist()
    raw = read_back(spark, at("raw_station_status"), schemas.STATUS_COLUMNS, schemas.RAW_STATION_STATUS)
    append_table(status_to_fact(raw), at("fact_station_availability"), "measurement_date", ["station_id", "measurement_time"])
    hourly = hourly_stats(read_back(spark, at("fact_station_availability"), schemas.FACT_COLUMNS, schemas.FACT_STATION_AVAILABILITY), as_of)
    append_table(hourly, at("agg_hourly_stats"), "date", ["station_id", "hour_timestamp"])
    return read_back(spark, at("agg_hourly_stats"), hourly.columns, hourly.schema)


def _ingest(spark: SparkSession, data_dir: str, explode, label: str, schema) -> DataFrame:
    validated = Fd.validate_feed(_snapshots(spark, data_dir)).cache()
    try:
        replace_table(Fd.rejected_documents(validated), new_work_dir(spark, "feed_quarantine"))
        path = new_work_dir(spark, label)
        append_table(explode(validated), path, "ingestion_date", ["station_id", "ingestion_timestamp"])
    finally:
        validated.unpersist()
    return read_back(spark, path, schema.fieldNames(), schema)


def ingest_status_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed status documents and append one raw status row per station entry."""
    return _ingest(spark, data_dir, Fd.explode_status_feed, "raw_station_status", schemas.RAW_STATION_STATUS)


def ingest_info_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed information documents and append one raw information row per entry."""
    return _ingest(spark, data_dir, Fd.explode_info_feed, "raw_station_info", schemas.RAW_STATION_INFO)


def encode_feed_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: accepted documents exploded into keyed JSON messages for both topics.

    Messages are written to a folder in the message schema, partitioned by
    topic and sorted by key (station id) within each file; with a broker,
    :func:`dockstat.sources.messages.write_messages` publishes them keyed by
    station, so one station keeps one partition.
    """
    validated = Fd.validate_feed(_snapshots(spark, data_dir))
    status = M.encode_messages(Fd.explode_status_feed(validated), M.STATUS_TOPIC, STATUS_FIELDS, ["num_bikes_available_types"])
    info = M.encode_messages(Fd.explode_info_feed(validated), M.INFO_TOPIC, INFO_FIELDS, ["rental_methods"])
    out = status.unionByName(info)
    path = new_work_dir(spark, "feed_messages_out")
    M.write_messages(out, path)
    return read_back(spark, path, ["topic", "key", "value"], out.schema)


def decode_route_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: distinct messages, decoded, malformed, and whether the loader routes it."""
    return M.decode_route_counts(read_table(spark, data_dir, "feed_messages"))


def load_messages(messages: DataFrame, spark: SparkSession, label: str, topic: str, convert, schema) -> DataFrame:
    """Load one topic's messages once each into a raw table in one batch; quarantine undecodable ones.

    The de-duplicated messages feed both outputs, so they are kept (memory,
    spilling to disk) for the two writes instead of being de-duplicated twice.
    Use :func:`drain_topics` for loads that must resume after a stop.
    """
    unique = M.distinct_messages(messages.filter(messages["topic"] == topic)).persist()
    try:
        replace_table(M.quarantine(unique, topic), new_work_dir(spark, f"{label}_quarantine"))
        path = new_work_dir(spark, label)
        append_table(convert(unique), path, "ingestion_date", ["station_id", "ingestion_timestamp"])
    finally:
        unique.unpersist()
    return read_back(spark, path, schema.fieldNames(), schema)


def drain_topics(spark: SparkSession, data_dir: str, topics=M.LOADED_TOPICS, root: str | None = None) -> str:
    """Load every message of the log into the raw tables with checkpointed progress; return the folder.

    Runs the consumer stream until the available input is done. Its
    checkpoint records the offsets processed, so a stopped run resumes where
    it left off, and its writes are keyed by micro-batch, so a replayed
    batch neither loses nor repeats a message. With the ``root`` of an earlier
    run, only messages that arrived since are loaded.
    """
    root = root or new_work_dir(spark, "consumer")
    SI.start_message_ingest(read_stream(spark, data_dir, "feed_messages"), root, os.path.join(root, "_checkpoint"), topics=topics)
    return root


def load_raw_status_from_messages_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Consumer job: status-topic messages into raw status rows, once per message, with checkpointed progress."""
    return SI.read_loaded(spark, drain_topics(spark, data_dir, [M.STATUS_TOPIC], root), "raw_station_status")


def load_raw_info_from_messages_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Consumer job: information-topic messages into raw information rows, once per message."""
    return SI.read_loaded(spark, drain_topics(spark, data_dir, [M.INFO_TOPIC], root), "raw_station_info")
