"""Streaming consumer: broker messages into the raw status and information tables.

Each message is loaded once by its identity ``(topic, partition, offset)``,
however late it arrives. The identities of loaded messages are kept in a table
by message date; a copy carries its original timestamp, so a micro-batch is
compared with the dates it holds and no others. Each micro-batch writes status
rows, information rows, quarantined messages and, last, its identities under
its batch id, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat import schemas
from dockstat.functions.timeutil import utc_date
from dockstat.operators.aggregates import DEFAULT_AS_OF, HOURLY_COLUMNS, hourly_stats
from dockstat.operators.facts import status_to_fact
from dockstat.sources import messages as M
from dockstat.sources.tables import path_exists
from dockstat.streaming.facts import update_hours
from dockstat.streaming.runner import batch_partition, run, write_batch

LOADED = "loaded_messages"


def start_message_ingest(
    messages_stream: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    topics=M.LOADED_TOPICS,
):
    """Load both topics into ``root/raw_station_status`` and ``root/raw_station_info``.

    Undecodable messages go to ``root/quarantine``. ``topics`` limits the
    load to some of the two topics. With the default trigger
    the query drains what is available and stops (the scheduled run);
    pass ``{"processingTime": "5 seconds"}`` for a continuous consumer that
    flushes every five seconds.
    """
    wanted = messages_stream.filter(F.col("topic").isin(*topics))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, root, topics)

    writer = wanted.writeStream.foreachBatch(each_batch)
    return run(writer, checkpoint, trigger)


def start_warehouse_stream(messages_stream: DataFrame, root: str, checkpoint: str, as_of=DEFAULT_AS_OF, trigger: dict | None = None):
    """The whole chain in one query: messages become raw rows, facts and hourly statistics as they arrive.

    Besides the tables of :func:`start_message_ingest`, each micro-batch adds the
    facts of its status rows to ``root/fact_station_availability`` and brings
    ``root/agg_hourly_stats`` up to date. Every write replaces what the same batch
    wrote before, and its messages count as loaded only after the last one. So a
    stop between two writes loses and repeats nothing.
    """
    wanted = messages_stream.filter(F.col("topic").isin(*M.LOADED_TOPICS))
    at = lambda table: os.path.join(root, table)

    def derive(status: DataFrame, batch_id: int) -> None:
        fact = status_to_fact(status).persist()
        try:
            write_batch(batch_partition(fact, batch_id), at("fact_station_availability"), ["measurement_date", "batch_id"], ["station_id", "measurement_time"])
            update_hours(fact, batch_id, at("hourly_partials"), at("agg_hourly_stats"), as_of)
        finally:
            fact.unpersist()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, root, M.LOADED_TOPICS, derive)

    return run(wanted.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def load_batch(batch: DataFrame, batch_id: int, root: str, topics, derive: Callable[[DataFrame, int], None] | None = None) -> None:
    """Load a micro-batch's new messages into the raw tables; ``derive`` takes the status rows to further tables."""
    loaded_path = os.path.join(root, LOADED)
    # Kept with the verdict on each value, which every table below needs.
    batch = M.message_text(unloaded(batch, loaded_path, batch_id)).drop("_text").persist()
    try:
        bad = []
        for topic, convert, table in (
            (M.STATUS_TOPIC, M.to_raw_status, "raw_station_status"), (M.INFO_TOPIC, M.to_raw_info, "raw_station_info")
        ):
            if topic in topics:
                path = os.path.join(root, table)
                write_batch(batch_partition(convert(batch), batch_id), path, ["ingestion_date", "batch_id"], ["station_id", "ingestion_timestamp"])
                bad.append(M.quarantine(batch, topic))
        write_batch(batch_partition(reduce(DataFrame.unionByName, bad), batch_id), os.path.join(root, "quarantine"), ["batch_id"])
        if derive is not None:
            derive(M.to_raw_status(batch), batch_id)
        write_batch(batch_partition(batch.select(*M.MESSAGE_ID, message_date()), batch_id), loaded_path, ["message_date", "batch_id"])
    finally:
        batch.unpersist()


def message_date():
    """UTC date of a message, whatever the session's time zone."""
    return utc_date(F.unix_seconds("timestamp")).alias("message_date")


def unloaded(batch: DataFrame, loaded_path: str, batch_id: int) -> DataFrame:
    """One copy of each message of a micro-batch that no other batch has loaded."""
    spark = batch.sparkSession
    unique = batch.dropDuplicates(M.MESSAGE_ID)
    if not path_exists(spark, loaded_path):
        return unique
    dates = [row["message_date"] for row in batch.select(message_date()).distinct().collect()]
    schema = "topic string, partition int, offset long, message_date date, batch_id long"
    seen = spark.read.schema(schema).parquet(loaded_path).filter(F.col("message_date").isin(dates) & (F.col("batch_id") != batch_id))
    return unique.join(seen.select(*M.MESSAGE_ID), M.MESSAGE_ID, "left_anti")


def read_loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a raw table written by :func:`start_message_ingest` (without the batch column)."""
    schema = schemas.TABLES[table]
    path = os.path.join(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(with_batch).parquet(path).select(*schema.fieldNames())


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table that :func:`start_warehouse_stream` keeps; without rows while no status message has come."""
    path = os.path.join(root, "agg_hourly_stats")
    if not path_exists(spark, path):
        return hourly_stats(status_to_fact(spark.createDataFrame([], schemas.RAW_STATION_STATUS)))
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)
