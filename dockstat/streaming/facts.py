"""Streaming facts, hourly statistics, de-duplicated readings and latest station state."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.functions.timeutil import SECONDS_PER_DAY, utc_date, utc_hour
from dockstat.operators import aggregates as A
from dockstat.operators import facts as Fa
from dockstat.sources.tables import path_exists
from dockstat.streaming.runner import batch_partition, run, write_batch


def start_fact_stream(raw_stream: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Derive facts as raw rows arrive and append them, partitioned by ``measurement_date``.

    No watermark: late rows are never dropped. The file sink's commit log
    makes the output exactly-once across restarts. The sink sorts each task's
    rows by date, so rows are dealt out by time first: tasks stay small however
    large the input's files are, and each writes few dates.
    """
    facts = Fa.status_to_fact(raw_stream.repartitionByRange("last_reported", "ingestion_timestamp", "station_id"))
    writer = facts.writeStream.format("parquet").option("path", out_path).partitionBy("measurement_date").outputMode("append")
    return run(writer, checkpoint, trigger)


def start_hourly_stream(raw_stream: DataFrame, partials_path: str, hourly_path: str, checkpoint: str, as_of=A.DEFAULT_AS_OF, trigger=None):
    """Keep the hourly table current as raw rows arrive, including late readings for old hours."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        update_hours(Fa.status_to_fact(batch), batch_id, partials_path, hourly_path, as_of)

    writer = raw_stream.writeStream.foreachBatch(each_batch)
    return run(writer, checkpoint, trigger)


def update_hours(fact: DataFrame, batch_id: int, partials_path: str, hourly_path: str, as_of=A.DEFAULT_AS_OF) -> None:
    """Add a micro-batch's facts to the hours they fall into, and leave the others alone.

    An hour has one complete partial aggregate (with value counts, for the exact
    median), however many batches it took part in. It lies in one of two slots: a
    batch merges its facts into the newest partial of earlier batches and writes
    the sum to the other slot. So a replayed batch finds what it started from the
    first time, and replaces its own result. Only the touched hours' partitions of
    the hourly table are then replaced.
    """
    spark = fact.sparkSession
    new = A.hourly_partials(fact).persist()
    try:
        hours = [r["hour_epoch"] for r in new.select("hour_epoch").distinct().collect()]
        if not hours:
            return
        dates = F.col("date").isin([datetime.fromtimestamp(d, timezone.utc).date() for d in {h - h % SECONDS_PER_DAY for h in hours}])
        base, old = {}, None
        if path_exists(spark, partials_path):
            touched = F.broadcast(spark.createDataFrame([(h,) for h in hours], "hour_epoch long"))
            old = spark.read.parquet(partials_path).filter(dates & (F.col("batch_id") < batch_id)).join(touched, "hour_epoch")
            newest = old.groupBy("hour_epoch").agg(F.max(F.struct("batch_id", "slot")).alias("newest"))
            base = {r["hour_epoch"]: r["newest"]["slot"] for r in newest.collect()}
        slots = F.broadcast(spark.createDataFrame([(h, base.get(h, 1)) for h in hours], "hour_epoch long, base int"))
        every = new if old is None else new.unionByName(old.join(slots, "hour_epoch").filter("slot = base").select(new.columns))
        merged = A.combine_partials(every).join(slots, "hour_epoch").withColumn("slot", 1 - F.col("base")).drop("base")
        merged = merged.withColumn("date", utc_date(F.col("hour_epoch"))).withColumn("hour", utc_hour(F.col("hour_epoch")))
        write_batch(batch_partition(merged, batch_id), partials_path, ["date", "hour", "slot"], ["station_id", "hour_epoch"])
    finally:
        new.unpersist()
    stored = spark.read.parquet(partials_path).filter(dates & (F.col("batch_id") == batch_id))
    hourly = A.merge_hourly_partials(stored.drop("date", "hour", "slot", "batch_id"), as_of)
    write_batch(hourly, hourly_path, ["date", "hour"], ["station_id", "hour_timestamp"])


def hourly_stats_windowed(fact_stream: DataFrame, watermark: str = "2 hours", as_of=A.DEFAULT_AS_OF) -> DataFrame:
    """Hourly statistics as a watermarked streaming aggregation over tumbling UTC hours.

    The alternative to :func:`start_hourly_stream` when readings later than
    ``watermark`` may be dropped: state is bounded by the open hours, and
    append mode emits each hour once the watermark passes its end. Columns
    as in :func:`dockstat.operators.aggregates.hourly_stats`.
    """
    return A.hourly_stats(fact_stream.withWatermark("measurement_time", watermark), as_of)


def start_dedup_stream(raw_stream: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Keep one fact per ``(station_id, last_reported)`` as facts stream in, late rows included.

    Instead of an ever-growing state store, the stored output is the state:
    each micro-batch keeps its earliest fact per key, drops keys already
    stored for the dates it touches (a partition-pruned anti join on the key
    columns), and writes the rest under ``(measurement_date, batch_id)``. A
    replayed batch ignores and replaces its own earlier output.
    """
    spark = raw_stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = Fa.dedup_readings(Fa.status_to_fact(batch)).persist()
        try:
            dates = [r["measurement_date"] for r in fresh.select("measurement_date").distinct().collect()]
            if not dates:
                return
            if path_exists(spark, out_path):
                seen = (
                    spark.read.parquet(out_path)
                    .filter(F.col("measurement_date").isin(dates) & (F.col("batch_id") != batch_id))
                    .select("station_id", "last_reported")
                )
                fresh_new = fresh.join(seen, ["station_id", "last_reported"], "left_anti")
            else:
                fresh_new = fresh
            write_batch(batch_partition(fresh_new, batch_id), out_path, ["measurement_date", "batch_id"], ["station_id", "measurement_time"])
        finally:
            fresh.unpersist()

    writer = raw_stream.writeStream.foreachBatch(each_batch)
    return run(writer, checkpoint, trigger)


def start_latest_state_stream(raw_stream: DataFrame, state_path: str, checkpoint: str, trigger=None):
    """Maintain each station's latest fact; a late fact never replaces a newer one.

    The streaming aggregate keeps one state row per station (a max over a
    struct ordered by time, ingestion, then the row), so its state is bounded
    by the number of stations. Every micro-batch writes the complete table as
    a new snapshot ``version=<batch_id>`` and then records that version as
    current, so readers never see a half-written table.
    """
    facts = Fa.status_to_fact(raw_stream).select(*Fa.LATEST_STATE_COLUMNS)
    rest = [c for c in Fa.LATEST_STATE_COLUMNS if c not in ("station_id", "measurement_time", "ingestion_timestamp")]
    latest = facts.groupBy("station_id").agg(
        F.max(F.struct("measurement_time", "ingestion_timestamp", *rest)).alias("_l")
    ).select("station_id", *[F.col(f"_l.{c}").alias(c) for c in Fa.LATEST_STATE_COLUMNS if c != "station_id"])
    spark = raw_stream.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(state_path, f"version={int(batch_id)}"))
        spark.createDataFrame([(int(batch_id),)], "version long").coalesce(1).write.mode("overwrite").json(
            os.path.join(state_path, "_current")
        )

    writer = latest.writeStream.outputMode("complete").foreachBatch(each_batch)
    return run(writer, checkpoint, trigger)


def read_latest_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current snapshot written by :func:`start_latest_state_stream`."""
    current = spark.read.schema("version long").json(os.path.join(state_path, "_current")).first()
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.FACT_STATION_AVAILABILITY.fields if f.name in Fa.LATEST_STATE_COLUMNS
    )
    return spark.read.schema(schema).parquet(os.path.join(state_path, f"version={current['version']}")).select(*Fa.LATEST_STATE_COLUMNS)
