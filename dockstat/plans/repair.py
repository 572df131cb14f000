"""Repair of a standing warehouse from the message log.

A repaired ingestion date can change readings of other days, as a reading belongs
to the day on which it was measured. So the days whose facts and statistics are
out of date are written down (``stale_days``) before the raw table changes, and
crossed off once the derived tables have followed. A run that stops in between
is finished by the next one.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.functions.timeutil import SECONDS_PER_DAY, epoch_day, to_epoch_seconds, utc_date
from dockstat.operators import aggregates as A
from dockstat.operators.facts import status_to_fact
from dockstat.plans.common import END_OF_DATA, FACT_SCHEMA, raw_status, read_back
from dockstat.sources import messages as M
from dockstat.sources.tables import clear_partition, current_version, new_work_dir, path_exists, read_table, replace_partitions, replace_table

RAW, FACT, HOURLY, DAILY, STALE = "raw_station_status", "fact_station_availability", "agg_hourly_stats", "agg_daily_stats", "stale_days"
BY_INGESTION = ["station_id", "ingestion_timestamp"]


def measured_days(raw: DataFrame) -> set[int]:
    """Days since 1970 on which the raw rows were measured."""
    return {row["day"] for row in raw.select(F.unix_date(utc_date(F.col("last_reported"))).alias("day")).distinct().collect()}


def measured_on(days: list[int]) -> Column:
    """Whether a raw row was measured on one of ``days``; as few ranges, which Parquet scans can use."""
    starts = [d for d in days if d - 1 not in days]
    ends = [d for d in days if d + 1 not in days]
    spans = zip(sorted(starts), sorted(ends))
    return reduce(or_, (F.col("last_reported").between(a * SECONDS_PER_DAY, (b + 1) * SECONDS_PER_DAY - 1) for a, b in spans))


def stale_days(spark: SparkSession, root: str) -> set[int | None] | None:
    """Days whose derived tables are out of date; with None among them, the raw table isn't complete yet."""
    stored = current_version(spark, os.path.join(root, STALE))
    return {row["day"] for row in spark.read.schema("day int").parquet(stored).collect()} if stored else None


def set_stale_days(spark: SparkSession, root: str, days) -> None:
    """Replace the list of days whose derived tables are out of date."""
    replace_table(spark.createDataFrame([(d,) for d in days], "day int").coalesce(1), os.path.join(root, STALE))


def found_raw_table(raw: DataFrame, root: str) -> None:
    """Start a warehouse with given raw rows, unless ``root`` has a raw table; an interrupted start is repeated."""
    spark, stale = raw.sparkSession, stale_days(raw.sparkSession, root)
    if None in stale if stale is not None else not path_exists(spark, os.path.join(root, RAW)):
        set_stale_days(spark, root, [None])
        replace_partitions(raw, os.path.join(root, RAW), "ingestion_date", BY_INGESTION)
        set_stale_days(spark, root, measured_days(raw))


def replay_days(messages: DataFrame, root: str, dates) -> None:
    """Replace the raw status rows of ingestion ``dates`` by those of the message log.

    A date for which the log has no rows keeps its own, as the log may have
    expired, and so does a date whose rows are the same. Undecodable messages go
    to ``root/quarantine`` with their reason.
    """
    spark, path = messages.sparkSession, os.path.join(root, RAW)
    replace_table(M.quarantine(messages, M.STATUS_TOPIC).dropDuplicates(M.MESSAGE_ID), os.path.join(root, "quarantine"))
    chosen = F.unix_date("ingestion_date").isin(sorted({epoch_day(to_epoch_seconds(d)) for d in dates}))
    # Filtered before copies are dropped, so that only the chosen dates are shuffled.
    rows = M.to_raw_status(messages, keep=M.MESSAGE_ID).filter(chosen).dropDuplicates(M.MESSAGE_ID).select(*schemas.STATUS_COLUMNS)
    version = replace_table(rows, os.path.join(root, "replayed_rows"))
    new = read_back(spark, version, schemas.STATUS_COLUMNS, schemas.RAW_STATION_STATUS)
    found = [row[0] for row in new.select("ingestion_date").distinct().collect()]
    old = read_back(spark, path, schemas.STATUS_COLUMNS, schemas.RAW_STATION_STATUS).filter(F.col("ingestion_date").isin(found))
    counted = new.withColumn("n", F.lit(1)).unionByName(old.withColumn("n", F.lit(-1)))
    changed = counted.groupBy(*schemas.STATUS_COLUMNS).agg(F.sum("n").alias("n")).filter("n != 0").select("ingestion_date", "last_reported").distinct().persist()
    try:
        damaged, days = [row[0] for row in changed.select("ingestion_date").distinct().collect()], measured_days(changed)
    finally:
        changed.unpersist()
    if damaged:
        set_stale_days(spark, root, (stale_days(spark, root) or set()) | days)
        replace_partitions(new.filter(F.col("ingestion_date").isin(damaged)), path, "ingestion_date", BY_INGESTION)


def update_derived_tables(spark: SparkSession, root: str, as_of) -> None:
    """Bring facts, hourly and daily statistics of all stale days up to date; other days' files stay."""
    days = sorted(stale_days(spark, root) or ())
    if not days:
        return
    at = lambda table: os.path.join(root, table)
    raw = read_back(spark, at(RAW), schemas.STATUS_COLUMNS, schemas.RAW_STATION_STATUS).filter(measured_on(days))
    replace_partitions(status_to_fact(raw), at(FACT), "measurement_date", ["station_id", "measurement_time"])
    dates = {d: F.date_from_unix_date(F.lit(d)) for d in days}
    left = measured_days(raw)
    fact = read_back(spark, at(FACT), FACT_SCHEMA.fieldNames(), FACT_SCHEMA).filter(F.col("measurement_date").isin(*(dates[d] for d in left)))
    replace_partitions(A.hourly_stats(fact, as_of), at(HOURLY), "date", ["station_id", "hour_timestamp"])
    replace_partitions(A.daily_stats(fact, as_of=as_of), at(DAILY), "date", ["station_id"])
    for day in set(days) - left:
        for table, column in ((FACT, "measurement_date"), (HOURLY, "date"), (DAILY, "date")):
            clear_partition(spark, at(table), column, day)
    set_stale_days(spark, root, [])


def replay_days_from_messages_job(spark: SparkSession, data_dir: str, dates=("2024-03-06", "2024-03-07"), root: str | None = None, as_of=END_OF_DATA) -> DataFrame:
    """Replace damaged ingestion dates of a warehouse by the message log's rows; returns the daily table.

    Without ``root``, or if that folder is empty, a new warehouse starts with the
    raw table of ``data_dir``. Running again changes nothing.
    """
    root = root or new_work_dir(spark, "repair")
    found_raw_table(raw_status(spark, data_dir), root)
    replay_days(read_table(spark, data_dir, "feed_messages"), root, dates)
    update_derived_tables(spark, root, as_of)
    return spark.read.parquet(os.path.join(root, DAILY)).select(*A.DAILY_COLUMNS)
