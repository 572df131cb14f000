"""Jobs that build the clean and aggregate layers and maintain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.timeutil import epoch_day, to_epoch_seconds
from dockstat.operators import aggregates as A
from dockstat.operators import dimensions as D
from dockstat.operators import facts as Fa
from dockstat.operators import sequences
from dockstat.operators.facts import status_to_fact
from dockstat.operators.reports import day_window, reported_between
from dockstat.plans.common import (
    END_OF_DATA,
    FACT_SCHEMA,
    RETENTION_TIME,
    dimension,
    facts,
    raw_info,
    raw_status,
    read_back,
    write_partitioned,
    write_whole,
)
from dockstat import schemas
from dockstat.sources.tables import drop_partitions, new_work_dir, replace_partitions


def status_to_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one availability fact per raw status reading and store the fact table.

    The table is partitioned by ``measurement_date`` and sorted by station
    and time within each file, so date filters prune folders and station or
    time filters skip row groups.
    """
    _, out = write_partitioned(
        spark, facts(spark, data_dir), "fact_station_availability", "measurement_date",
        ["station_id", "measurement_time"], FACT_SCHEMA,
    )
    return out


def hourly_stats_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA) -> DataFrame:
    """Statistics per station and clock hour over all facts, stored partitioned by date."""
    hourly = A.hourly_stats(facts(spark, data_dir), as_of)
    _, out = write_partitioned(spark, hourly, "agg_hourly_stats", "date", ["station_id", "hour_timestamp"])
    return out


def merge_hourly_partials_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA) -> DataFrame:
    """Aggregate each load batch (ingestion date) alone, store the partials, then merge them.

    The stored partials keep value counts of bikes per station and hour, so
    the merged median is exact; the merge reads only the small partials.
    """
    fact = status_to_fact(raw_status(spark, data_dir).withColumn("batch", F.col("ingestion_date")), passthrough=["batch"])
    partials = A.hourly_partials(fact, batch_cols=["batch"])
    _, stored = write_partitioned(spark, partials, "hourly_partials", "batch", ["station_id", "hour_epoch"])
    return A.merge_hourly_partials(stored, as_of)


def daily_stats_job(spark: SparkSession, data_dir: str, sample_minutes: float = 1, as_of=END_OF_DATA) -> DataFrame:
    """Fill the daily station table, partitioned by date (rows replaced per station and date)."""
    daily = A.daily_stats(facts(spark, data_dir), sample_minutes, as_of)
    path = new_work_dir(spark, "agg_daily_stats")
    replace_partitions(daily, path, "date", ["station_id"])
    return read_back(spark, path, daily.columns, daily.schema)


def estimated_rotations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower bound on departures per station and day, overall and by bike type."""
    return sequences.estimated_rotations(facts(spark, data_dir))


def build_dim_stations_job(spark: SparkSession, data_dir: str, built_at=END_OF_DATA, root: str | None = None) -> DataFrame:
    """Build the type 2 station dimension and replace the one stored under ``root``, if that is given."""
    _, out = write_whole(spark, dimension(spark, data_dir, built_at), "dim_stations", ["station_id", "valid_from"], root=root)
    return out


def station_summary_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, days: int = 30, root: str | None = None) -> DataFrame:
    """Rebuild the per-station KPI summary over the last ``days`` days and replace it whole.

    The raw scan is bounded by the window's report times, which Parquet
    pushes down. Under ``root``, the summary goes to a new folder that replaces
    the old one only once complete, so readers never see it half written.
    """
    start, end = day_window(as_of, days)
    fact = status_to_fact(reported_between(raw_status(spark, data_dir), start, end))
    current = D.current_stations(dimension(spark, data_dir))
    summary = A.station_summary(fact, current, as_of, days)
    _, out = write_whole(spark, summary, "agg_station_summary", ["station_id"], root=root)
    return out


def station_scores_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, sample_minutes: float = 1, days: int = 30) -> DataFrame:
    """Per-station reliability and data-quality scores and true empty and full day counts."""
    start, end = day_window(as_of, days)
    fact = status_to_fact(reported_between(raw_status(spark, data_dir), start, end))
    return A.station_scores(fact, as_of, sample_minutes, days)


def best_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hour of day to take a bike and to return one, per station."""
    return A.best_hours(facts(spark, data_dir))


def rebuild_from_raw_job(spark: SparkSession, data_dir: str, dates=("2024-03-06", "2024-03-07"), as_of=END_OF_DATA, root: str | None = None) -> DataFrame:
    """Repair the fact and hourly tables under ``root`` for chosen dates by replaying raw rows.

    Only the partitions of these dates are overwritten, and only raw rows
    reported on them are read. A date without any raw row keeps what it has. The
    tables are created if missing. Returns the hourly rows of the chosen dates.
    """
    root = root or new_work_dir(spark, "rebuild")
    fact_path, hourly_path = f"{root}/fact_station_availability", f"{root}/agg_hourly_stats"
    days = sorted({epoch_day(to_epoch_seconds(d)) for d in dates})
    chosen = lambda col: F.unix_date(col).isin(days)
    first, last = (days[0] * 86400, (days[-1] + 1) * 86400 - 1) if days else (1, 0)
    rebuilt = status_to_fact(reported_between(raw_status(spark, data_dir), first, last)).filter(chosen("measurement_date"))
    replace_partitions(rebuilt, fact_path, "measurement_date", ["station_id", "measurement_time"])
    bounds = [F.date_from_unix_date(F.lit(d)) for d in days]
    stored = read_back(spark, fact_path, FACT_SCHEMA.fieldNames(), FACT_SCHEMA).filter(F.col("measurement_date").isin(*bounds))
    hourly = A.hourly_stats(stored, as_of)
    replace_partitions(hourly, hourly_path, "date", ["station_id", "hour_timestamp"])
    return read_back(spark, hourly_path, A.HOURLY_COLUMNS, hourly.schema).filter(F.col("date").isin(*bounds))


def apply_retention_job(spark: SparkSession, data_dir: str, as_of=RETENTION_TIME, months: int = 6) -> DataFrame:
    """Expire raw status rows older than ``months`` before ``as_of``; return what remains.

    The job stores the raw table by ingestion date and the fact table by
    measurement date in its own run folder, then drops the date partitions
    that have expired (``date + months``, clamped to the month's end, at
    midnight, not later than ``as_of``). The expiry decision needs only the
    distinct dates, a small aggregate. Dimension and aggregate tables are
    not touched. Returns the remaining raw rows.
    """
    raw = raw_status(spark, data_dir)
    raw_path, _ = write_partitioned(spark, raw, "raw_station_status", "ingestion_date", ["station_id", "ingestion_timestamp"], schemas.RAW_STATION_STATUS)
    fact_path, _ = write_partitioned(spark, status_to_fact(raw), "fact_station_availability", "measurement_date",
                                     ["station_id", "measurement_time"], FACT_SCHEMA)
    for path, col, schema in ((raw_path, "ingestion_date", schemas.RAW_STATION_STATUS), (fact_path, "measurement_date", FACT_SCHEMA)):
        dates = spark.read.schema(schema).parquet(path).select(col).distinct()
        kept = Fa.apply_retention(dates, col, as_of, months)
        expired = [r[col] for r in dates.join(kept, col, "left_anti").collect()]
        drop_partitions(spark, path, col, expired)
    return read_back(spark, raw_path, schemas.STATUS_COLUMNS, schemas.RAW_STATION_STATUS)


def keep_latest_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw information row per station, as a replacing merge keeps it."""
    return D.keep_latest_info(raw_info(spark, data_dir))


def dedup_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without repeated polls: one per station and report time, stored by date."""
    deduped = Fa.dedup_readings(facts(spark, data_dir))
    _, out = write_partitioned(spark, deduped, "fact_dedup", "measurement_date", ["station_id", "measurement_time"], FACT_SCHEMA)
    return out


def latest_station_state_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA) -> DataFrame:
    """Current state of each station: its most recent fact at ``as_of``."""
    return Fa.latest_station_state(facts(spark, data_dir), as_of)
