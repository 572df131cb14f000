"""Data-quality check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat.operators import quality as Q
from dockstat.operators.facts import status_to_fact
from dockstat.plans.common import LIVE_CHECK_TIME, facts, raw_status
from dockstat.sources.tables import read_table


def check_freshness_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, minutes: int = 10) -> DataFrame:
    """Error unless some raw status row was ingested in the last ``minutes`` up to ``as_of``."""
    return Q.check_freshness(raw_status(spark, data_dir), as_of, minutes)


def check_station_coverage_job(spark: SparkSession, data_dir: str, minimum: int = 1000) -> DataFrame:
    """Error when the raw status table holds fewer than ``minimum`` distinct stations."""
    return Q.check_station_coverage(raw_status(spark, data_dir), minimum)


def check_fact_populated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error when the fact table is empty."""
    return Q.check_fact_populated(facts(spark, data_dir))


def check_nulls_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, limit: int = 100) -> DataFrame:
    """Warn when too many recent status messages lack bike or dock counts."""
    return Q.check_nulls(read_table(spark, data_dir, "feed_messages"), as_of, limit)


def check_feeds_nonempty_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME) -> DataFrame:
    """Error if the latest status or information fetch yields no station record."""
    return Q.check_feeds_nonempty(read_table(spark, data_dir, "feed_snapshots"), as_of)


def check_raw_fact_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and fact row counts side by side."""
    raw = raw_status(spark, data_dir)
    return Q.check_raw_fact_parity(raw, status_to_fact(raw))


def quality_report_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, min_stations: int = 1000, stop_on_error: bool = False) -> DataFrame:
    """All runtime checks in one report; with ``stop_on_error`` a failed error check fails the run."""
    raw = raw_status(spark, data_dir)
    report = Q.quality_report(raw, status_to_fact(raw), read_table(spark, data_dir, "feed_messages"), as_of, min_stations)
    if stop_on_error:
        Q.enforce(report.collect())
    return report
