"""Pipeline-health jobs: metric series, rates, quantiles, ratios and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat.operators import alerts as Al
from dockstat.operators import metrics as Me
from dockstat.plans.common import GAUGE_TIME
from dockstat.sources.tables import read_table


def _events(spark, data_dir):
    return read_table(spark, data_dir, "pipeline_events")


def _samples(spark, data_dir):
    return read_table(spark, data_dir, "metric_samples")


def counter_series_job(spark: SparkSession, data_dir: str, step_seconds: int = 60) -> DataFrame:
    """Cumulative labelled counters per step from the event log."""
    return Me.counter_series(_events(spark, data_dir), step_seconds)


def histogram_series_job(spark: SparkSession, data_dir: str, step_seconds: int = 60) -> DataFrame:
    """Cumulative latency histogram series per step from the event log."""
    return Me.histogram_series(_events(spark, data_dir), step_seconds)


def gauge_latest_job(spark: SparkSession, data_dir: str, as_of=GAUGE_TIME) -> DataFrame:
    """Latest buffer-size gauge per series with its colour band."""
    return Me.gauge_latest(_samples(spark, data_dir), as_of)


def counter_rate_job(spark: SparkSession, data_dir: str, range_seconds: int = 300, step_seconds: int = 15) -> DataFrame:
    """Reset-aware per-second rate of every cumulative series."""
    return Me.counter_rate(_samples(spark, data_dir), range_seconds, step_seconds).drop("_k")


def throughput_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute rates of the dashboard's throughput panels."""
    return Me.throughput_per_minute(_samples(spark, data_dir))


def latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """p50, p95 and p99 API response time per series."""
    return Me.latency_quantiles(_samples(spark, data_dir))


def error_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insertion error ratio per table label set."""
    return Me.error_ratio(_samples(spark, data_dir)).drop("_k")


def ingest_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-instance totals from the event log."""
    return Me.ingest_stats(_events(spark, data_dir))


def alert_producer_inactive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer-inactive alert states."""
    return Al.alert_producer_inactive(_samples(spark, data_dir))


def alert_consumer_inactive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer-inactive alert states."""
    return Al.alert_consumer_inactive(_samples(spark, data_dir))


def alert_high_error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-error-rate alert states."""
    return Al.alert_high_error_rate(_samples(spark, data_dir))


def alert_api_down_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """API-down alert states."""
    return Al.alert_api_down(_samples(spark, data_dir))
