"""Jobs that answer riders' and operators' questions about single stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.functions.timeutil import to_epoch_seconds
from dockstat.operators.dimensions import keep_latest_info
from dockstat.operators.episodes import stockout_episodes
from dockstat.operators.facts import dedup_readings, latest_station_state, status_to_fact
from dockstat.operators.flows import zone_flows
from dockstat.operators.forecast import station_forecast
from dockstat.operators.nearby import nearest_alternatives
from dockstat.operators.reports import reported_between
from dockstat.operators.sequences import net_flow
from dockstat.plans.common import END_OF_DATA, facts, raw_info, raw_status


def stockout_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long stations stay empty or full: every unbroken episode with start, end and duration."""
    known = raw_status(spark, data_dir).filter(F.col("last_reported") != 0)
    return stockout_episodes(dedup_readings(status_to_fact(known)))


def nearest_alternatives_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA) -> DataFrame:
    """Where to go instead: the nearest other station with a bike, and with a free dock, at ``as_of``."""
    return nearest_alternatives(latest_station_state(facts(spark, data_dir), as_of), keep_latest_info(raw_info(spark, data_dir)))


def forecast_station_bikes_job(spark: SparkSession, data_dir: str, cutoff="2024-03-08 00:00:00") -> DataFrame:
    """Bikes expected at each station in every hour of the day that begins at ``cutoff``."""
    past = reported_between(raw_status(spark, data_dir), None, to_epoch_seconds(cutoff))
    return station_forecast(status_to_fact(past), cutoff)


def zone_flows_job(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """How riders probably move between areas at each hour of day, as the feed holds no trips."""
    return zone_flows(net_flow(facts(spark, data_dir)), keep_latest_info(raw_info(spark, data_dir)), cell_deg)
