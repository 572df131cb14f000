"""Report, debug-view, join and analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockstat.functions.timeutil import epoch_day, to_epoch_seconds
from dockstat.operators import aggregates as A
from dockstat.operators import approx as X
from dockstat.operators import dimensions as D
from dockstat.operators import reports as R
from dockstat.operators import sequences
from dockstat.operators.facts import status_to_fact
from dockstat.plans.common import (
    END_OF_DATA,
    LIVE_CHECK_TIME,
    dimension,
    facts,
    raw_info,
    raw_status,
    write_whole,
)
from dockstat.sources.tables import read_table


def status_count_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status rows and distinct stations per ingestion day, newest first."""
    return R.status_count_by_day(raw_status(spark, data_dir))


def latest_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ingestion time per station."""
    return R.latest_ingestion(raw_status(spark, data_dir))


def layer_row_counts_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA) -> DataFrame:
    """Row counts of the raw, fact, hourly and summary layers."""
    raw = raw_status(spark, data_dir)
    fact = status_to_fact(raw)
    current = D.current_stations(dimension(spark, data_dir))
    return R.layer_row_counts(
        {
            "raw_station_status": raw,
            "fact_station_availability": fact,
            "agg_hourly_stats": A.hourly_stats(fact, as_of),
            "agg_station_summary": A.station_summary(fact, current, as_of),
        }
    )


def last_hour_activity_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME) -> DataFrame:
    """Readings and distinct stations ingested in the hour up to ``as_of``."""
    return R.last_hour_activity(raw_status(spark, data_dir), as_of)


def occupancy_by_hour_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, days: int = 7) -> DataFrame:
    """Mean occupancy percent per hour of day over the last ``days`` days."""
    start, end = R.day_window(as_of, days)
    fact = status_to_fact(R.reported_between(raw_status(spark, data_dir), start, end))
    return R.occupancy_by_hour(fact, as_of, days)


def hourly_usage_pattern_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, days: int = 7) -> DataFrame:
    """Usage pattern per hour of day from the hourly table over ``days`` days."""
    start, end = R.day_window(as_of, days)
    # An hour's row depends only on readings reported in that hour.
    fact = status_to_fact(R.reported_between(raw_status(spark, data_dir), start, end + 3599))
    return R.hourly_usage_pattern(A.hourly_stats(fact, as_of), as_of, days)


def readings_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide readings per clock hour."""
    return R.readings_per_hour(facts(spark, data_dir))


def avg_bikes_per_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide mean bikes per clock hour."""
    return R.avg_bikes_per_hour(facts(spark, data_dir))


def latest_raw_rows_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest raw status rows by ingestion time."""
    return R.latest_raw_rows(raw_status(spark, data_dir), n)


def preview_rows_job(spark: SparkSession, data_dir: str, n: int = 10, table: str = "raw_station_status") -> DataFrame:
    """Up to ``n`` rows of a table for inspection."""
    return R.preview(read_table(spark, data_dir, table), n)


def _recent_facts(spark: SparkSession, data_dir: str, as_of, seconds: int) -> DataFrame:
    end = to_epoch_seconds(as_of)
    return status_to_fact(R.reported_between(raw_status(spark, data_dir), end - seconds + 1, end))


def current_availability_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, n: int = 20) -> DataFrame:
    """The ``n`` newest readings of the last five minutes with station names."""
    return R.current_availability(_recent_facts(spark, data_dir, as_of, 300), dimension(spark, data_dir), as_of, n)


def empty_stations_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME) -> DataFrame:
    """Every empty reading of the last ten minutes with the station name."""
    return R.empty_stations(_recent_facts(spark, data_dir, as_of, 600), dimension(spark, data_dir), as_of)


def most_saturated_job(spark: SparkSession, data_dir: str, as_of=LIVE_CHECK_TIME, n: int = 10, sample_minutes: float = 1) -> DataFrame:
    """The day's stations with most hours full, from the daily table of that day."""
    day = epoch_day(to_epoch_seconds(as_of))
    fact = status_to_fact(R.reported_between(raw_status(spark, data_dir), day * 86400, day * 86400 + 86399))
    return R.most_saturated(A.daily_stats(fact, sample_minutes, as_of), as_of, n)


def _summary(spark: SparkSession, data_dir: str, as_of, days: int = 30):
    start, end = R.day_window(as_of, days)
    fact = status_to_fact(R.reported_between(raw_status(spark, data_dir), start, end))
    return fact, A.station_summary(fact, D.current_stations(dimension(spark, data_dir)), as_of, days)


def top_hotspots_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, n: int = 10) -> DataFrame:
    """The most popular hotspot stations from the summary."""
    _, summary = _summary(spark, data_dir, as_of)
    return R.top_hotspots(summary, n)


def problem_stations_job(spark: SparkSession, data_dir: str, as_of=END_OF_DATA, below: float = 70, n: int = 10) -> DataFrame:
    """The least reliable stations under ``below``, with real reliability scores."""
    fact, summary = _summary(spark, data_dir, as_of)
    return R.problem_stations(summary, A.station_scores(fact, as_of), below, n)


def facts_with_current_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the station's current name, code and capacity (NULL when unknown)."""
    return D.join_current_station(facts(spark, data_dir), dimension(spark, data_dir), "left")


def status_with_station_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw status row with its station's latest information row."""
    return D.status_with_station_info(raw_status(spark, data_dir), raw_info(spark, data_dir))


def facts_with_station_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with the station version valid at its measurement time."""
    fact = facts(spark, data_dir).select(
        "station_id", "measurement_time", "num_bikes_available", "num_docks_available", "ingestion_timestamp"
    )
    return D.join_station_at_time(fact, dimension(spark, data_dir))


def capacity_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy and availability over the capacity valid at measurement time."""
    return D.capacity_rates(facts(spark, data_dir), dimension(spark, data_dir))


def assign_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and quarter of each current station from the zones boxes; stores the filled dimension."""
    dim = dimension(spark, data_dir)
    zones = read_table(spark, data_dir, "zones")
    write_whole(spark, D.dim_with_zones(dim, zones), "dim_stations_zoned", ["station_id", "valid_from"])
    return D.assign_zones(dim, zones)


def network_availability_job(spark: SparkSession, data_dir: str, bucket_minutes: int = 60) -> DataFrame:
    """Share of stations empty and full per time bucket."""
    return R.network_availability(facts(spark, data_dir), bucket_minutes)


def temporal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy and empty and full shares by hour, weekday, weekend flag and month."""
    return R.temporal_profile(facts(spark, data_dir))


def zone_demand_job(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """Estimated departures and empty share per grid cell."""
    return R.zone_demand(facts(spark, data_dir), dimension(spark, data_dir), cell_deg)


def net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals minus departures per station and hour of day."""
    return sequences.net_flow(facts(spark, data_dir))


def bike_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electric share of available bikes and of departures per station."""
    return R.bike_type_mix(facts(spark, data_dir))


def approx_stations_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct stations per ingestion day."""
    return X.approx_stations_per_day(raw_status(spark, data_dir))


def approx_hourly_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median bikes per station and hour."""
    return X.approx_hourly_median(facts(spark, data_dir))


def approx_daily_occupancy_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate network-wide occupancy quantiles per day."""
    return X.approx_daily_occupancy_quantiles(facts(spark, data_dir))
