"""Approximate counterparts of distinct counts and medians.

They use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so they
run in streaming aggregations and across batches where exact distinct
counts or medians would need every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions.timeutil import SECONDS_PER_HOUR, floor_to, utc_date

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10000
OCCUPANCY_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_stations_per_day(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximately counted distinct stations per UTC ingestion day."""
    return raw.groupBy(utc_date(F.col("ingestion_timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"),
    )


def approx_hourly_median(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of bikes per station and clock hour, with the exact reading count."""
    hour = floor_to(F.unix_seconds("measurement_time"), SECONDS_PER_HOUR)
    return fact.groupBy("station_id", F.timestamp_seconds(hour).alias("hour_timestamp")).agg(
        F.count(F.lit(1)).alias("nb_measurements"),
        F.percentile_approx("num_bikes_available", 0.5, accuracy).alias("approx_median_bikes"),
    )


def approx_daily_occupancy_quantiles(fact: DataFrame, qs=OCCUPANCY_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Network-wide occupancy quantiles per day, with the exact reading count."""
    per_day = fact.groupBy("measurement_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("occupancy_rate", list(qs), accuracy).alias("_q"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per_day.select(
        "measurement_date", "readings", F.arrays_zip(qarr.alias("q"), F.col("_q").alias("occupancy")).alias("_z")
    ).select("measurement_date", F.inline("_z"), "readings").select(
        "measurement_date", "q", "readings", "occupancy"
    )
