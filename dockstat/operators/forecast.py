"""Forecasts of available bikes from a station's own daily rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions.timeutil import SECONDS_PER_HOUR, iso_weekday, to_epoch_seconds, ts_lit, utc_hour

#: What one day of the other kind (weekend or working day) counts, beside 1 for a day of the same kind.
OTHER_KIND = 0.15
#: How many days of its all-time mean a station's hour starts with; this steadies hours with little history.
STEADY = 0.5


def station_forecast(fact: DataFrame, cutoff, other_kind: float = OTHER_KIND, steady: float = STEADY) -> DataFrame:
    """Expected mean of available bikes per station for each of the 24 clock hours from ``cutoff`` on.

    Learns from facts measured before ``cutoff`` whose report time is known. An
    hour's expectation is the weighted mean of the same hour on past days, where
    days of the same kind, weekend or not, count most. Two aggregates reduce the
    facts to one row per station, hour of day and kind of day; the rest works on
    those. A station with any such fact has all 24 rows.
    """
    start = to_epoch_seconds(cutoff)
    past = fact.filter((F.col("measurement_time") < ts_lit(start)) & (F.col("last_reported") != 0))
    bikes = F.col("num_bikes_available")
    per_hour = past.groupBy("station_id", "measurement_date", "hour", "is_weekend").agg(F.sum(bikes).alias("bikes"), F.count(bikes).alias("n"))
    profile = per_hour.groupBy("station_id", "hour", "is_weekend").agg(
        F.sum(F.col("bikes") / F.col("n")).alias("means"), F.count(F.lit(1)).alias("days"), F.sum("bikes").alias("bikes"), F.sum("n").alias("n")
    )
    stations = profile.groupBy("station_id").agg(
        (F.sum("bikes") / F.sum("n")).alias("mean"), F.collect_list(F.struct("hour", "is_weekend", "means", "days")).alias("profile")
    )
    first = -(-start // SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    hours = F.sequence(F.lit(first), F.lit(first + 23 * SECONDS_PER_HOUR), F.lit(SECONDS_PER_HOUR))
    coming = stations.withColumn("t", F.explode(hours)).withColumn("weekend", (iso_weekday(F.col("t")) >= 6).cast("int")).withColumn("h", utc_hour(F.col("t")))
    same_hour = F.filter("profile", lambda p: p["hour"] == F.col("h"))
    weight = lambda p: F.when(p["is_weekend"] == F.col("weekend"), 1.0).otherwise(other_kind)
    total = lambda c: F.aggregate(same_hour, F.lit(0.0), lambda acc, p: acc + weight(p) * p[c])
    expected = (total("means") + steady * F.col("mean")) / (total("days") + steady)
    return coming.select(
        "station_id", F.timestamp_seconds("t").alias("hour_timestamp"), F.greatest(expected, F.lit(0.0)).alias("predicted_bikes")
    )
