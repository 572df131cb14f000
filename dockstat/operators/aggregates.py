"""The aggregate layer: hourly, daily and per-station statistics.

Every aggregate is a hash aggregate with a map-side partial phase; the exact
median uses Spark's ``percentile``, whose buffer is a value -> count map and
therefore merges across tasks without gathering a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions.timeutil import (
    SECONDS_PER_HOUR,
    flag,
    floor_to,
    iso_weekday,
    to_epoch_seconds,
    ts_lit,
    utc_date,
    utc_hour,
)
from dockstat.operators import sequences
from dockstat.operators.facts import since_days

HOURLY_COLUMNS = [
    "station_id", "hour_timestamp", "date", "hour", "day_of_week", "is_weekend",
    "avg_bikes_available", "min_bikes_available", "max_bikes_available", "median_bikes_available",
    "avg_bikes_mechanical", "avg_bikes_electric", "avg_docks_available", "min_docks_available",
    "max_docks_available", "avg_occupancy_rate", "avg_availability_rate", "minutes_empty",
    "minutes_full", "minutes_critical", "minutes_operational", "nb_measurements",
    "first_measurement", "last_measurement", "computed_at",
]

DEFAULT_AS_OF = "2024-03-11 00:00:00"


def _hour_calendar(hour_epoch: Column) -> list[Column]:
    dow = iso_weekday(hour_epoch)
    return [
        F.timestamp_seconds(hour_epoch).alias("hour_timestamp"),
        utc_date(hour_epoch).alias("date"),
        utc_hour(hour_epoch).alias("hour"),
        dow.alias("day_of_week"),
        flag(dow >= 6).alias("is_weekend"),
    ]


def _hour_epoch(fact: DataFrame) -> DataFrame:
    return fact.withColumn("_hour", floor_to(F.unix_seconds("measurement_time"), SECONDS_PER_HOUR))


def hourly_stats(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Statistics per station and clock hour (UTC) over all facts, repeats included.

    Means of the per-row rates (not ratios of sums), the exact median of
    bikes, counts of flagged readings (``minutes_*``, one reading a minute
    assumed), the reading count and the first and last measurement times.
    """
    computed_at = ts_lit(to_epoch_seconds(as_of))
    grouped = _hour_epoch(fact).groupBy("station_id", "_hour").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.min("num_bikes_available").alias("min_bikes_available"),
        F.max("num_bikes_available").alias("max_bikes_available"),
        F.percentile("num_bikes_available", 0.5).alias("median_bikes_available"),
        F.avg("num_bikes_mechanical").alias("avg_bikes_mechanical"),
        F.avg("num_bikes_electric").alias("avg_bikes_electric"),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.min("num_docks_available").alias("min_docks_available"),
        F.max("num_docks_available").alias("max_docks_available"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.avg("availability_rate").alias("avg_availability_rate"),
        F.sum("is_empty").cast("long").alias("minutes_empty"),
        F.sum("is_full").cast("long").alias("minutes_full"),
        F.sum("is_critical").cast("long").alias("minutes_critical"),
        F.sum("is_operational").cast("long").alias("minutes_operational"),
        F.count(F.lit(1)).alias("nb_measurements"),
        F.min("measurement_time").alias("first_measurement"),
        F.max("measurement_time").alias("last_measurement"),
    )
    return grouped.select(
        "station_id", *_hour_calendar(F.col("_hour")), *HOURLY_COLUMNS[6:-1], computed_at.alias("computed_at")
    )


def hourly_partials(fact: DataFrame, batch_cols=()) -> DataFrame:
    """Mergeable hourly partial aggregate of facts (see :func:`merge_hourly_partials`).

    One row per station, hour (``hour_epoch``) and bikes value with counts,
    sums, extremes and first/last times, so the exact median can be
    recomputed from value counts when partials of several batches are
    merged. With ``batch_cols``, each batch is aggregated on its own, as a
    loader that aggregates every inserted block would.
    """
    return _hour_epoch(fact).groupBy(
        *batch_cols, "station_id", F.col("_hour").alias("hour_epoch"), F.col("num_bikes_available").alias("bikes")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("num_bikes_mechanical").cast("long").alias("sum_mech"),
        F.sum("num_bikes_electric").cast("long").alias("sum_elec"),
        F.sum("num_docks_available").cast("long").alias("sum_docks"),
        F.min("num_docks_available").alias("min_docks"),
        F.max("num_docks_available").alias("max_docks"),
        F.sum("occupancy_rate").alias("sum_occ"),
        F.sum("availability_rate").alias("sum_avail"),
        F.sum("is_empty").cast("long").alias("n_empty"),
        F.sum("is_full").cast("long").alias("n_full"),
        F.sum("is_critical").cast("long").alias("n_critical"),
        F.sum("is_operational").cast("long").alias("n_operational"),
        F.min("measurement_time").alias("first_time"),
        F.max("measurement_time").alias("last_time"),
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates of :func:`hourly_partials` into one of the same shape."""
    sums = ["n", "sum_mech", "sum_elec", "sum_docks", "sum_occ", "sum_avail", "n_empty", "n_full", "n_critical", "n_operational"]
    return partials.groupBy("station_id", "hour_epoch", "bikes").agg(
        *(F.sum(c).alias(c) for c in sums),
        *(F.min(c).alias(c) for c in ("min_docks", "first_time")),
        *(F.max(c).alias(c) for c in ("max_docks", "last_time")),
    )


def merge_hourly_partials(partials: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fold partials of any number of batches into one correct hourly row per station and hour.

    Means are weighted by counts, extremes take the extreme, and the median
    is exact over the merged value counts; the result does not depend on
    how rows were split into batches.
    """
    n = F.sum("n")
    grouped = partials.groupBy("station_id", "hour_epoch").agg(
        (F.sum(F.col("bikes") * F.col("n")) / n).alias("avg_bikes_available"),
        F.min("bikes").alias("min_bikes_available"),
        F.max("bikes").alias("max_bikes_available"),
        F.percentile(F.col("bikes"), 0.5, F.col("n")).alias("median_bikes_available"),
        (F.sum("sum_mech") / n).alias("avg_bikes_mechanical"),
        (F.sum("sum_elec") / n).alias("avg_bikes_electric"),
        (F.sum("sum_docks") / n).alias("avg_docks_available"),
        F.min("min_docks").alias("min_docks_available"),
        F.max("max_docks").alias("max_docks_available"),
        (F.sum("sum_occ") / n).alias("avg_occupancy_rate"),
        (F.sum("sum_avail") / n).alias("avg_availability_rate"),
        F.sum("n_empty").cast("long").alias("minutes_empty"),
        F.sum("n_full").cast("long").alias("minutes_full"),
        F.sum("n_critical").cast("long").alias("minutes_critical"),
        F.sum("n_operational").cast("long").alias("minutes_operational"),
        n.cast("long").alias("nb_measurements"),
        F.min("first_time").alias("first_measurement"),
        F.max("last_time").alias("last_measurement"),
    )
    return grouped.select(
        "station_id", *_hour_calendar(F.col("hour_epoch")), *HOURLY_COLUMNS[6:-1],
        ts_lit(to_epoch_seconds(as_of)).alias("computed_at"),
    )


DAILY_COLUMNS = [
    "station_id", "date", "day_of_week", "is_weekend", "avg_bikes_available", "min_bikes_available",
    "max_bikes_available", "avg_bikes_mechanical", "avg_bikes_electric", "avg_docks_available",
    "avg_occupancy_rate", "avg_availability_rate", "peak_hour_morning", "peak_bikes_morning",
    "peak_hour_evening", "peak_bikes_evening", "hours_empty", "hours_full", "hours_critical",
    "hours_operational", "estimated_rotations", "nb_measurements", "completeness_rate", "computed_at",
]

MORNING = (6, 11)
EVENING = (16, 21)


def daily_stats(fact: DataFrame, sample_minutes: float = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily station table: means and extremes, peaks, flag hours, rotations, completeness.

    One shuffle of the facts: station-hour chunks carry the sums, extremes
    and changes (see :mod:`dockstat.operators.sequences`), and the day rolls
    up from at most 24 chunks per station. Peaks are the hour in 06-11 and
    16-21 with the highest mean occupancy (earliest on ties) and that hour's
    maximum bikes; NULL without readings in the span.
    """
    extra = [
        F.sum("num_bikes_available").cast("long").alias("sum_b"),
        F.min("num_bikes_available").alias("min_b"),
        F.max("num_bikes_available").alias("max_b"),
        F.sum("num_bikes_mechanical").cast("long").alias("sum_m"),
        F.sum("num_bikes_electric").cast("long").alias("sum_e"),
        F.sum("num_docks_available").cast("long").alias("sum_docks"),
        F.sum("occupancy_rate").alias("sum_occ"),
        F.sum("availability_rate").alias("sum_avail"),
        F.sum("is_empty").cast("long").alias("n_empty"),
        F.sum("is_full").cast("long").alias("n_full"),
        F.sum("is_critical").cast("long").alias("n_critical"),
        F.sum("is_operational").cast("long").alias("n_operational"),
    ]
    chunks = sequences.with_boundary_changes(
        sequences.chunk_changes(
            fact, SECONDS_PER_HOUR, extra_aggs=extra,
            extra_cols=["num_docks_available", "occupancy_rate", "availability_rate",
                        "is_empty", "is_full", "is_critical", "is_operational"],
        )
    )
    hour = F.floor(F.pmod(F.col("chunk"), F.lit(86400)) / 3600).cast("int")
    # Rounded, as sums of equal readings differ in the last digit and would not tie.
    hour_occ = F.round(F.col("sum_occ") / F.col("n"), 9)

    def peak(span):
        inside = hour.between(*span)
        return F.max(F.when(inside, F.struct(hour_occ.alias("occ"), (-hour).alias("neg"), hour.alias("h"), F.col("max_b").alias("b"))))

    n = F.sum("n")
    per_day = chunks.groupBy("station_id", "measurement_date").agg(
        (F.sum("sum_b") / n).alias("avg_bikes_available"),
        F.min("min_b").alias("min_bikes_available"),
        F.max("max_b").alias("max_bikes_available"),
        (F.sum("sum_m") / n).alias("avg_bikes_mechanical"),
        (F.sum("sum_e") / n).alias("avg_bikes_electric"),
        (F.sum("sum_docks") / n).alias("avg_docks_available"),
        (F.sum("sum_occ") / n).alias("avg_occupancy_rate"),
        (F.sum("sum_avail") / n).alias("avg_availability_rate"),
        peak(MORNING).alias("_am"),
        peak(EVENING).alias("_pm"),
        F.sum("n_empty").alias("_empty"),
        F.sum("n_full").alias("_full"),
        F.sum("n_critical").alias("_critical"),
        F.sum("n_operational").alias("_operational"),
        F.sum(F.col("drop_b") + F.col("bdrop_b")).cast("long").alias("estimated_rotations"),
        n.cast("long").alias("nb_measurements"),
    )
    day_epoch = F.unix_date("measurement_date").cast("long") * 86400
    dow = iso_weekday(day_epoch)
    per_minute = float(sample_minutes) / 60.0
    return per_day.select(
        "station_id",
        F.col("measurement_date").alias("date"),
        dow.alias("day_of_week"),
        flag(dow >= 6).alias("is_weekend"),
        *DAILY_COLUMNS[4:12],
        F.col("_am.h").alias("peak_hour_morning"),
        F.col("_am.b").alias("peak_bikes_morning"),
        F.col("_pm.h").alias("peak_hour_evening"),
        F.col("_pm.b").alias("peak_bikes_evening"),
        (F.col("_empty") * per_minute).alias("hours_empty"),
        (F.col("_full") * per_minute).alias("hours_full"),
        (F.col("_critical") * per_minute).alias("hours_critical"),
        (F.col("_operational") * per_minute).alias("hours_operational"),
        "estimated_rotations",
        "nb_measurements",
        (F.col("nb_measurements") * float(sample_minutes) / 1440.0).alias("completeness_rate"),
        ts_lit(to_epoch_seconds(as_of)).alias("computed_at"),
    )


def recent_facts(fact: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Facts dated on or after ``date(as_of) - days`` and measured no later than ``as_of``."""
    return since_days(fact, "measurement_date", days, as_of, time_col="measurement_time")


def _station_days(fact: DataFrame) -> DataFrame:
    """Per station and date: reading count and the sums the summary and scores need."""
    return fact.groupBy("station_id", "measurement_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("num_bikes_available").cast("long").alias("sum_b"),
        F.sum("occupancy_rate").alias("sum_occ"),
        F.sum(F.when(F.col("is_weekend") == 0, F.col("num_bikes_available"))).cast("long").alias("sum_b_wd"),
        F.count(F.when(F.col("is_weekend") == 0, F.lit(1))).alias("n_wd"),
        F.sum(F.when(F.col("is_weekend") == 1, F.col("num_bikes_available"))).cast("long").alias("sum_b_we"),
        F.count(F.when(F.col("is_weekend") == 1, F.lit(1))).alias("n_we"),
        F.sum("is_empty").cast("long").alias("n_empty"),
        F.sum("is_full").cast("long").alias("n_full"),
        F.sum("is_operational").cast("long").alias("n_operational"),
        F.sum(flag((F.col("is_operational") == 1) & (F.col("is_empty") == 0) & (F.col("is_full") == 0))).cast("long").alias("n_good"),
    )


SUMMARY_COLUMNS = [
    "station_id", "station_name", "avg_bikes_available_alltime", "avg_occupancy_rate_alltime",
    "avg_bikes_weekday", "avg_bikes_weekend", "popularity_score", "is_hotspot",
    "days_empty_last_month", "days_full_last_month", "avg_operational_rate",
    "best_hour_to_take_bike", "best_hour_to_return_bike", "reliability_score",
    "data_quality_score", "first_seen", "last_seen", "nb_days_active", "updated_at",
]


def station_summary(fact: DataFrame, current_stations: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One KPI row per station over the last ``days`` days of facts, with its current name.

    ``current_stations`` holds one current dimension row per station
    (``station_id``, ``name``); stations without one get the name ``''``.
    ``days_*_last_month`` count readings, and the best-hour and score columns
    are fixed placeholders (see :func:`station_scores` and :func:`best_hours`).
    The per-station table is aggregated before the join, so the join is
    between two tables of one row per station.
    """
    per_day = _station_days(recent_facts(fact, as_of, days))
    n = F.sum("n")
    occ = F.sum("sum_occ") / n
    per_station = per_day.groupBy("station_id").agg(
        (F.sum("sum_b") / n).alias("avg_bikes_available_alltime"),
        occ.alias("avg_occupancy_rate_alltime"),
        F.try_divide(F.sum("sum_b_wd"), F.sum("n_wd")).alias("avg_bikes_weekday"),
        F.try_divide(F.sum("sum_b_we"), F.sum("n_we")).alias("avg_bikes_weekend"),
        (occ * 100).alias("popularity_score"),
        flag(occ > 0.7).alias("is_hotspot"),
        F.sum("n_empty").cast("long").alias("days_empty_last_month"),
        F.sum("n_full").cast("long").alias("days_full_last_month"),
        (F.sum("n_operational") / n).alias("avg_operational_rate"),
        F.min("measurement_date").alias("first_seen"),
        F.max("measurement_date").alias("last_seen"),
        F.count(F.lit(1)).alias("nb_days_active"),
    )
    names = current_stations.select("station_id", F.col("name").alias("_name"))
    joined = per_station.join(names, "station_id", "left")
    return joined.select(
        "station_id",
        F.coalesce(F.col("_name"), F.lit("")).alias("station_name"),
        *SUMMARY_COLUMNS[2:11],
        F.lit(0).alias("best_hour_to_take_bike"),
        F.lit(0).alias("best_hour_to_return_bike"),
        F.lit(100.0).alias("reliability_score"),
        F.lit(100.0).alias("data_quality_score"),
        "first_seen",
        "last_seen",
        F.col("nb_days_active").cast("long").alias("nb_days_active"),
        ts_lit(to_epoch_seconds(as_of)).alias("updated_at"),
    )


def station_scores(fact: DataFrame, as_of=DEFAULT_AS_OF, sample_minutes: float = 1, days: int = 30) -> DataFrame:
    """Reliability and data-quality scores and true empty and full day counts per station.

    ``reliability_score`` is the percentage of readings that are operational
    and neither empty nor full; ``data_quality_score`` is 100 x the mean daily
    completeness (readings x ``sample_minutes`` / 1440), capped at 100.
    """
    per_day = _station_days(recent_facts(fact, as_of, days))
    completeness = F.col("n") * float(sample_minutes) / 1440.0
    return per_day.groupBy("station_id").agg(
        (100.0 * F.sum("n_good") / F.sum("n")).alias("reliability_score"),
        F.least(F.lit(100.0), 100.0 * F.avg(completeness)).alias("data_quality_score"),
        F.count(F.when(F.col("n_empty") > 0, F.lit(1))).alias("days_empty"),
        F.count(F.when(F.col("n_full") > 0, F.lit(1))).alias("days_full"),
    )


def best_hours(fact: DataFrame) -> DataFrame:
    """Per station, the hour of day with the most bikes on average and with the most free docks.

    Only hours with readings compete; the earliest hour wins ties.
    """
    per_hour = fact.groupBy("station_id", "hour").agg(
        F.avg("num_bikes_available").alias("b"), F.avg("num_docks_available").alias("d")
    )
    neg = -F.col("hour")
    best = per_hour.groupBy("station_id").agg(
        F.max(F.struct(F.col("b"), neg.alias("n"), F.col("hour").alias("h"))).alias("_take"),
        F.max(F.struct(F.col("d"), neg.alias("n"), F.col("hour").alias("h"))).alias("_ret"),
    )
    return best.select(
        "station_id",
        F.col("_take.h").alias("best_hour_to_take_bike"),
        F.col("_ret.h").alias("best_hour_to_return_bike"),
    )
