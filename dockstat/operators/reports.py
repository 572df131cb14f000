"""Reports and debug views over the raw, fact, daily and summary tables.

Top-k reports end in ``orderBy(...).limit(n)``, which Spark plans as a
per-task top-k followed by a merge of n rows per task; every ordering is
total, so reports are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions.timeutil import (
    SECONDS_PER_HOUR,
    epoch_day,
    floor_to,
    to_epoch_seconds,
    ts_lit,
    utc_date,
)
from dockstat.operators import sequences
from dockstat.operators.dimensions import current_stations
from dockstat.operators.facts import since_days, within_last, within_last_epoch
from dockstat.operators.joins import join_small
from dockstat.schemas import STATUS_COLUMNS


def status_count_by_day(raw: DataFrame) -> DataFrame:
    """Raw status rows and distinct stations per UTC ingestion day, newest day first.

    Distinct stations are counted by grouping on (day, station) first, which
    reduces repeats map-side instead of expanding a distinct aggregate.
    """
    per_station = raw.groupBy(
        utc_date(F.col("ingestion_timestamp")).alias("date"), "station_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_station.groupBy("date")
        .agg(F.sum("n").cast("long").alias("nb_lignes"), F.count("station_id").alias("nb_stations_distinctes"))
        .orderBy(F.col("date").desc())
    )


def latest_ingestion(raw: DataFrame) -> DataFrame:
    """Latest ingestion time per station, as epoch seconds and as a timestamp."""
    return raw.groupBy("station_id").agg(F.max("ingestion_timestamp").alias("derniere_mise_a_jour")).select(
        "station_id",
        "derniere_mise_a_jour",
        F.timestamp_seconds("derniere_mise_a_jour").alias("derniere_mise_a_jour_readable"),
    )


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, one row per layer, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_hour_activity(raw: DataFrame, as_of) -> DataFrame:
    """Readings and distinct stations ingested in the hour up to ``as_of``."""
    recent = within_last_epoch(raw, "ingestion_timestamp", SECONDS_PER_HOUR, as_of)
    return recent.agg(
        F.count(F.lit(1)).alias("nb_mesures"), F.count_distinct("station_id").alias("nb_stations")
    )


def occupancy_by_hour(fact: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean occupancy in percent (one decimal, half to even) and readings per hour of day."""
    recent = since_days(fact, "measurement_date", days, as_of, time_col="measurement_time")
    return (
        recent.groupBy("hour")
        .agg(
            F.bround(F.avg("occupancy_rate") * 100, 1).alias("taux_occupation_moyen_pct"),
            F.count(F.lit(1)).alias("nb_mesures"),
        )
        .orderBy("hour")
    )


def hourly_usage_pattern(hourly: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Unweighted means of hourly mean bikes and hourly occupancy (x 100) per hour of day."""
    end = to_epoch_seconds(as_of)
    recent = hourly.filter(
        (F.col("date") >= F.date_sub(utc_date(F.lit(end)), days)) & (F.col("hour_timestamp") <= ts_lit(end))
    )
    return (
        recent.groupBy("hour")
        .agg(
            F.avg("avg_bikes_available").alias("avg_bikes"),
            (F.avg("avg_occupancy_rate") * 100).alias("taux_occupation_pct"),
        )
        .orderBy("hour")
    )


def _clock_hour(fact: DataFrame) -> DataFrame:
    return fact.withColumn(
        "hour_timestamp", F.timestamp_seconds(floor_to(F.unix_seconds("measurement_time"), SECONDS_PER_HOUR))
    )


def readings_per_hour(fact: DataFrame) -> DataFrame:
    """Network-wide reading count per clock hour (UTC)."""
    return _clock_hour(fact).groupBy("hour_timestamp").agg(F.count(F.lit(1)).alias("readings"))


def avg_bikes_per_hour(fact: DataFrame) -> DataFrame:
    """Network-wide mean available bikes per clock hour (UTC)."""
    return _clock_hour(fact).groupBy("hour_timestamp").agg(F.avg("num_bikes_available").alias("avg_bikes"))


def latest_raw_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest raw rows by ingestion time (ties by station, report time, then the rest)."""
    order = ["ingestion_timestamp", "station_id", "last_reported"]
    rest = [c for c in STATUS_COLUMNS if c not in order]
    return raw.orderBy(*[F.col(c).desc() for c in order + rest]).limit(n)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table or topic for inspection, in no particular order."""
    return df.limit(n)


def current_availability(fact: DataFrame, dim: DataFrame, as_of, n: int = 20) -> DataFrame:
    """The ``n`` newest readings of the last five minutes with station names and occupancy %."""
    recent = within_last(fact, "measurement_time", 300, as_of)
    names = current_stations(dim).select("station_id", "name")
    joined = join_small(recent, names, "station_id", "inner")
    return (
        joined.select(
            "station_id", "name", "measurement_time", "num_bikes_available", "num_docks_available",
            F.bround(F.col("occupancy_rate") * 100, 1).alias("taux_occupation_pct"),
        )
        .orderBy(
            F.col("measurement_time").desc(), "station_id", "num_bikes_available", "num_docks_available",
            "taux_occupation_pct", "name",
        )
        .limit(n)
    )


def empty_stations(fact: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Every empty reading of the last ten minutes with the station name (no limit)."""
    recent = within_last(fact.filter(F.col("is_empty") == 1), "measurement_time", 600, as_of)
    names = current_stations(dim).select("station_id", "name")
    return join_small(recent, names, "station_id", "inner").select(
        "station_id", "name", "measurement_time", "num_bikes_available", "num_docks_available"
    )


def most_saturated(daily: DataFrame, as_of, n: int = 10) -> DataFrame:
    """The day's ``n`` stations with most hours full (``date = date(as_of)``)."""
    day = utc_date(F.lit(to_epoch_seconds(as_of)))
    return (
        daily.filter(F.col("date") == day)
        .orderBy(F.col("hours_full").desc(), "station_id")
        .limit(n)
        .select("station_id", "avg_occupancy_rate", "hours_full", "hours_critical")
    )


def top_hotspots(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hotspot stations with the highest popularity score."""
    return (
        summary.filter(F.col("is_hotspot") == 1)
        .orderBy(F.col("popularity_score").desc(), "station_id")
        .limit(n)
        .select("station_id", "station_name", "popularity_score", "avg_bikes_weekday", "avg_bikes_weekend")
    )


def problem_stations(summary: DataFrame, scores: DataFrame, below: float = 70, n: int = 10) -> DataFrame:
    """The ``n`` least reliable stations under ``below``, with the real reliability score.

    The summary's placeholder score is replaced by :func:`station_scores`'s;
    both tables have one row per station.
    """
    joined = summary.drop("reliability_score").join(
        scores.select("station_id", "reliability_score"), "station_id", "left"
    )
    return (
        joined.filter(F.col("reliability_score") < below)
        .orderBy("reliability_score", "station_id")
        .limit(n)
        .select(
            "station_id", "station_name", "days_empty_last_month", "days_full_last_month",
            (F.col("avg_operational_rate") * 100).alias("taux_operational_pct"), "reliability_score",
        )
    )


def network_availability(fact: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Share of stations empty and full per time bucket, each judged by its last reading there."""
    size = int(bucket_minutes) * 60
    t = F.unix_seconds("measurement_time")
    last = fact.groupBy(floor_to(t, size).alias("_b"), "station_id").agg(
        F.max(F.struct("measurement_time", "ingestion_timestamp", "is_empty", "is_full")).alias("_last")
    )
    return last.groupBy("_b").agg(
        F.count(F.lit(1)).alias("stations"),
        (100.0 * F.avg("_last.is_empty")).alias("pct_empty"),
        (100.0 * F.avg("_last.is_full")).alias("pct_full"),
    ).select(F.timestamp_seconds("_b").alias("bucket_start"), "stations", "pct_empty", "pct_full")


def temporal_profile(fact: DataFrame) -> DataFrame:
    """Mean occupancy and empty and full shares by hour, weekday, weekend flag and month.

    Each fact is expanded into its four (grouping, bucket) pairs and one
    aggregate groups them all; the partial aggregate folds the expansion
    before the shuffle.
    """
    month = (F.year("measurement_date") * 100 + F.month("measurement_date")).cast("int")
    pairs = F.array(
        F.struct(F.lit("hour").alias("grouping"), F.col("hour").alias("bucket")),
        F.struct(F.lit("day_of_week").alias("grouping"), F.col("day_of_week").alias("bucket")),
        F.struct(F.lit("is_weekend").alias("grouping"), F.col("is_weekend").alias("bucket")),
        F.struct(F.lit("month").alias("grouping"), month.alias("bucket")),
    )
    expanded = fact.select("occupancy_rate", "is_empty", "is_full", F.inline(pairs))
    return expanded.groupBy("grouping", "bucket").agg(
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.avg("is_empty").alias("empty_share"),
        F.avg("is_full").alias("full_share"),
        F.count(F.lit(1)).alias("readings"),
    )


def _station_totals(fact: DataFrame) -> DataFrame:
    """Per station, from one pass of hour chunks: readings, empty readings, bike-type sums and drops."""
    chunks = sequences.with_boundary_changes(
        sequences.chunk_changes(
            fact, SECONDS_PER_HOUR,
            extra_aggs=[
                F.sum("is_empty").cast("long").alias("n_empty"),
                F.sum("num_bikes_mechanical").cast("long").alias("sum_m"),
                F.sum("num_bikes_electric").cast("long").alias("sum_e"),
            ],
            extra_cols=["is_empty"],
        )
    )
    return chunks.groupBy("station_id").agg(
        F.sum("n").alias("_n"),
        F.sum("n_empty").alias("_empty"),
        F.sum("sum_e").alias("_e"),
        F.sum(F.col("sum_m") + F.col("sum_e")).alias("_t"),
        F.sum(F.col("drop_b") + F.col("bdrop_b")).alias("_dep"),
        F.sum(F.col("drop_e") + F.col("bdrop_e")).alias("_de"),
        F.sum(F.col("drop_m") + F.col("bdrop_m") + F.col("drop_e") + F.col("bdrop_e")).alias("_dt"),
    )


def zone_demand(fact: DataFrame, dim: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Estimated departures and share of empty readings per latitude/longitude grid cell.

    Per-station totals come from one pass over the facts (the hour chunks
    that also give rotations); only those, one row per station, meet the
    current dimension rows, so the grid roll-up is small. Stations without
    a current dimension row are left out.
    """
    pos = current_stations(dim).select(
        "station_id",
        F.floor(F.col("lat") / F.lit(float(cell_deg))).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(float(cell_deg))).cast("long").alias("cell_lon"),
    )
    joined = _station_totals(fact).join(pos, "station_id", "inner")
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum("_dep"), F.lit(0)).cast("long").alias("departures"),
        (F.sum("_empty") / F.sum("_n")).alias("empty_share"),
    )


def bike_type_mix(fact: DataFrame) -> DataFrame:
    """Electric share of available bikes and of estimated departures per station (one pass)."""
    t = _station_totals(fact)
    return t.select(
        "station_id",
        F.when(F.col("_t") != 0, F.col("_e") / F.col("_t")).alias("electric_share_available"),
        F.when(F.col("_dt") != 0, F.col("_de") / F.col("_dt")).alias("electric_share_departures"),
    )


def reported_between(raw: DataFrame, start_epoch: int | None, end_epoch: int | None) -> DataFrame:
    """Raw rows whose ``last_reported`` lies in [start, end]; pushes down to the Parquet scan.

    Facts take their time from ``last_reported``, so restricting the raw scan
    this way is exact for any fact-level time window.
    """
    out = raw
    if start_epoch is not None:
        out = out.filter(F.col("last_reported") >= F.lit(int(start_epoch)))
    if end_epoch is not None:
        out = out.filter(F.col("last_reported") <= F.lit(int(end_epoch)))
    return out


def day_window(as_of, days: int) -> tuple[int, int]:
    """Epoch bounds of ``[date(as_of) - days, as_of]``."""
    end = to_epoch_seconds(as_of)
    return (epoch_day(end) - days) * 86400, end
