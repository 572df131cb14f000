"""The clean layer: one availability fact per raw status reading.

``status_to_fact`` is a single projection (no shuffle) that streams as well
as it batches. The other operators pick rows per key with one hash
aggregate over a struct, which Spark combines map-side, so a busy station
never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions import columns as C
from dockstat.functions.timeutil import (
    flag,
    iso_weekday,
    to_epoch_seconds,
    ts_lit,
    utc_date,
    utc_hour,
)
from dockstat.schemas import FACT_COLUMNS


def calendar_columns(epoch: Column, tz: str | None = None) -> dict[str, Column]:
    """Time, date, hour, ISO weekday (Monday = 1) and weekend flag of an epoch column.

    Calendar fields are those of UTC, or of the IANA zone ``tz`` when given
    (for example ``"Europe/Paris"`` for local reporting); the time itself
    stays the instant. Neither depends on the session time zone.
    """
    if tz is not None:
        local = local_wall_clock(epoch, tz)
        day = F.to_date(local)
        dow = (F.weekday(day) + 1).cast("int")
        return {
            "measurement_time": F.timestamp_seconds(epoch),
            "measurement_date": day,
            "hour": F.hour(local).cast("int"),
            "day_of_week": dow,
            "is_weekend": flag(dow >= 6),
        }
    dow = iso_weekday(epoch)
    return {
        "measurement_time": F.timestamp_seconds(epoch),
        "measurement_date": utc_date(epoch),
        "hour": utc_hour(epoch),
        "day_of_week": dow,
        "is_weekend": flag(dow >= 6),
    }


def local_wall_clock(epoch: Column, tz: str) -> Column:
    """The wall-clock time in zone ``tz`` of an epoch-seconds column, as a timestamp without zone."""
    days = F.floor(epoch / 86400)
    day = F.date_from_unix_date(days.cast("int"))
    secs = F.pmod(epoch, F.lit(86400))
    utc = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("decimal(16,6)"),
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def status_to_fact(raw: DataFrame, passthrough=(), tz: str | None = None) -> DataFrame:
    """Derive one availability fact per raw status row, with no filter and repeats kept.

    Bike-type counts sum each object's integer ``mechanical`` and ``ebike``
    values over the JSON array (either feed shape); anything that is not a
    JSON array gives 0 and 0. Rates divide by bikes + docks and are 0 when
    that total is 0. ``passthrough`` columns of ``raw`` are appended unchanged
    (for example the load batch of each row). ``tz`` switches the calendar
    fields to a local zone (default UTC).
    """
    raw = raw.withColumn("_pair", C.usual_shape_pair(F.col("num_bikes_available_types")))
    mechanical, electric = C.bike_type_counts(F.col("num_bikes_available_types"), F.col("_pair"))
    bikes = F.col("num_bikes_available")
    docks = F.col("num_docks_available")
    total = bikes + docks
    cal = calendar_columns(F.col("last_reported"), tz)
    return raw.select(
        F.col("station_id"),
        cal["measurement_time"].alias("measurement_time"),
        cal["measurement_date"].alias("measurement_date"),
        cal["hour"].alias("hour"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        bikes.alias("num_bikes_available"),
        mechanical.alias("num_bikes_mechanical"),
        electric.alias("num_bikes_electric"),
        docks.alias("num_docks_available"),
        total.alias("num_docks_total"),
        C.rate(bikes, total).alias("occupancy_rate"),
        C.rate(docks, total).alias("availability_rate"),
        F.col("is_installed"),
        F.col("is_renting"),
        F.col("is_returning"),
        flag((F.col("is_renting") == 1) & (F.col("is_returning") == 1)).alias("is_operational"),
        flag(bikes == 0).alias("is_empty"),
        flag(docks == 0).alias("is_full"),
        C.is_critical(docks, total).alias("is_critical"),
        F.col("last_reported"),
        F.col("ingestion_timestamp"),
        *[F.col(c) for c in passthrough],
    )


def within_last(df: DataFrame, time_col: str, seconds: int, as_of) -> DataFrame:
    """Rows with ``as_of - seconds < time <= as_of`` (a timestamp column).

    The upper bound makes runs reproducible; both bounds push down to Parquet.
    """
    end = to_epoch_seconds(as_of)
    return df.filter((F.col(time_col) > ts_lit(end - seconds)) & (F.col(time_col) <= ts_lit(end)))


def within_last_epoch(df: DataFrame, epoch_col: str, seconds: int, as_of) -> DataFrame:
    """Rows with ``as_of - seconds < epoch <= as_of`` on an epoch-seconds column."""
    end = to_epoch_seconds(as_of)
    return df.filter((F.col(epoch_col) > F.lit(end - seconds)) & (F.col(epoch_col) <= F.lit(end)))


def since_days(df: DataFrame, date_col: str, days: int, as_of, time_col: str | None = None) -> DataFrame:
    """Rows dated on or after ``date(as_of) - days`` (so days + 1 dates), and not after ``as_of``."""
    end = to_epoch_seconds(as_of)
    out = df.filter(F.col(date_col) >= F.date_sub(utc_date(F.lit(end)), days))
    if time_col is not None:
        out = out.filter(F.col(time_col) <= ts_lit(end))
    return out


def apply_retention(df: DataFrame, date_col: str, as_of, months: int = 6) -> DataFrame:
    """Rows still inside a retention of ``months`` at ``as_of``.

    A row is kept while ``date + months`` (a day past the month's end clamps
    to its last day), at midnight UTC, is later than ``as_of``. On a table
    partitioned by ``date_col`` the filter prunes whole partitions.
    """
    end = to_epoch_seconds(as_of)
    expires = F.unix_date(F.add_months(F.col(date_col), months)).cast("long") * 86400
    return df.filter(expires > F.lit(end))


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str], largest: bool) -> DataFrame:
    """One row per key: the row whose ``order`` columns, then ``columns``, compare largest or smallest.

    Built as a hash aggregate of ``max``/``min`` over a struct, which Spark
    combines map-side, so skewed keys are reduced before the shuffle.
    """
    extra = [c for c in columns if c not in order and c not in keys]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in extra])
    pick = F.max(ranked) if largest else F.min(ranked)
    chosen = df.groupBy(*keys).agg(pick.alias("_pick"))
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_pick._o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_pick.{c}").alias(c))
    return chosen.select(*out)


def dedup_readings(fact: DataFrame) -> DataFrame:
    """One fact per ``(station_id, last_reported)``: the earliest ingestion, then the smallest row.

    Few readings repeat, so combining them before the shuffle would only sort
    whole input splits in memory. Facts are dealt out by key first.
    """
    keys = ["station_id", "last_reported"]
    return pick_per_key(fact.repartition(*keys), keys, ["ingestion_timestamp"], FACT_COLUMNS, largest=False)


LATEST_STATE_COLUMNS = [
    "station_id", "measurement_time", "num_bikes_available", "num_docks_available",
    "occupancy_rate", "is_empty", "is_full", "is_operational", "ingestion_timestamp",
]


def latest_station_state(fact: DataFrame, as_of=None) -> DataFrame:
    """Each station's most recent fact at ``as_of`` (latest time, then latest ingestion, then largest row)."""
    rows = fact if as_of is None else fact.filter(F.col("measurement_time") <= ts_lit(to_epoch_seconds(as_of)))
    return pick_per_key(
        rows.select(*LATEST_STATE_COLUMNS),
        ["station_id"],
        ["measurement_time", "ingestion_timestamp"],
        LATEST_STATE_COLUMNS,
        largest=True,
    )
