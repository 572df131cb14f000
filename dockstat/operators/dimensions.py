"""The station dimension: type 2 history, latest information, zones, lookups.

Information rows arrive once per poll and station. The history keeps a new
version whenever the code, name, position, capacity or credit-card
acceptance changes; intervals are half-open and leave no gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.functions import columns as C
from dockstat.functions.timeutil import to_epoch_seconds, ts_lit
from dockstat.operators.facts import pick_per_key
from dockstat.operators.joins import fits_broadcast, join_small, join_small_on
from dockstat.schemas import DIM_STATIONS, INFO_COLUMNS

# End of the current version's interval (UTC).
OPEN_END = "2099-12-31 00:00:00"
ATTRIBUTES = ["stationCode", "name", "lat", "lon", "capacity", "has_creditcard"]


def keep_latest(df: DataFrame, keys: list[str], version_cols: list[str], columns: list[str] | None = None) -> DataFrame:
    """Keep the highest version per key, as a replacing merge does.

    Ties on the version columns go to the row whose remaining columns
    compare greatest (text by code point), so exact repeats collapse to one.
    """
    cols = columns or df.columns
    return pick_per_key(df, keys, version_cols, cols, largest=True)


def keep_latest_info(raw_info: DataFrame) -> DataFrame:
    """The latest raw information row per station (greatest ingestion, then snapshot time)."""
    return keep_latest(raw_info, ["station_id"], ["ingestion_timestamp", "api_last_updated"], INFO_COLUMNS)


def build_dim_stations(raw_info: DataFrame, built_at=None) -> DataFrame:
    """Build the type 2 station dimension from raw information rows.

    Rows of one station and ingestion time are first reduced to one (the
    greatest, as :func:`keep_latest` picks), which also drops repeats; this
    map-side reduction bounds a station's sequence by its number of polls.
    A version starts at the first row and at every row whose attributes
    differ from the previous row's (a name that changes back starts a new
    version). ``valid_to`` is the next version's ``valid_from`` or
    2099-12-31; only the last version is current. ``station_key`` is a
    64-bit hash of ``(station_id, valid_from)``, stable across runs.
    ``created_at`` and ``updated_at`` are the build time (``built_at``,
    default the current time).
    """
    rows = raw_info.select(
        "station_id", "ingestion_timestamp", "api_last_updated", "stationCode", "name",
        "lat", "lon", "capacity", C.has_creditcard(F.col("rental_methods")).alias("has_creditcard"),
        "rental_methods",
    )
    per_poll = keep_latest(
        rows, ["station_id", "ingestion_timestamp"], ["api_last_updated"],
        ["station_id", "ingestion_timestamp", "api_last_updated", *ATTRIBUTES, "rental_methods"],
    )
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    w = Window.partitionBy("station_id").orderBy("ingestion_timestamp")
    prev = F.lag(attrs).over(w)
    starts = per_poll.withColumn("_starts", prev.isNull() | ~prev.eqNullSafe(attrs)).filter("_starts")
    valid_from = F.timestamp_seconds(F.col("ingestion_timestamp"))
    wv = Window.partitionBy("station_id").orderBy("ingestion_timestamp")
    next_from = F.lead(valid_from).over(wv)
    stamp = F.current_timestamp() if built_at is None else ts_lit(to_epoch_seconds(built_at))
    return starts.select(
        F.xxhash64(F.col("station_id"), F.col("ingestion_timestamp")).alias("station_key"),
        "station_id", "stationCode", "name", "lat", "lon", "capacity", "has_creditcard",
        F.lit(None).cast("string").alias("arrondissement"),
        F.lit(None).cast("string").alias("quartier"),
        valid_from.alias("valid_from"),
        F.coalesce(next_from, ts_lit(to_epoch_seconds(OPEN_END))).alias("valid_to"),
        F.when(next_from.isNull(), 1).otherwise(0).alias("is_current"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_STATIONS.fields])


def current_stations(dim: DataFrame) -> DataFrame:
    """The current version of every station (``is_current = 1``)."""
    return dim.filter(F.col("is_current") == 1)


def join_current_station(fact: DataFrame, dim: DataFrame, how: str = "left", columns=("name", "stationCode", "capacity")) -> DataFrame:
    """Attach the station's current attributes to each fact, on ``station_id``.

    ``is_current = 1`` applies to the dimension before the join, so with
    ``how='left'`` facts of unknown stations survive with NULLs; ``'inner'``
    drops them.
    """
    cur = current_stations(dim).select("station_id", *columns)
    return join_small(fact, cur, "station_id", how)


def join_station_at_time(fact: DataFrame, dim: DataFrame, columns=("station_key", "name", "capacity")) -> DataFrame:
    """Point-in-time lookup: each fact with the version valid at its ``measurement_time``.

    An equi join on ``station_id`` with the residual ``valid_from <= t < valid_to``;
    versions never overlap, so a fact matches at most once. Facts before the
    first version, or of unknown stations, keep NULLs.
    """
    d = dim.select(
        F.col("station_id").alias("_sid"), F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"), *columns,
    )
    cond = (
        (F.col("station_id") == F.col("_sid"))
        & (F.col("_from") <= F.col("measurement_time"))
        & (F.col("measurement_time") < F.col("_to"))
    )
    return join_small_on(fact, d, cond, "left").drop("_sid", "_from", "_to")


def status_with_station_info(raw_status: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Each raw status row joined to its station's latest information row (left join)."""
    info = keep_latest_info(raw_info).select("station_id", "name", "lat", "lon", "capacity")
    status = raw_status.select(
        "station_id", "num_bikes_available", "num_docks_available", "last_reported", "ingestion_timestamp"
    )
    return join_small(status, info, "station_id", "left")


def capacity_rates(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Occupancy and availability over the declared capacity valid at measurement time.

    Both rates are NULL when capacity is NULL or 0; values outside [0, 1] are kept.
    """
    joined = join_station_at_time(
        fact.select("station_id", "measurement_time", "ingestion_timestamp", "num_bikes_available", "num_docks_available"),
        dim,
        columns=("capacity",),
    )
    cap = F.when(F.col("capacity") != 0, F.col("capacity").cast("double"))
    return joined.select(
        "station_id", "measurement_time", "ingestion_timestamp", "num_bikes_available",
        "num_docks_available", "capacity",
        (F.col("num_bikes_available") / cap).alias("capacity_occupancy_rate"),
        (F.col("num_docks_available") / cap).alias("capacity_availability_rate"),
    )


def assign_zones(dim: DataFrame, zones: DataFrame, cell_deg: float = 0.05, max_broadcast_rows: int = 100_000) -> DataFrame:
    """District and quarter of each current station from caller-supplied bounding boxes.

    A box contains a station when ``lat_min <= lat <= lat_max`` and
    ``lon_min <= lon <= lon_max``; boxes with a NULL bound or an inverted
    range contain nothing. The smallest containing box wins, then the
    smallest ``zone_id``. A zones table within ``max_broadcast_rows`` (the
    usual case: boxes are caller data of fixed size) is broadcast and
    matched by the range condition, so stations are never shuffled for it.
    A larger one is joined on grid cells instead: each box is listed under
    the ``cell_deg`` cells it covers and each station under its own cell,
    an equi join on the cell, followed by the containment check. The pick
    is one aggregate per station.
    """
    z = zones.filter(
        (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max"))
    ).select(
        "zone_id", "arrondissement", "quartier", "lat_min", "lat_max", "lon_min", "lon_max",
        ((F.col("lat_max") - F.col("lat_min")) * (F.col("lon_max") - F.col("lon_min"))).alias("_area"),
    )
    st = current_stations(dim).select("station_id", "lat", "lon")
    inside = (
        F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("lon").between(F.col("lon_min"), F.col("lon_max"))
    )
    if fits_broadcast(z, max_broadcast_rows):
        matched = st.join(F.broadcast(z), inside, "left")
    else:
        cell = F.lit(float(cell_deg))
        z_cells = z.withColumn(
            "_cy", F.explode(F.sequence(F.floor(F.col("lat_min") / cell), F.floor(F.col("lat_max") / cell)))
        ).withColumn(
            "_cx", F.explode(F.sequence(F.floor(F.col("lon_min") / cell), F.floor(F.col("lon_max") / cell)))
        )
        st_cells = st.withColumn("_cy", F.floor(F.col("lat") / cell)).withColumn("_cx", F.floor(F.col("lon") / cell))
        matched = st_cells.join(z_cells, ["_cy", "_cx"], "left")
    best = matched.groupBy("station_id").agg(
        F.min(
            F.when(
                F.col("zone_id").isNotNull() & inside,
                F.struct("_area", "zone_id", "arrondissement", "quartier"),
            )
        ).alias("_z")
    )
    return best.select(
        "station_id",
        F.col("_z.zone_id").alias("zone_id"),
        F.col("_z.arrondissement").alias("arrondissement"),
        F.col("_z.quartier").alias("quartier"),
    )


def dim_with_zones(dim: DataFrame, zones: DataFrame) -> DataFrame:
    """The dimension with ``arrondissement`` and ``quartier`` filled for current rows."""
    z = assign_zones(dim, zones).select(
        "station_id", F.col("arrondissement").alias("_arr"), F.col("quartier").alias("_qua"), F.lit(1).alias("_cur")
    )
    joined = dim.join(z, (dim["station_id"] == z["station_id"]) & (dim["is_current"] == z["_cur"]), "left").drop(z["station_id"])
    return joined.withColumn("arrondissement", F.coalesce("_arr", "arrondissement")).withColumn(
        "quartier", F.coalesce("_qua", "quartier")
    ).select(*DIM_STATIONS.fieldNames())
