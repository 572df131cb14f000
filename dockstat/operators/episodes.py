"""Unbroken episodes in which a station is empty or full.

A station's history has no limit, so no task may hold all of it. Readings are cut
into pieces of one UTC day. Inside a piece, runs are found by a window. Only what
touches a piece's edges can go on in the next piece: the first run or gap, and a
run that is still open at the end. A second window joins these few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Every longest run of readings with ``is_empty`` (kind ``empty``) or ``is_full`` (kind ``full``) set.

    ``readings`` are facts with one row per station and report time, in which the
    report time is known. An episode ends at the station's next reading after it;
    ``ended_at`` and ``minutes`` are NULL while there is none. Midnight and gaps
    between readings don't end one.
    """
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("on")) for kind, c in (("empty", "is_empty"), ("full", "is_full"))))
    rows = readings.select("station_id", "measurement_date", F.unix_seconds("measurement_time").alias("t"), F.inline(kinds))
    piece = Window.partitionBy("station_id", "kind", "measurement_date").orderBy("t")
    starts = (F.col("on") == 1) & (F.coalesce(F.lag("on").over(piece), F.lit(0)) == 0)
    marked = rows.withColumn("starts", starts.cast("int")).withColumn("first", F.first("t").over(piece))
    # A run and the gap behind it share a number; readings before the first run have 0.
    runs = (
        marked.withColumn("run", F.sum("starts").over(piece))
        .groupBy("station_id", "kind", "measurement_date", "run")
        .agg(
            (F.min("t") == F.min("first")).alias("opens_piece"),
            F.min("t").alias("t"),
            F.min(F.when(F.col("on") == 1, F.col("t"))).alias("started"),
            F.min(F.when(F.col("on") != 1, F.col("t"))).alias("ended"),
            F.count(F.when(F.col("on") == 1, F.lit(1))).alias("readings"),
        )
    )
    on_edge = F.col("opens_piece") | F.col("ended").isNull()
    station = Window.partitionBy("station_id", "kind").orderBy("t")
    open_before = F.coalesce(F.lag(F.col("started").isNotNull() & F.col("ended").isNull()).over(station), F.lit(False))
    new = F.col("started").isNotNull() & ~(F.col("opens_piece") & open_before)
    joined = (
        runs.filter(on_edge)
        .withColumn("new", new.cast("int"))
        .withColumn("episode", F.sum("new").over(station))
        .groupBy("station_id", "kind", "episode")
        .agg(F.min("started").alias("started"), F.min("ended").alias("ended"), F.sum("readings").alias("readings"))
    )
    columns = ["station_id", "kind", "started", "ended", "readings"]
    found = runs.filter(~on_edge).select(*columns).union(joined.select(*columns)).filter("started IS NOT NULL")
    return found.select(
        "station_id", "kind", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
        "readings", ((F.col("ended") - F.col("started")) / 60).alias("minutes"),
    )
