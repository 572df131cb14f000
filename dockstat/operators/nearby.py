"""The nearest station with a bike, and with a free dock.

Stations are points on a unit sphere in three dimensions, where distances need
no care at the poles or the date line, and are dealt to cubes. A station looks at
its own cube and the 26 around it. What it finds is the nearest of all if it is no
farther off than a cube is wide; the other stations look again among larger cubes.
So most stations meet a few neighbours only, and none is compared with all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.sources.tables import ensure_checkpoint_dir

EARTH_RADIUS_M = 6_371_000.0
#: Width of the first cubes, as a share of the radius (about 640 m), and how much wider the next ones are.
FIRST_WIDTH, GROWTH = 1e-4, 4
#: What stations offer, and the state column that counts it.
OFFERS = {"bike": "num_bikes_available", "dock": "num_docks_available"}


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(width: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(x / width).cast("long") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_alternatives(states: DataFrame, info: DataFrame) -> DataFrame:
    """For every station with a known position, the nearest other one with a bike, and with a free dock.

    ``states`` holds each station's latest state, ``info`` its latest information
    row; positions with latitude or longitude 0.0 are unknown. Only operational
    stations are offered. Equal distances go to the smallest ``station_id``. There
    is no distance limit; id and distance are NULL where no station qualifies.
    """
    ensure_checkpoint_dir(states.sparkSession)
    places = info.filter((F.col("lat") != 0.0) & (F.col("lon") != 0.0)).select("station_id", "lat", "lon")
    stations = states.join(places, "station_id").checkpoint()
    offered = F.array_compact(F.array(*(F.when(F.col(c) > 0, F.lit(kind)) for kind, c in OFFERS.items())))
    offers = stations.filter("is_operational = 1").select("station_id", "lat", "lon", F.explode(offered).alias("kind"))
    wanted = F.explode(F.array(*map(F.lit, OFFERS))).alias("kind")
    left, width, found = stations.select("station_id", "lat", "lon", wanted), FIRST_WIDTH, []
    around = F.array(*(F.lit(i).cast("long") for i in (-1, 0, 1)))
    while True:
        x, y, z = _cube(width)
        near = left.withColumn("x", F.explode(F.transform(around, lambda i: x + i))).withColumn("y", F.explode(F.transform(around, lambda i: y + i)))
        near = near.withColumn("z", F.explode(F.transform(around, lambda i: z + i)))
        other = offers.select(F.col("station_id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "kind", x.alias("x"), y.alias("y"), z.alias("z"))
        pairs = near.join(other, ["kind", "x", "y", "z"]).filter("station_id != other")
        distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        best = pairs.groupBy("station_id", "kind").agg(F.min(F.struct(distance.alias("distance"), "other")).alias("best"))
        # An arc is longer than its chord, so within one width nothing nearer can lie outside the cubes.
        sure = best.filter(F.col("best.distance") <= width * EARTH_RADIUS_M * (1 - 1e-9)) if width < 2 else best
        found.append(sure.checkpoint())
        left = left.join(found[-1], ["station_id", "kind"], "left_anti").checkpoint()
        if width >= 2 or left.isEmpty():
            break
        width *= GROWTH
    best = reduce(DataFrame.union, found).groupBy("station_id").pivot("kind", list(OFFERS)).agg(F.first("best"))
    return stations.select("station_id").join(best, "station_id", "left").select(
        "station_id", *(c for kind in OFFERS for c in (F.col(f"{kind}.other").alias(f"{kind}_station_id"), F.col(f"{kind}.distance").alias(f"{kind}_distance_m")))
    )
