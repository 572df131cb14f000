"""Likely flows of riders between areas, from station departures and arrivals.

The feed holds no trips. A doubly constrained gravity model finds the flows that
agree with what leaves and reaches each area and that thin out with distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.operators.joins import small_side
from dockstat.operators.nearby import EARTH_RADIUS_M, great_circle_m

FACTORS = "hour int, cell_lat long, cell_lon long, log_from double, log_to double"


def cell_movements(flow: DataFrame, info: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Departures and arrivals per hour of day and grid cell, from those of stations with a known position."""
    cell = lambda c: F.floor(F.col(c) / F.lit(float(cell_deg))).cast("long").alias(f"cell_{c}")
    places = info.filter((F.col("lat") != 0.0) & (F.col("lon") != 0.0)).select("station_id", cell("lat"), cell("lon"))
    return flow.join(places, "station_id").groupBy("hour", "cell_lat", "cell_lon").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))


def balancing_factors(cells: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Logarithms of the factors that make an hour's flows add up to its departures and (scaled) arrivals.

    A task takes the cells of one hour. Their number depends on the area that the
    network covers, not on its readings; the task needs memory for a few numbers
    per pair of cells, as many as the hour has flows.
    """
    radius = EARTH_RADIUS_M

    def balance(group):
        import numpy as np

        leaves, comes = group[group["departures"] > 0], group[group["arrivals"] > 0]
        out = group[["hour", "cell_lat", "cell_lon"]].assign(log_from=np.nan, log_to=np.nan)
        if leaves.empty or comes.empty:
            return out[:0]
        lat1, lon1 = (np.radians((leaves[c].to_numpy() + 0.5) * cell_deg)[:, None] for c in ("cell_lat", "cell_lon"))
        lat2, lon2 = (np.radians((comes[c].to_numpy() + 0.5) * cell_deg)[None, :] for c in ("cell_lat", "cell_lon"))
        h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        near = (1 + 2 * radius * np.arcsin(np.sqrt(np.minimum(h, 1))) / 1000) ** -2
        sent = leaves["departures"].to_numpy(float)
        wanted = comes["arrivals"].to_numpy(float)
        wanted *= sent.sum() / wanted.sum()
        # With departures always met, the arrivals fit where this convex function of the cells' logarithms is least.
        cost = lambda v: sent @ np.log(near @ np.exp(v)) - wanted @ v
        v = np.zeros(len(wanted))
        for _ in range(200):
            flows = near * np.exp(v)
            flows *= (sent / flows.sum(axis=1))[:, None]
            got = flows.sum(axis=0)
            if np.all(np.abs(got - wanted) <= 1e-11 * wanted):
                break
            # Newton's step. The constant makes the system solvable: equal changes of all logarithms cancel out.
            curve = np.diag(got) - flows.T @ (flows / sent[:, None]) + got.mean() / len(got)
            step, size, now = np.linalg.solve(curve, wanted - got), 1.0, cost(v)
            while cost(v + size * step) > now + 1e-12 * abs(now) and size > 1e-9:
                size /= 2
            v = v + size * step
            v -= v.max()
        out.loc[comes.index, "log_to"] = v
        out.loc[leaves.index, "log_from"] = np.log(sent / (near @ np.exp(v)))
        return out

    return cells.groupBy("hour").applyInPandas(balance, FACTORS)


def zone_flows(flow: DataFrame, info: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Expected trips per hour of day between every cell with departures and every cell with arrivals.

    ``flow`` holds departures and arrivals per station and hour of day, ``info``
    each station's latest information row. Trips fall with the square of
    ``1 + kilometres`` between cell centres. They sum to each cell's departures,
    and to its arrivals once these are scaled to the hour's departures.
    """
    factors = small_side(balancing_factors(cell_movements(flow, info, cell_deg), cell_deg))
    side = lambda name: factors.filter(F.col(f"log_{name}").isNotNull() & ~F.isnan(f"log_{name}")).select(
        "hour", F.col("cell_lat").alias(f"{name}_cell_lat"), F.col("cell_lon").alias(f"{name}_cell_lon"), f"log_{name}"
    )
    centre = lambda c: (F.col(c) + 0.5) * F.lit(float(cell_deg))
    distance = great_circle_m(*map(centre, ("from_cell_lat", "from_cell_lon", "to_cell_lat", "to_cell_lon")))
    return side("from").join(side("to"), "hour").select(
        "hour", "from_cell_lat", "from_cell_lon", "to_cell_lat", "to_cell_lon",
        (F.exp(F.col("log_from") + F.col("log_to")) / F.pow(1 + distance / 1000, F.lit(2))).alias("trips"),
    )
