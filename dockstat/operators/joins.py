"""Joins to small tables with a checked size.

A dimension is broadcast only after counting it: below the limit every
executor gets a copy and the large side is never shuffled; above it the
join falls back to a shuffle join, where adaptive execution splits skewed
keys of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.sources.tables import ensure_checkpoint_dir

# Rows a dimension may have and still be broadcast. Station dimensions hold
# thousands of rows; zones tables hold tens.
MAX_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    A derived dimension is first materialised with a reliable checkpoint in
    the cluster's shared checkpoint folder, so it is computed once: the
    size check reads the stored rows and the join reuses them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if stored.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(stored)
    return stored


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(large: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` to a dimension, broadcasting the dimension when its size allows."""
    return large.join(small_side(small, max_rows), on, how)


def join_small_on(large: DataFrame, small: DataFrame, condition: Column, how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Like :func:`join_small` with an explicit condition (equi keys plus a residual range)."""
    return large.join(small_side(small, max_rows), condition, how)
