"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.sources.tables import ensure_checkpoint_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, without its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node of their component.

    ``edges`` has two columns of one type, in any direction; loops, repeats and
    nulls are harmless. Returns ``(node, root)`` for every node that is not its
    own root. Large-star and small-star steps alternate until every component
    is a star; both are a pre-aggregated minimum and a join, so a node with
    very many edges is no single task's work.
    """
    a, b = edges.columns
    stars = kept(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        linked = large.join(least, "node")
        small = kept(
            linked.where("root != least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least)
            .distinct()
        )
        if small.exceptAll(stars).isEmpty() and stars.exceptAll(small).isEmpty():
            return small
        stars = small
