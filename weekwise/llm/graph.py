"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``component``.

    ``links`` has two columns of node ids in any order; loops, repeated links
    and nulls are ignored.  Every pass first points the larger neighbours of a
    node at its smallest neighbour, then the node itself (large and small
    stars), until only stars are left; the number of passes grows with the
    logarithm of the longest chain.  Each pass is checkpointed, so that a lost
    executor costs one pass, and no node's neighbours are gathered in a task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = _checkpoint(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while not _only_stars(stars):
        both = stars.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        # a larger neighbour gets the root, and so does the node itself by its link to it
        wide = both.join(smallest, "high").where("low > high or low = root").select(F.greatest("high", "low").alias("high"), F.col("root").alias("low")).distinct()
        smallest = wide.groupBy("high").agg(F.min("low").alias("root"))
        near = wide.join(smallest, "high").select(F.when(F.col("low") > F.col("root"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("root").alias("low"))
        stars = _checkpoint(near.distinct())
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones."""
    ends = links.select(F.inline(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up = 1 and least = 0").isEmpty()
