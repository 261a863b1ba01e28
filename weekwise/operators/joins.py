"""Joins to small tables with a checked broadcast.

A broadcast join copies one side to every executor, so it is only safe when
that side has a proven size bound.  :func:`checked_broadcast` counts at most
``max_rows + 1`` rows of the candidate and adds the broadcast hint only under
the bound; above it the join is left to the planner (sort-merge, with AQE
skew splitting and runtime broadcast conversion when statistics allow).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be shipped to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, persist: bool = False) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    ``persist`` keeps a derived side (an aggregate of a large table) so that
    the size check and the join do not compute it twice.
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | object,
    how: str = "left",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    persist: bool = False,
) -> DataFrame:
    """Equi-join a fact table to a small dimension (broadcast when proven small)."""
    return fact.join(checked_broadcast(dim, max_rows, persist), on, how)


def unique_on(dim: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key so a left join cannot multiply fact rows.

    The kept row is the smallest by all remaining columns, so the choice is
    deterministic.
    """
    rest = [c for c in dim.columns if c not in keys]
    if not rest:
        return dim.dropDuplicates(keys)
    best = F.min(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return dim.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
