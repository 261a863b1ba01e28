"""Ranking, top-k and top/bottom-k selections.

* Per-group top-n uses ``row_number() <= n``; Spark plans a partial
  window-group limit before the shuffle, so only n rows per group and input
  partition travel, whatever the group sizes.
* Global top-k uses ``orderBy().limit(k)`` (take-ordered: each partition keeps
  its k best, then one merge of k x partitions rows).
* Global ranks number rows range by range, so no single task orders all rows:
  :func:`rank_all` cuts an exact first sort column at sketch quantiles and
  leaves all other orders to :func:`rank_by_position`, which stores the sorted
  rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekwise.operators.frames import attach_totals


EXACT_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_name: str = "RANK") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def rank_all(df: DataFrame, order: list[tuple[str, bool]], rank_name: str = "RANK", buckets: int = 64) -> DataFrame:
    """Position of every row in a total order (1 = first), nulls last.

    Rows are cut into ranges of the first (numeric) sort column at sketch
    quantiles (a probe of ``buckets`` numbers); each range is numbered by its
    own window, and range sizes (at most ``buckets`` rows) give the offsets.
    Equal first-column values always share a range, so the order inside a
    range is the full order.  The ranges and their sizes are read by two
    branches of the plan, so the first column must come out identical from
    every computation: integers and decimals do, floating sums may differ in
    the last bit between two runs, so a floating-point or non-numeric first
    column goes to :func:`rank_by_position`.
    """
    first, ascending = order[0]
    if not isinstance(df.schema[first].dataType, EXACT_NUMERIC):
        return rank_by_position(df, order, rank_name)
    key = F.col(first).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(key, probs, 10 * buckets).alias("c")).first().c
    cuts = sorted({c for c in (cuts or []) if c is not None})
    edges = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    before = F.size(F.filter(edges, (lambda c: c < key) if ascending else (lambda c: c > key)))
    bucket = F.when(key.isNull(), F.lit(len(cuts) + 1)).otherwise(before).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*sort_cols(order)))
    keyed = keyed.withColumn("_local", local)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    prior = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset"))
    out = keyed.join(F.broadcast(offsets), "_bucket", "inner")
    return out.withColumn(rank_name, F.col("_offset") + F.col("_local")).drop("_bucket", "_local", "_offset")


def rank_by_position(df: DataFrame, order: list[tuple[str, bool]], rank_name: str = "RANK") -> DataFrame:
    """Position of every row in a total order of any sortable columns (1 = first), nulls last.

    Spark's distributed sort deals the rows into ranges; they are stored once
    (checkpoint) with their partition and place in it, and the sizes of the
    partitions before a row's own, one small row each, complete its rank.
    """
    place = F.monotonically_increasing_id()
    placed = df.orderBy(*sort_cols(order)).withColumn("_place", place).checkpoint()
    # the upper bits of the place number the partition, the lower 33 the row within it
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(prior), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(rank_name, F.col("_offset") + within + 1).drop("_place", "_range", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str | None = "RANK") -> DataFrame:
    """The first k rows by ``order`` with their position (take-ordered plan)."""
    head = df.orderBy(*order).limit(k)
    if rank_name is None:
        return head
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def sort_cols(order: list[tuple[str, bool]], reverse: bool = False) -> list[Column]:
    """Sort expressions from (column, ascending) pairs; nulls sort last.

    ``reverse`` gives the exact opposite order (nulls then come first), which
    is how the last rows of an order are taken without a full sort.
    """
    cols = []
    for name, ascending in order:
        up = ascending != reverse
        c = F.col(name)
        if not reverse:
            cols.append(c.asc_nulls_last() if up else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_first() if up else c.desc_nulls_first())
    return cols


def top_and_bottom(
    df: DataFrame,
    order: list[tuple[str, bool]],
    n: int,
    rank_from_each_end: bool,
    rank_name: str = "RANK",
    end_name: str = "END",
) -> DataFrame:
    """First n rows as END 'top' and last n rows as END 'bottom'.

    With ``rank_from_each_end`` the bottom rows are ranked 1..n from the end;
    otherwise they carry their position in the whole order (needs the row
    count, taken by one small aggregate).
    """
    top = top_k(df, sort_cols(order), n, rank_name).withColumn(end_name, F.lit("top"))
    bottom = top_k(df, sort_cols(order, reverse=True), n, "_from_end")
    if rank_from_each_end:
        bottom = bottom.withColumnRenamed("_from_end", rank_name)
    else:
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        bottom = attach_totals(bottom, total).withColumn(rank_name, F.col("_total") - F.col("_from_end") + 1).drop("_from_end", "_total")
    bottom = bottom.withColumn(end_name, F.lit("bottom"))
    return top.unionByName(bottom)
