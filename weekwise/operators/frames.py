"""Small DataFrame -> DataFrame steps the weekly analyses repeat.

Each is a thin composition of DataFrame calls with the ordering, null and
tie rules made explicit (the analyses relied on row order; Spark has none).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (one row by construction) to every row.

    The single row is broadcast; this is how a total or a mean computed over
    the whole frame is compared with each row, without a collect.
    """
    return df.crossJoin(F.broadcast(totals))


def rename_columns(df: DataFrame, fn: Callable[[str], str]) -> DataFrame:
    """Rename every column by a function; fails on a name collision instead of shadowing."""
    new = [fn(c) for c in df.columns]
    dupes = {n for n in new if new.count(n) > 1}
    if dupes:
        raise ValueError(f"renaming makes duplicate columns: {sorted(dupes)}")
    return df.toDF(*new)


def upper_snake(name: str) -> str:
    """'Delivery Date (local)' -> 'DELIVERY_DATE_LOCAL'."""
    return re.sub(r"_+", "_", re.sub(r"[^0-9A-Za-z]+", "_", name.strip())).strip("_").upper()


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def lookup_value(df: DataFrame, key_col: str, key, value_col: str):
    """The single value of ``value_col`` where ``key_col`` equals ``key``.

    At most two rows are fetched; zero or several matches raise, as a
    single-cell lookup must be unambiguous.
    """
    rows = df.where(F.col(key_col) == F.lit(key)).select(value_col).limit(2).collect()
    if len(rows) != 1:
        raise LookupError(f"{len(rows)} rows where {key_col} = {key!r}")
    return rows[0][0]


def first_difference(df: DataFrame, series: list[str], order: str, value: str, name: str = "DIFF") -> DataFrame:
    """value minus the previous row's value within each series (null for the first)."""
    prev = F.lag(value).over(Window.partitionBy(*series).orderBy(order))
    return df.withColumn(name, F.col(value) - prev)


def percent_change(df: DataFrame, series: list[str], order: str, value: str, name: str = "PCT_CHANGE") -> DataFrame:
    """100 x (value / previous value - 1); null for the first row or a zero previous value."""
    prev = F.lag(value).over(Window.partitionBy(*series).orderBy(order))
    return df.withColumn(name, F.try_divide((F.col(value) - prev) * 100.0, prev))


def baseline_change(df: DataFrame, series: list[str], order: str, value: str, diff: str = "DIFF", pct: str = "PCT") -> DataFrame:
    """Difference to, and percent change from, the first row of each series."""
    first = F.first(value).over(
        Window.partitionBy(*series).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns({diff: F.col(value) - first, pct: F.try_divide(F.col(value) * 100.0, first) - 100})


def running_sum(df: DataFrame, series: list[str], order: str, value: str, name: str = "CUMULATIVE") -> DataFrame:
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def flag_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add COPIES, the number of rows sharing the row's key (1 for a unique key).

    Counts are a partial aggregate joined back on the (null-safe) key, so a
    key holding a large share of the rows is never gathered in one task; keep
    one row per key with ``dropDuplicates(keys)`` when the copies are equal.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("COPIES"))
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "COPIES")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def value_counts(df: DataFrame, col: str, name: str = "COUNT") -> DataFrame:
    """Rows per value (null included), most frequent first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), F.col(col).asc_nulls_last())


def count_of_counts(df: DataFrame, key: str, counted: str, size_name: str, groups_name: str) -> DataFrame:
    """How many keys have each number of distinct ``counted`` values."""
    sizes = df.groupBy(key).agg(F.count_distinct(counted).alias(size_name))
    return sizes.groupBy(size_name).agg(F.count(F.lit(1)).alias(groups_name))


def mode(df: DataFrame, group_cols: list[str], col: str, order: list[str] | None = None, name: str = "MODE") -> DataFrame:
    """Most frequent non-null value per group.

    Ties go to the earlier value of ``order`` (values outside it last), then
    to the smaller value.  Only the per-value counts are ranked, and the
    one-row-per-group limit is applied before the shuffle.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*group_cols, col).agg(F.count(F.lit(1)).alias("_n"))
    if order:
        pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
        tie = F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
    else:
        tie = F.lit(0)
    w = Window.partitionBy(*group_cols).orderBy(F.col("_n").desc(), tie.asc(), F.col(col).asc())
    best = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(*group_cols, F.col(col).alias(name))


def invert_lists(df: DataFrame, key: str, list_col: str, sep: str, item_name: str, keys_name: str) -> DataFrame:
    """From key -> 'a, b, c' text to item -> sorted list of keys, with its length.

    Pieces are trimmed, so a blank after the separator does not create a
    distinct spelling.
    """
    items = df.select(key, F.explode(F.split(F.col(list_col), re.escape(sep))).alias("_item"))
    items = items.select(key, F.trim("_item").alias(item_name)).where(F.col(item_name) != "")
    grouped = items.groupBy(item_name).agg(F.array_sort(F.collect_set(key)).alias(keys_name))
    return grouped.withColumn(f"{keys_name}_COUNT", F.size(keys_name))


def grid(df: DataFrame, rows: str, cols: str, value: str, col_values: list, agg=F.sum) -> DataFrame:
    """Two-way aggregation grid: one row per ``rows`` value, one column per listed ``cols`` value."""
    return df.groupBy(rows).pivot(cols, col_values).agg(agg(value))


def above_mean(df: DataFrame, value: str, name: str = "ABOVE_MEAN") -> DataFrame:
    """Add MEAN (of ``value`` over all rows) and flag the rows above it.

    The mean is a two-phase aggregate attached as one broadcast row, so no
    step gathers the rows into a single partition.
    """
    mean = df.agg(F.avg(value).alias("MEAN"))
    return attach_totals(df, mean).withColumn(name, F.col(value) > F.col("MEAN"))


def parse_pace_minutes(col: Column | str) -> Column:
    """'mm:ss' (or 'h:mm:ss' read as minutes:seconds:...) pace text -> minutes as double."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, ":")
    return F.get(parts, 0).try_cast("double") + F.get(parts, 1).try_cast("double") / 60.0


def stage_totals(df: DataFrame, observation, stage_name: str, value: str | None = None) -> DataFrame:
    """Attach a row count (and value sum) to a pipeline stage without an extra job."""
    metrics = [F.count(F.lit(1)).alias(f"{stage_name}_rows")]
    if value is not None:
        metrics.append(F.sum(value).cast(T.DoubleType()).alias(f"{stage_name}_sum"))
    return df.observe(observation, *metrics)
