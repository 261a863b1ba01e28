"""Exact and approximate quantiles per group.

Exact quantiles are computed without holding a group's values in one
aggregation buffer: values are first counted per (group, value) with a
map-side partial aggregate, then a running count over the distinct values of
each group (a sorted, spillable window) locates the order statistics at
position ``p x (N - 1)``, and the result interpolates linearly between the
two neighbours.  Memory per task is bounded by the distinct values of a group,
not by its rows, so a group holding a third of all rows is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwise.operators.frames import attach_totals
from weekwise.operators.joins import checked_broadcast
from weekwise.operators.ranking import rank_by_position

FIVE_NUMBERS = {"MIN": 0.0, "Q1": 0.25, "MEDIAN": 0.5, "Q3": 0.75, "MAX": 1.0}


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    count_name: str | None = "N",
) -> DataFrame:
    """One row per group with the linearly interpolated quantiles of ``value_col``.

    Nulls are skipped.  Groups without any non-null value are absent.  With
    no grouping columns the whole frame is one group, which may have as many
    distinct values as rows; that case goes to :func:`exact_quantiles_narrowed`
    so the distinct values are never sorted in one task.
    """
    if not group_cols:
        return exact_quantiles_narrowed(df, [], value_col, probs, count_name)
    v = F.col(value_col).cast("double")
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = Window.partitionBy(*group_cols).orderBy("_v")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(
        *group_cols,
        "_v",
        "_c",
        F.sum("_c").over(running).alias("_end"),
        F.sum("_c").over(whole).alias("_n"),
    )
    start = F.col("_end") - F.col("_c")
    end = F.col("_end")
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        v_lo = F.max(F.when((start <= lo) & (lo < end), F.col("_v")))
        v_hi = F.max(F.when((start <= hi) & (hi < end), F.col("_v")))
        frac = F.max(h - lo)
        aggs.append(F.when(frac == 0, v_lo).otherwise(v_lo + (v_hi - v_lo) * frac).alias(name))
    if count_name:
        aggs.append(F.max("_n").alias(count_name))
    return ranked.groupBy(*group_cols).agg(*aggs)


def exact_quantiles_narrowed(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    count_name: str | None = "N",
    accuracy: int = 20_000,
) -> DataFrame:
    """Exact interpolated quantiles for a few very large groups with many distinct values.

    A bounded-memory quantile sketch first brackets every wanted order
    statistic between two values whose ranks are guaranteed to lie below and
    above it (rank error of the sketch is at most N/accuracy, and the bracket
    is wider than that on both sides).  Equal values are counted before
    anything is ordered, so a value that most rows share is one row.  One pass
    over the counts sums up what lies below each bracket, and only the
    distinct values inside it (about 10 N/accuracy at most) are put in order.
    Best for a handful of large groups (the brackets are then broadcast); with
    many small groups :func:`exact_quantiles` is cheaper.
    """
    v = F.col(value_col).cast("double")
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, v.alias("_v"))
    margin = 5.0 / accuracy
    bounds = []
    for p in probs.values():
        bounds += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", bounds, accuracy).alias("_b")
    )
    # a bracket must span a few positions beyond the sketch error; smaller
    # groups (under about `accuracy` rows) are simply taken whole
    wide = F.col("_n") * F.lit(margin) >= 4
    brackets = [
        F.struct(
            F.lit(i).alias("p"),
            F.when((F.lit(p - margin) > 0) & wide, F.col("_b")[2 * i]).alias("low"),
            F.when((F.lit(p + margin) < 1) & wide, F.col("_b")[2 * i + 1]).alias("high"),
        )
        for i, p in enumerate(probs.values())
    ]
    # one row per group, stored so that the sketch is made once; what is below the brackets has as many rows
    brackets = sketch.select(*group_cols, "_n", F.array(*brackets).alias("_brackets")).checkpoint()
    small = F.broadcast if brackets.count() <= 1_000_000 else lambda per_group: per_group

    counts = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    tagged = counts.join(small(brackets), group_cols) if group_cols else counts.crossJoin(small(brackets))
    below = [F.sum(F.when(F.col("_v") < F.col("_brackets")[i]["low"], F.col("_c")).otherwise(0)) for i in range(len(probs))]
    below = tagged.groupBy(*group_cols).agg(F.array(*below).alias("_below"))
    holds = lambda b: (b["low"].isNull() | (F.col("_v") >= b["low"])) & (b["high"].isNull() | (F.col("_v") <= b["high"]))
    band = tagged.select(*group_cols, "_v", "_c", "_n", F.explode(F.transform(F.filter("_brackets", holds), lambda b: b["p"])).alias("_p"))
    running = Window.partitionBy(*group_cols, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("_end", F.sum("_c").over(running))
    ranked = ranked.join(small(below), group_cols) if group_cols else ranked.crossJoin(small(below))
    end = F.col("_end") + F.col("_below")[F.col("_p")]
    start = end - F.col("_c")
    aggs = []
    for i, (name, p) in enumerate(probs.items()):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        at = lambda rank, i=i: F.max(F.when((F.col("_p") == i) & (start <= rank) & (rank < end), F.col("_v")))
        low, high, part = at(F.floor(h)), at(F.ceil(h)), F.max(h - F.floor(h))
        aggs.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(name))
    if count_name:
        aggs.append(F.max("_n").alias(count_name))
    return ranked.groupBy(*group_cols).agg(*aggs)


def medians_outside(df: DataFrame, group_col: str, value_col: str, name: str = "MEDIAN_OUT") -> DataFrame:
    """For every group the exact median of the values of all other groups; absent for a group that has no others.

    Distinct values are numbered once.  Each group then looks for its middle
    positions as in a tree: it compares running counts of 256 value ranges,
    those of all rows less its own, steps into the range that holds the
    position and does the same with the 256 ranges inside.  So neither rows
    nor values are ever compared with every group, and no group is ordered.
    """
    cells = df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    numbered = rank_by_position(cells.select(value_col).distinct(), [(value_col, True)], "_at").withColumn("_at", F.col("_at") - 1)
    cells = cells.join(numbered, value_col).checkpoint()
    last, total = cells.agg(F.max("_at"), F.sum("_c")).first()
    others = F.lit(total) - F.sum("_c")
    middles = F.array(F.floor((others - 1) / 2), F.ceil((others - 1) / 2))
    wanted = cells.groupBy(group_col).agg(middles.alias("_k"), others.alias("_n")).where("_n > 0")
    wanted = wanted.select(group_col, F.posexplode("_k").alias("_which", "_left"), F.lit(0).cast("long").alias("_range"))
    for level in reversed(range(0, max(1, (last or 0).bit_length()), 8)):
        inner = F.shiftright("_at", level).alias("_inner")
        whole = cells.groupBy(inner).agg(F.sum("_c").alias("_all")).withColumn("_range", F.shiftright("_inner", 8))
        own = cells.groupBy(group_col, inner).agg(F.sum("_c").alias("_own"))
        step = whole.join(wanted, "_range").join(own, [group_col, "_inner"], "left")
        step = step.withColumn("_c", F.col("_all") - F.coalesce("_own", F.lit(0)))
        running = Window.partitionBy(group_col, "_which").orderBy("_inner").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        step = step.withColumn("_end", F.sum("_c").over(running)).where((F.col("_left") < F.col("_end")) & (F.col("_left") >= F.col("_end") - F.col("_c")))
        wanted = step.select(group_col, "_which", (F.col("_left") - F.col("_end") + F.col("_c")).alias("_left"), F.col("_inner").alias("_range"))
    values = cells.select(F.col("_at").alias("_range"), F.col(value_col).cast("double").alias("_v")).distinct()
    return wanted.join(values, "_range").groupBy(group_col).agg(F.avg("_v").alias(name))


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, name: str = "MEDIAN", count_name: str | None = None) -> DataFrame:
    return exact_quantiles(df, group_cols, value_col, {name: 0.5}, count_name)


def five_number_summary(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """N, MIN, Q1, MEDIAN, Q3, MAX and MEAN per group (box-plot figures)."""
    quant = exact_quantiles(df, group_cols, value_col, FIVE_NUMBERS, count_name="N")
    means = df.groupBy(*group_cols).agg(F.avg(F.col(value_col).cast("double")).alias("MEAN"))
    out = quant.join(means, group_cols, "inner") if group_cols else attach_totals(quant, means)
    return out.select(*group_cols, "N", *FIVE_NUMBERS.keys(), "MEAN")


def approx_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Quantiles from a bounded-memory sketch; rank error at most 1/accuracy."""
    ps = list(probs.values())
    est = F.percentile_approx(F.col(value_col), ps, accuracy)
    out = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(est.alias("_q"))
    return out.select(*group_cols, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
