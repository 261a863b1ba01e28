"""Column -> Column numeric, null-handling and array helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekwise.functions.util import as_col


def pct(part: Column | str, whole: Column | str, digits: int | None = None) -> Column:
    """100 * part / whole; null when whole is 0 or null (no divide-by-zero error)."""
    value = F.try_divide(as_col(part).cast("double") * 100.0, as_col(whole).cast("double"))
    return F.round(value, digits) if digits is not None else value


def pct_or_zero(part: Column | str, whole: Column | str, digits: int | None = None) -> Column:
    """Percentage that is 0.0 instead of null when the whole is empty."""
    return F.coalesce(pct(part, whole, digits), F.lit(0.0))


def sum_or_zero(col: Column | str) -> Column:
    """Aggregate sum that is 0 (not null) over no or only-null values."""
    return F.coalesce(F.sum(as_col(col)), F.lit(0))


def sum_horizontal(*cols: Column | str) -> Column:
    """Row-wise sum that skips nulls (plain '+' would give null)."""
    return reduce(lambda a, b: a + b, [F.coalesce(as_col(c), F.lit(0)) for c in cols])


def mean_horizontal(*cols: Column | str) -> Column:
    """Row-wise mean of the non-null values; null when all are null."""
    total = sum_horizontal(*cols).cast("double")
    present = reduce(lambda a, b: a + b, [as_col(c).isNotNull().cast("int") for c in cols])
    return F.try_divide(total, present)


def count_true(*conds: Column) -> Column:
    """How many of the boolean conditions are true (null counts as false)."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(False)).cast("int") for c in conds])


def non_null_array(*cols: Column | str) -> Column:
    """Array of the non-null values of several columns, in column order."""
    return F.array_compact(F.array(*[as_col(c) for c in cols]))


def share_weight(arr: Column | str) -> Column:
    """1/n for an array of n answers, 0.0 when there is none."""
    n = F.size(as_col(arr))
    return F.when(n > 0, F.lit(1.0) / n).otherwise(F.lit(0.0))


def truncate_to_long(col: Column | str) -> Column:
    """Drop the fraction toward zero (as an integer cast of a float does)."""
    c = as_col(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")
