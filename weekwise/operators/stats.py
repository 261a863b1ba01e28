"""Single-pass statistical aggregates: histograms, regression, similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.operators.frames import attach_totals


def equal_width_histogram(df: DataFrame, value_col: str, lo: float, hi: float, n: int) -> DataFrame:
    """Counts per equal-width bin between ``lo`` and ``hi``.

    BIN 1..n cover [lo, hi); BIN 0 holds values below lo and BIN n+1 values
    at or above hi (their outer edge is null).  Nulls are not counted.
    """
    if not lo < hi or n < 1:
        raise ValueError("need lo < hi and n >= 1")
    v = F.col(value_col).cast("double")
    width = (hi - lo) / n
    raw_bin = F.floor(F.lit(float(n)) * (v - F.lit(float(lo))) / F.lit(float(hi - lo))) + 1
    bin_ = (
        F.when(v < lo, F.lit(0))
        .when(v >= hi, F.lit(n + 1))
        # floating error can push a value just under hi into bin n+1
        .otherwise(F.least(raw_bin, F.lit(n)))
        .cast("int")
    )
    counts = df.where(v.isNotNull()).groupBy(bin_.alias("BIN")).agg(F.count(F.lit(1)).alias("LINES"))
    b = F.col("BIN")
    return counts.select(
        "BIN",
        F.when(b == 0, F.lit(None).cast("double")).otherwise(F.lit(float(lo)) + (b - 1) * F.lit(width)).alias("BIN_LO"),
        F.when(b == n + 1, F.lit(None).cast("double")).otherwise(F.lit(float(lo)) + b * F.lit(width)).alias("BIN_HI"),
        "LINES",
    )


def linear_fit(df: DataFrame, group_cols: list[str], x_col: str, y_col: str) -> DataFrame:
    """Ordinary least squares of y on x per group, in one aggregate.

    Columns: N, SLOPE, INTERCEPT, R, R2, STDERR (of the slope),
    INTERCEPT_STDERR, FIT_MIN/FIT_MAX (the line at the smallest and largest x).
    Undefined figures (N < 2, N < 3 for errors, constant x or y) are null.
    """
    x = F.col(x_col).cast("double")
    y = F.col(y_col).cast("double")
    pts = df.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
    sums = pts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("N"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
    )
    n = F.col("N")
    sxx, syy, sxy = F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    ok = (n >= 2) & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    intercept = F.when(ok, F.col("_my") - slope * F.col("_mx"))
    r = F.when(ok & (syy > 0), sxy / F.sqrt(sxx * syy))
    r2 = r * r
    stderr = F.when((n >= 3) & ok & (syy > 0), F.sqrt(F.greatest(F.lit(0.0), (1 - r2) * syy / sxx / (n - 2))))
    i_stderr = stderr * F.sqrt(sxx / n + F.col("_mx") * F.col("_mx"))
    return sums.select(
        *group_cols,
        "N",
        slope.alias("SLOPE"),
        intercept.alias("INTERCEPT"),
        r.alias("R"),
        r2.alias("R2"),
        stderr.alias("STDERR"),
        i_stderr.alias("INTERCEPT_STDERR"),
        (slope * F.col("_xmin") + intercept).alias("FIT_MIN"),
        (slope * F.col("_xmax") + intercept).alias("FIT_MAX"),
    )


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """Scale each column to (x - min) / (max - min) over the frame; 0 when constant.

    The minima and maxima form one small row joined back by broadcast.
    """
    bounds = df.agg(*[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols])
    joined = attach_totals(df, bounds)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled[c + suffix] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return joined.withColumns(scaled).drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def cosine_to_reference(df: DataFrame, ref: DataFrame, vec_col: str, ref_vec_col: str, name: str = "SIMILARITY") -> DataFrame:
    """Cosine similarity of each row's vector to the single reference vector.

    The reference (one row, checked) is broadcast; a zero vector on either
    side gives 0.  An empty reference gives an empty result.
    """
    ref1 = ref.select(F.col(ref_vec_col).alias("_ref"))
    if ref1.limit(2).count() > 1:
        raise ValueError("the reference must be a single row")
    ref1 = F.broadcast(ref1)
    a, b = F.col(vec_col), F.col("_ref")
    dot = F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda acc, t: acc + t)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, t: acc + t * t))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, t: acc + t * t))
    sim = F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))
    return df.crossJoin(ref1).withColumn(name, sim).drop("_ref")
