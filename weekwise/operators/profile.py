"""Data profiling: null counts, numeric summaries and value frequencies.

Each profile is one job over the table regardless of its column count: the
per-column figures are computed in a single aggregate (or a single unpivot +
group), never with a loop of one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekwise.operators.frames import attach_totals
from weekwise.operators.quantiles import exact_quantiles_narrowed
from weekwise.operators.reshape import labelled_unpivot

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def null_profile(df: DataFrame, digits: int = 2) -> DataFrame:
    """COLUMN, NULLS, PCT for every column, from one aggregate row."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = labelled_unpivot(row, ["_rows"], [(c, f"_n{i}") for i, c in enumerate(cols)], "COLUMN", "NULLS")
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.round(F.col("NULLS") * 100.0 / F.col("_rows"), digits))
    return long.select("COLUMN", F.col("NULLS").cast("bigint").alias("NULLS"), pct.alias("PCT"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """COUNT, NULL_COUNT, MEAN, STD, MIN, Q25, MEDIAN, Q75, MAX per numeric column.

    Moments come from one aggregate.  Exact quartiles use a sketch to
    bracket each order statistic and sort only the values inside the
    brackets, because a single column (an id, a coordinate) can have as many
    distinct values as rows and must not be sorted in one task.
    """
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("table has no numeric column")
    moments = df.agg(
        *[
            F.struct(
                F.count(F.col(c)).alias("COUNT"),
                F.count_if(F.col(c).isNull()).alias("NULL_COUNT"),
                F.avg(F.col(c).cast("double")).alias("MEAN"),
                F.stddev_samp(F.col(c).cast("double")).alias("STD"),
            ).alias(f"_m{i}")
            for i, c in enumerate(cols)
        ]
    )
    moments = labelled_unpivot(moments, [], [(c, f"_m{i}") for i, c in enumerate(cols)], "COLUMN", "_m").select(
        "COLUMN", "_m.COUNT", "_m.NULL_COUNT", "_m.MEAN", "_m.STD"
    )
    cells = labelled_unpivot(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]), [], [(c, c) for c in cols], "COLUMN", "_v"
    )
    # sketch accuracy grows with the table so each bracket keeps at most ~5 million values
    rows = df.count()
    accuracy = int(min(1_000_000, max(2_000, -(-rows // 500_000))))
    probs = {"MIN": 0.0, "Q25": 0.25, "MEDIAN": 0.5, "Q75": 0.75, "MAX": 1.0}
    quart = exact_quantiles_narrowed(cells, ["COLUMN"], "_v", probs, None, accuracy=accuracy)
    out = moments.join(quart, "COLUMN", "left")
    return out.select(
        "COLUMN",
        F.col("COUNT").cast("bigint"),
        F.col("NULL_COUNT").cast("bigint"),
        "MEAN",
        F.when(F.col("COUNT") >= 2, F.col("STD")).alias("STD"),
        "MIN",
        "Q25",
        "MEDIAN",
        "Q75",
        "MAX",
    )


def value_profile(df: DataFrame) -> DataFrame:
    """(COLUMN, VALUE, COUNT, PCT) for every column of the frame in one job.

    Values are shown as text (booleans 'true'/'false'); null is its own value.
    """
    cols = df.columns
    cells = labelled_unpivot(df.select(*[F.col(c).cast("string").alias(c) for c in cols]), [], [(c, c) for c in cols], "COLUMN", "VALUE")
    counts = cells.groupBy("COLUMN", "VALUE").agg(F.count(F.lit(1)).alias("COUNT"))
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    return attach_totals(counts, total).select(
        "COLUMN", "VALUE", "COUNT", (F.col("COUNT") * 100.0 / F.col("_rows")).alias("PCT")
    )
