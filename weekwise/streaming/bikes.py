"""Hourly passages per counter from the stream of 15-minute counts.

A counter may deliver its counts late, so no hour is ever final: each
micro-batch adds its own sums per counter and hour, and readers merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.dates import parse_wallclock
from weekwise.sources.tables import table_path
from weekwise.streaming.common import MergedTable, job_dir, run_into, stream_table


def hourly_totals(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Passages per counter and hour, maintained from the count stream."""
    base = job_dir(spark, "bike_hourly", [table_path(data_dir, "bike_counts")], root)
    rows = source if source is not None else stream_table(spark, data_dir, "bike_counts")
    hour = parse_wallclock(F.concat_ws(" ", "date", F.substring("heure", 1, 2)), "MM/dd/yyyy HH")
    counted = rows.where(F.col("id_compteur").isNotNull()).select(
        F.col("id_compteur").alias("ID"), hour.alias("HOUR_START"), F.coalesce("nb_passages", F.lit(0)).cast("bigint").alias("PASSAGES")
    )
    table = MergedTable(f"{base}/table", ["ID", "HOUR_START"], {"PASSAGES": F.sum})
    run_into(counted, f"{base}/checkpoint", table.add)
    return table.read(spark, counted.schema)
