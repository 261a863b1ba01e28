"""Streaming versions of the locker jobs.

Reservations arrive as Parquet files, possibly days or years after their
delivery date, and must still be counted.  The counts are therefore kept as
partial results per micro-batch that readers merge, which needs no streaming
state and no watermark.  De-duplication keeps every seen reservation id in a
RocksDB state store (disk-backed, checkpointed) so memory does not limit how
many ids can be remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.dates import parse_wallclock
from weekwise.sources.tables import table_path
from weekwise.streaming.common import (
    ROCKSDB,
    MergedTable,
    job_dir,
    read_file_sink,
    run_into,
    run_until_caught_up,
    session_conf,
    stream_table,
)


def _source(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    return source if source is not None else stream_table(spark, data_dir, "locker_rentals")


def daily_counts(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Rentals per borough and delivery day, maintained from the reservation stream.

    Runs the stream over everything available, then returns the current
    result table.  A rerun resumes from the checkpoint and adds only new files.
    """
    base = job_dir(spark, "locker_daily_counts", [table_path(data_dir, "locker_rentals")], root)
    rows = _source(spark, data_dir, source)
    day = F.to_date(parse_wallclock("delivery_date", "MM/dd/yyyy HH:mm"))
    one = F.lit(1).cast("bigint").alias("RENTALS")
    counted = rows.select(F.col("borough").alias("BOROUGH"), day.alias("DAY"), one).where(F.col("DAY").isNotNull())
    table = MergedTable(f"{base}/table", ["BOROUGH", "DAY"], {"RENTALS": F.sum})
    run_into(counted, f"{base}/checkpoint", table.add)
    return table.read(spark, counted.schema)


def running_by_locker(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Running rental count per locker from the reservation stream."""
    base = job_dir(spark, "locker_running", [table_path(data_dir, "locker_rentals")], root)
    one = F.lit(1).cast("bigint").alias("RENTALS")
    counted = _source(spark, data_dir, source).select(F.col("locker_name").alias("LOCKER_NAME"), one)
    table = MergedTable(f"{base}/table", ["LOCKER_NAME"], {"RENTALS": F.sum})
    run_into(counted, f"{base}/checkpoint", table.add)
    return table.read(spark, counted.schema)


def dedupe(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Pass each reservation on once; output appended exactly once to a Parquet table."""
    base = job_dir(spark, "locker_dedupe", [table_path(data_dir, "locker_rentals")], root)
    rows = _source(spark, data_dir, source)
    unique = rows.dropDuplicates(["reservation_id"])
    with session_conf(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        query = (
            unique.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{base}/table")
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    return read_file_sink(spark, f"{base}/table", rows.schema)
