"""Incremental port cleaning: new crossing rows to a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekwise.plans.ports import clean_row_values, usable_rows
from weekwise.sources.tables import table_path
from weekwise.streaming.common import job_dir, read_file_sink, run_until_caught_up, stream_table

ROW_COLUMNS = ["PORT_CODE", "PORT", "STATE", "BORDER", "MEASURE", "DATE", "LON", "LAT", "ENTRY_NUM"]


def clean_to_parquet(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Row-level cleaning of newly arrived crossing files into Parquet, resuming where it stopped.

    Processes what is available and ends (available-now trigger); the file
    sink's commit log guarantees no row is lost or written twice on restart.
    """
    base = job_dir(spark, "port_clean_rows", [table_path(data_dir, "port_crossings")], root)
    rows = source if source is not None else stream_table(spark, data_dir, "port_crossings")
    cleaned = clean_row_values(usable_rows(rows)).select(*ROW_COLUMNS)
    query = (
        cleaned.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/table")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_file_sink(spark, f"{base}/table", cleaned.schema)
