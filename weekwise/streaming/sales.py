"""Stream-static enrichment of order lines with the country code list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekwise.plans.sales import clean_order_lines, country_code_lookup, enrich_with_codes
from weekwise.sources.tables import table_path
from weekwise.streaming.common import job_dir, read_file_sink, run_until_caught_up, stream_table


def enriched_lines(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Typed order lines with their country code, appended exactly once to a Parquet table.

    The code list is static and small (checked before it is broadcast); each
    micro-batch joins against it without shuffling the stream.
    """
    inputs = [table_path(data_dir, "store_orders"), table_path(data_dir, "country_codes")]
    base = job_dir(spark, "sales_enriched", inputs, root)
    lines = source if source is not None else stream_table(spark, data_dir, "store_orders")
    enriched = enrich_with_codes(clean_order_lines(lines), country_code_lookup(spark, data_dir))
    query = (
        enriched.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/table")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_file_sink(spark, f"{base}/table", enriched.schema)
