"""Readers and writers for the input tables and for user files.

Input tables are Parquet files named ``<base_dir>/<name>.parquet``.  Reading
is lazy: column pruning and filter pushdown happen when the plan that uses
the table is optimised, so readers never select or collect anything here.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table as a lazy DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the session has cores.

    A single small file is read by one task; before CPU-heavy row cleaning it
    is dealt out round-robin to all cores.  Large inputs already have at
    least that many splits and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    tolerant: bool = True,
    date_format: str | None = None,
    timestamp_format: str | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Delimited text with a header row.

    With ``schema`` the cells are typed while reading; ``tolerant`` turns
    unparsable cells into nulls (PERMISSIVE mode) instead of failing the job.
    Without a schema every column is text (no inference pass over the data).
    A UTF-8 byte-order mark in front of the first header name is dropped.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE" if tolerant else "FAILFAST")
        .option("encoding", "UTF-8")
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if comment:
        reader = reader.option("comment", comment)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def read_csv_after_preamble(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    skip_lines: int,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Delimited text whose files start with ``skip_lines`` lines of preamble (then a header).

    Every cell is read as text first, so one that does not fit its type gives
    null in its column and nothing else.  Quoted cells keep separators, doubled
    quotes, outer blanks and, with ``multi_line``, line breaks; files are then
    read whole, one task each.  Without it large files are split.  Rows with too
    few cells get nulls.

    The rows of a file arrive in order, so the first ones are dropped as they
    pass: nothing is sorted, numbered or read twice.
    """
    wanted = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    texts = T.StructType([T.StructField(field.name, T.StringType()) for field in wanted])
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": multi_line, "mode": "PERMISSIVE", "encoding": "UTF-8"}
    rows = spark.read.schema(texts).options(**options).csv(path)
    block = F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("_block")
    rows = _without_first_rows(rows.select("*", block), skip_lines + header)
    return rows.select(*[F.col(field.name).try_cast(field.dataType).alias(field.name) for field in wanted])


def _without_first_rows(rows: DataFrame, n: int) -> DataFrame:
    """Rows without the first ``n`` of every file; ``_block`` names the file and where the block of a row starts."""

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, left = None, 0
        for batch in batches:
            start = 0
            runs = pc.run_end_encode(batch.column("_block"))
            for block, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if block != current:
                    # only the block at the start of a file has a preamble
                    current, left = block, n if block.endswith(":0") else 0
                dropped = min(left, end - start)
                left -= dropped
                yield batch.slice(start + dropped, end - start - dropped)
                start = end

    return rows.mapInArrow(skip, rows.schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Parquet folder, optionally partitioned; an existing folder is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """CSV folder with a header line in each part file; an existing folder is an error by default."""
    df.write.mode(mode).option("header", True).option("sep", sep).csv(path)
