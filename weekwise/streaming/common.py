"""Shared pieces of the streaming jobs: file sources, sinks and runners.

Sources are file streams: every Parquet file that appears in the source
folder (matching a name pattern) is read once, in arrival order; progress is
kept in the query's checkpoint so a restarted job resumes after the last
committed micro-batch.

Two sinks are used:

* the Parquet file sink (append mode) for row-level jobs; its commit log makes
  the output exactly-once across restarts, and batch readers of the folder
  only see committed files;
* a *merged table* for aggregations (:class:`MergedTable`): every micro-batch
  adds its own partial result, and readers merge the partial results.  The
  stream itself keeps no state, late rows count like all others, and
  snapshots bound what a read has to merge.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weekwise.session import shared_dir
from weekwise.sources.cache import hadoop_path
from weekwise.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Part of every job folder's key: bump it when a job's query changes, so a
# restarted job never resumes from a checkpoint written for another query.
JOB_VERSION = 5


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the files of one input table from its folder (schema from the table itself).

    The table is ``<name>.parquet``, a file or a folder of part files, and
    whatever arrives beside it as ``<name>-<anything>.parquet``; a restarted
    job picks up the files it has not seen.  A
    backlog is taken in micro-batches of at most ``max_files_per_trigger``
    files (oldest first), so a first run over years of files does not plan
    one giant batch.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")


def job_dir(spark: SparkSession, job: str, inputs: list[str], root: str | None = None) -> str:
    """Checkpoint-and-sink folder of a job, keyed by the paths it reads, whatever they hold by now."""
    base = root.rstrip("/") if root else shared_dir(spark, "streams")
    key = hashlib.sha1("\n".join([str(JOB_VERSION), *inputs]).encode("utf-8")).hexdigest()[:20]
    return f"{base}/{job}/{key}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings while a query starts, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process what exists and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


class MergedTable:
    """Result table of a stream whose aggregates can be merged (sums, extremes, distinct keys).

    The partial result of micro-batch ``n`` lies in the folder ``batch=n``.
    After every ``snapshot_every`` batches all results so far are merged into
    ``snapshot=n``, so a read takes the last snapshot and the few batches after
    it, however long the stream has run.  Folders are staged and moved into
    place: a batch that is replayed after a stop finds its folder and adds
    nothing.
    """

    def __init__(self, path: str, keys: list[str], merged: dict[str, Callable[[str], Column]] | None = None, snapshot_every: int = 20):
        self.path, self.keys, self.merged, self.snapshot_every = path, keys, merged or {}, snapshot_every

    def merge(self, rows: DataFrame) -> DataFrame:
        """One row per key; without aggregates the distinct keys."""
        if not self.merged:
            return rows.select(*self.keys).distinct()
        return rows.groupBy(*self.keys).agg(*[merged(name).alias(name) for name, merged in self.merged.items()])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch (for ``foreachBatch``)."""
        spark = rows.sparkSession
        self._land(self.merge(rows), f"batch={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            self._land(self.read(spark, rows.schema), f"snapshot={batch_id}")

    def parts(self, spark: SparkSession) -> list[str]:
        """The folders that make up the current result: the last snapshot and the batches after it."""
        fs, path = hadoop_path(spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        numbered = [(kind, int(number)) for kind, _, number in (n.partition("=") for n in names) if number.isdigit()]
        last = max((n for kind, n in numbered if kind == "snapshot"), default=-1)
        tail = [f"{self.path}/batch={n}" for n in sorted(n for kind, n in numbered if kind == "batch" and n > last)]
        return [f"{self.path}/snapshot={last}", *tail] if last >= 0 else tail

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """The current result; ``schema`` has the keys and merged columns."""
        parts = self.parts(spark)
        if not parts:
            return self.merge(spark.createDataFrame([], schema))
        # every part is a folder of its own, so their names add no partition columns
        return self.merge(reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(part) for part in parts]))

    def _land(self, rows: DataFrame, name: str) -> None:
        spark = rows.sparkSession
        fs, final = hadoop_path(spark, f"{self.path}/{name}")
        if fs.exists(final):
            return
        staging = f"{self.path}/_staging/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(staging)
        if not fs.rename(hadoop_path(spark, staging)[1], final):
            raise RuntimeError(f"could not move {staging} to {self.path}/{name}")


def run_into(rows: DataFrame, checkpoint: str, add: Callable[[DataFrame, int], None]) -> None:
    """Give every micro-batch of ``rows`` that is available to ``add``, then stop."""
    query = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(query)


def read_file_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Committed rows of a Parquet file sink (empty when nothing was written yet)."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
