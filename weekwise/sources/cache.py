"""Write-once, reuse-after tables ("clean once, then read the clean copy").

:func:`materialize` stores a cleaned DataFrame as Parquet under a key derived
from its inputs (path, size, modification time) and its parameters.  A later
call with the same inputs reads the stored table instead of re-running the
cleaning plan.  Every run writes a folder of its own; a small pointer file that
only the first run to finish can create names the folder to read, so a stopped
or a slower run never changes what readers see.  Row counts read and written are taken with
``DataFrame.observe`` during the single write job (no extra pass) and logged.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekwise.session import shared_dir

LOG = logging.getLogger("weekwise.cache")

# Part of every stored table's key: bump it whenever a cleaning rule or the
# stored layout changes, so copies written by older code are never reused.
FORMAT_VERSION = 7


@dataclass
class CacheReport:
    name: str
    path: str
    reused: bool
    rows_read: int | None = None
    rows_written: int | None = None


# Most recent report per cached table name, for callers that want the counts.
REPORTS: dict[str, CacheReport] = {}


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _input_signature(spark: SparkSession, path: str) -> list:
    """Path of a table with what tells its versions apart: length and time of its file, or a digest over those of all its files."""
    fs, hpath = hadoop_path(spark, path)
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return [path, status.getLen(), status.getModificationTime()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.agg(F.count("*"), F.sum("length"), F.expr("bit_xor(xxhash64(path, length, modificationTime))"))
    return [path, *files.first()]


def fingerprint(spark: SparkSession, inputs: list[str], params: dict | None = None) -> str:
    payload = {
        "version": FORMAT_VERSION,
        "inputs": [_input_signature(spark, p) for p in inputs],
        "params": params or {},
    }
    text = json.dumps(payload, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def cached_table_path(spark: SparkSession, name: str, inputs: list[str], params: dict | None = None, root: str | None = None) -> str:
    base = root.rstrip("/") if root else shared_dir(spark, "tables")
    return f"{base}/{name}/{fingerprint(spark, inputs, params)}"


def published(spark: SparkSession, target: str) -> str | None:
    """The folder that the pointer of ``target`` names, if a run has finished."""
    pointer = f"{target}/current"
    return f"{target}/{_read_text(spark, pointer)}" if path_exists(spark, pointer) else None


def publish(spark: SparkSession, target: str, run: str) -> str:
    """Point ``target`` at the folder ``run`` in it, unless another run was first; returns the folder to read.

    The pointer is written beside its place and moved there whole, so a run
    that is stopped in between leaves no pointer, and readers build the table.
    """
    pointer = f"{target}/{run}.pointer"
    _write_text(spark, pointer, run)
    jvm = spark.sparkContext._jvm
    _, source = hadoop_path(spark, pointer)
    _, final = hadoop_path(spark, f"{target}/current")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(source, final, keep)
    except Py4JJavaError:
        if not published(spark, target):
            raise
        for own in (f"{target}/{run}", pointer):
            fs, hpath = hadoop_path(spark, own)
            fs.delete(hpath, True)
    return published(spark, target)


def _read_stored(spark: SparkSession, stored: str) -> DataFrame:
    """A stored table with the columns it was written with; one without rows may have no file that tells them."""
    schema = StructType.fromJson(json.loads(stored_report(spark, stored)["schema"]))
    return spark.read.schema(schema).parquet(stored).select(*schema.names)


def materialize(
    spark: SparkSession,
    name: str,
    build: Callable[[], DataFrame] | DataFrame,
    *,
    inputs: list[str],
    params: dict | None = None,
    root: str | None = None,
    partition_by: list[str] | None = None,
    read_observation: Observation | None = None,
) -> DataFrame:
    """Write the built table once under a key of its inputs, then always read it back.

    ``build`` is called only when no stored copy exists, so a rerun does no
    work on the raw input at all (not even size checks of join sides).
    ``read_observation`` may be attached by the builder to the raw input
    (``raw.observe(obs, count(1).alias('rows'))``) to report rows read.
    """
    target = cached_table_path(spark, name, inputs, params, root)
    if stored := published(spark, target):
        built = stored_report(spark, stored)
        report = CacheReport(name, stored, True, built.get("rows_read"), built.get("rows_written"))
        REPORTS[name] = report
        LOG.info("%s: reusing %s", name, stored)
        return _read_stored(spark, stored)

    df = build() if callable(build) else build
    run = uuid.uuid4().hex
    written = Observation(f"{name}_written_{uuid.uuid4().hex[:8]}")
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/{run}")

    rows_read = None
    if read_observation is not None:
        rows_read = _observed_rows(read_observation)
    rows_written = _observed_rows(written)
    report = {"table": name, "rows_read": rows_read, "rows_written": rows_written, "schema": df.schema.json()}
    _write_text(spark, f"{target}/{run}/_report.json", json.dumps(report))
    stored = publish(spark, target, run)
    REPORTS[name] = CacheReport(name, stored, False, rows_read, rows_written)
    LOG.info("%s: read %s rows, wrote %s rows to %s", name, rows_read, rows_written, stored)
    return _read_stored(spark, stored)


def _observed_rows(observation: Observation) -> int:
    """Rows counted by an observation of a finished job; a part of the plan that was skipped for want of rows has no count."""
    try:
        return int(observation.get["rows"])
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return 0


def export_once(
    spark: SparkSession, name: str, df: DataFrame, *, inputs: list[str], params: dict | None = None, fmt: str = "csv"
) -> str:
    """Write a result file set once per input version (CSV with header by default) and return its folder.

    Like :func:`materialize`, every run writes its own folder, and a
    later call with the same inputs and parameters finds them and writes
    nothing; no existing folder is ever replaced.
    """
    target = cached_table_path(spark, name, inputs, params, shared_dir(spark, "exports"))
    if stored := published(spark, target):
        return stored
    run = uuid.uuid4().hex
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(f"{target}/{run}")
    return publish(spark, target, run)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def stored_report(spark: SparkSession, table_path: str) -> dict:
    """Rows read and written when a stored table was built (from its ``_report.json``)."""
    return json.loads(_read_text(spark, f"{table_path}/_report.json"))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def count_rows(name: str) -> Observation:
    """Observation to attach to a raw input so materialize can report rows read."""
    return Observation(f"{name}_read_{uuid.uuid4().hex[:8]}")
