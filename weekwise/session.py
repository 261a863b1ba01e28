"""Spark session settings and the shared work folder.

Every job in this package is a plain DataFrame plan; the session only has to
carry settings that matter at scale: adaptive query execution (runtime
re-planning, partition coalescing, skew-join splitting), UTC as the session
time zone (all wall-clock parsing is time-zone free), and Arrow for the few
pandas hand-offs.

Jobs that write something to reuse later (cleaned tables, streaming
checkpoints and sinks) put it under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be shared by all executors (HDFS,
object store or a network mount).  :func:`shared_dir` reads it from the
session and never invents one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # let AQE size shuffle partitions by bytes, not by the initial partition count
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "weekwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_root(spark: SparkSession) -> str | None:
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends one random folder per application; the
        # folder the user named is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the session's checkpoint directory, for reusable output."""
    base = configured_root(spark)
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return "/".join([base, "weekwise", *[p.strip("/") for p in parts if p]])
