"""Shelter dogs from the stream of their status changes.

Changes arrive up to weeks late and now and then twice.  Both jobs keep partial
results per micro-batch that can be merged in any order, so neither late nor
repeated changes, nor the split into batches, alter what readers see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.dates import parse_wallclock, period_start
from weekwise.functions.text import strip_whitespace, title_case
from weekwise.sources.tables import table_path
from weekwise.streaming.common import MergedTable, job_dir, run_into, stream_table


def _changes(spark: SparkSession, data_dir: str, source: DataFrame | None) -> DataFrame:
    """Typed status changes; the time is the one written, without its offset."""
    rows = source if source is not None else stream_table(spark, data_dir, "dog_status_changes")
    return rows.select(
        F.col("change_id").alias("CHANGE_ID"),
        F.col("dog_id").alias("DOG_ID"),
        F.col("stage").alias("STAGE"),
        title_case(strip_whitespace("status"), separators=r"\s").alias("STATUS"),
        parse_wallclock(F.substring("changed_at", 1, 19), "yyyy-MM-dd'T'HH:mm:ss").alias("CHANGED_AT"),
    )


def current_status(spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Latest stage and status of every dog, for an availability board.

    The latest change is the one with the largest time, of equal times the one
    with the largest id; a change without a time is older than all others.
    """
    base = job_dir(spark, "dog_current_status", [table_path(data_dir, "dog_status_changes")], root)
    # structs compare field by field, nulls first
    last = F.struct("CHANGED_AT", "CHANGE_ID", "STAGE", "STATUS").alias("LAST")
    changes = _changes(spark, data_dir, source).select("DOG_ID", last)
    table = MergedTable(f"{base}/table", ["DOG_ID"], {"LAST": F.max})
    run_into(changes, f"{base}/checkpoint", table.add)
    found = table.read(spark, changes.schema)
    return found.select("DOG_ID", "LAST.STAGE", "LAST.STATUS", F.col("LAST.CHANGED_AT").alias("SINCE"))


def _last_month_closed(date: Column, grace: int) -> Column:
    """First day of the latest month whose last day lies at least ``grace`` days before ``date``."""
    day = F.date_sub(date, grace)
    return F.when(day == F.last_day(day), period_start(day, "month")).otherwise(F.add_months(period_start(day, "month"), -1))


def monthly_outcomes(
    spark: SparkSession, data_dir: str, root: str | None = None, source: DataFrame | None = None, grace: int = 30
) -> DataFrame:
    """Outcomes per month and status: those published when the month closed, and later corrections.

    A month closes with the first change to arrive (by change id) that is
    dated at least ``grace`` days after the month's last day.  Outcomes that
    arrive for a closed month go to a table of corrections and leave its
    published figures alone.
    """
    inputs = [table_path(data_dir, "dog_status_changes"), f"grace={grace}"]
    base = job_dir(spark, "dog_monthly_outcomes", inputs, root)
    closings = MergedTable(f"{base}/closings", ["UP_TO"], {"CLOSED_BY": F.min})
    # repeated changes collapse, as these tables hold every change id once
    in_time = MergedTable(f"{base}/in_time", ["CHANGE_ID", "MONTH", "STATUS"])
    corrections = MergedTable(f"{base}/corrections", ["CHANGE_ID", "MONTH", "STATUS"])
    closing_schema, outcome_schema = "UP_TO date, CLOSED_BY bigint", "CHANGE_ID bigint, MONTH date, STATUS string"

    def with_closing(outcomes: DataFrame) -> DataFrame:
        # one row per calendar month on either side
        months = outcomes.select("MONTH").distinct()
        known = closings.read(spark, closing_schema)
        closed = months.join(F.broadcast(known), F.col("UP_TO") >= F.col("MONTH")).groupBy("MONTH").agg(F.min("CLOSED_BY").alias("CLOSED_BY"))
        return outcomes.join(F.broadcast(closed), "MONTH", "left")

    late = F.coalesce(F.col("CHANGE_ID") > F.col("CLOSED_BY"), F.lit(False))

    def add(changes: DataFrame, batch_id: int) -> None:
        changes.persist()
        closings.add(changes.select(_last_month_closed(F.col("DATE"), grace).alias("UP_TO"), F.col("CHANGE_ID").alias("CLOSED_BY")), batch_id)
        outcomes = with_closing(changes.where("STAGE = 'outcome'").select("CHANGE_ID", period_start("DATE", "month").alias("MONTH"), "STATUS"))
        in_time.add(outcomes.where(~late).select("CHANGE_ID", "MONTH", "STATUS"), batch_id)
        corrections.add(outcomes.where(late).select("CHANGE_ID", "MONTH", "STATUS"), batch_id)
        changes.unpersist()

    changes = _changes(spark, data_dir, source).withColumn("DATE", F.to_date("CHANGED_AT")).where(F.col("DATE").isNotNull())
    run_into(changes, f"{base}/checkpoint", add)
    # a change whose copy came before its turn may lie in both tables, and the ids tell on which side it belongs
    outcomes = in_time.read(spark, outcome_schema).union(corrections.read(spark, outcome_schema)).distinct()
    return with_closing(outcomes).groupBy("MONTH", "STATUS").agg(
        F.count_if(~late).alias("PUBLISHED"), F.count_if(late).alias("CORRECTIONS"), F.max(F.col("CLOSED_BY").isNotNull()).alias("CLOSED")
    )


# Reference SQL (DuckDB dialect).

_TITLE = """array_to_string(list_transform(string_split_regex(trim(status), '\\s+'),
                    lambda w: upper(w[1]) || lower(w[2:])), ' ')"""

CURRENT_STATUS_SQL = f"""
SELECT dog_id AS DOG_ID, stage AS STAGE, {_TITLE} AS STATUS, CAST(substr(changed_at, 1, 19) AS TIMESTAMP) AS SINCE
FROM dog_status_changes
QUALIFY row_number() OVER (PARTITION BY dog_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
"""

MONTHLY_OUTCOMES_SQL = f"""
WITH c AS (SELECT DISTINCT change_id, stage, {_TITLE} AS STATUS, CAST(substr(changed_at, 1, 10) AS DATE) AS d
           FROM dog_status_changes WHERE changed_at IS NOT NULL),
     o AS (SELECT *, CAST(date_trunc('month', d) AS DATE) AS MONTH FROM c WHERE stage = 'outcome'),
     m AS (SELECT o.MONTH, min(c.change_id) AS closed_by
           FROM (SELECT DISTINCT MONTH FROM o) o LEFT JOIN c ON c.d >= last_day(o.MONTH) + 30 GROUP BY 1)
SELECT MONTH, STATUS, count(*) FILTER (closed_by IS NULL OR change_id < closed_by) AS PUBLISHED,
       count(*) FILTER (change_id > closed_by) AS CORRECTIONS, closed_by IS NOT NULL AS CLOSED
FROM o JOIN m USING (MONTH) GROUP BY MONTH, STATUS, closed_by
"""
