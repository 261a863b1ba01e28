"""Cyclist counters: daily passages per counter and city-wide views.

:func:`bike_clean_cache` turns the 15-minute counts into one row per counter
and day (a map-side partial aggregate shrinks the data ~100x before its
shuffle), adds each counter's mean position and total, attaches the counter
names from the small counter list (checked broadcast), and stores the result
once as Parquet.  All views read the stored daily table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import parse_date, period_start
from weekwise.operators.frames import attach_totals
from weekwise.operators.joins import checked_broadcast, unique_on
from weekwise.operators.quantiles import exact_quantiles
from weekwise.operators.ranking import rank_all
from weekwise.sources.cache import count_rows, materialize
from weekwise.sources.tables import read_table, spread_small_input, table_path

DAILY_COLUMNS = ["ID", "DATE", "LON", "LAT", "PASSAGES", "PASSAGES_BY_ID", "LOCATION_NAME", "NEARBY"]


def daily_counts(counts: DataFrame, counters: DataFrame) -> DataFrame:
    """One row per (counter, day) with passages, mean position, counter total and names."""
    rows = counts.where(F.col("id_compteur").isNotNull())
    daily = rows.groupBy(F.col("id_compteur").alias("ID"), parse_date("date", "MM/dd/yyyy").alias("DATE")).agg(
        F.sum("nb_passages").alias("_p"),
        F.sum("longitude").alias("_sx"),
        F.count("longitude").alias("_nx"),
        F.sum("latitude").alias("_sy"),
        F.count("latitude").alias("_ny"),
    )
    # the daily table has counters x days rows, so per-counter windows are cheap
    by_id = Window.partitionBy("ID")
    per_day = daily.select(
        "ID",
        "DATE",
        F.coalesce("_p", F.lit(0)).alias("PASSAGES"),
        (F.sum("_sx").over(by_id) / F.sum("_nx").over(by_id)).alias("LON"),
        (F.sum("_sy").over(by_id) / F.sum("_ny").over(by_id)).alias("LAT"),
        F.coalesce(F.sum("_p").over(by_id), F.lit(0)).alias("PASSAGES_BY_ID"),
    )
    names = unique_on(counters.select(F.col("id").alias("ID"), F.col("location_name").alias("LOCATION_NAME"), F.col("nearby").alias("NEARBY")), ["ID"])
    out = per_day.join(checked_broadcast(names, max_rows=1_000_000), "ID", "left")
    return out.select(*DAILY_COLUMNS)


def bike_clean_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily passages per counter with position, total and names; stored once."""
    seen = count_rows("bike_counts")

    def build() -> DataFrame:
        counts = spread_small_input(read_table(spark, data_dir, "bike_counts")).observe(seen, F.count(F.lit(1)).alias("rows"))
        return daily_counts(counts, read_table(spark, data_dir, "bike_counters"))

    inputs = [table_path(data_dir, "bike_counts"), table_path(data_dir, "bike_counters")]
    return materialize(spark, "bike_daily", build, inputs=inputs, read_observation=seen).select(
        *DAILY_COLUMNS
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide passages per day and the number of counters reporting."""
    return bike_clean_cache(spark, data_dir).groupBy("DATE").agg(
        F.sum("PASSAGES").alias("PASSAGES"), F.count_distinct("ID").alias("COUNTERS")
    )


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total passages per counter with position and name, busiest first."""
    per_id = bike_clean_cache(spark, data_dir).groupBy("ID").agg(
        F.first("PASSAGES_BY_ID").alias("PASSAGES_BY_ID"),
        F.first("LON").alias("LON"),
        F.first("LAT").alias("LAT"),
        F.first("LOCATION_NAME").alias("LOCATION_NAME"),
    )
    ranked = rank_all(per_id, [("PASSAGES_BY_ID", False), ("ID", True)])
    return ranked.select("ID", F.col("RANK").cast("bigint"), "PASSAGES_BY_ID", "LON", "LAT", "LOCATION_NAME")


def counter_lookup(spark: SparkSession, data_dir: str, counter_id: int = 100000000) -> DataFrame:
    """Details of one counter; no row when it has no counts."""
    rows = bike_clean_cache(spark, data_dir).where(F.col("ID") == F.lit(counter_id))
    return rows.groupBy("ID").agg(
        F.count(F.lit(1)).alias("DAYS"),
        F.first("PASSAGES_BY_ID").alias("PASSAGES_BY_ID"),
        F.first("LON").alias("LON"),
        F.first("LAT").alias("LAT"),
        F.first("LOCATION_NAME").alias("LOCATION_NAME"),
        F.first("NEARBY").alias("NEARBY"),
    )


def map_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median latitude and longitude of the daily counter rows."""
    rows = bike_clean_cache(spark, data_dir)
    lat = exact_quantiles(rows, [], "LAT", {"MEDIAN_LAT": 0.5}, None)
    lon = exact_quantiles(rows, [], "LON", {"MEDIAN_LON": 0.5}, None)
    return attach_totals(lat, lon)


def period_mean(spark: SparkSession, data_dir: str, period: str = "week") -> DataFrame:
    """Mean daily passages per calendar week (Monday start), month or year."""
    days = bike_clean_cache(spark, data_dir).groupBy("DATE").agg(F.sum("PASSAGES").alias("_day"))
    out = days.groupBy(period_start("DATE", period).alias("PERIOD_START")).agg(
        F.count(F.lit(1)).alias("DAYS"), F.sum("_day").alias("TOTAL")
    )
    return out.withColumn("MEAN_DAILY", F.col("TOTAL") / F.col("DAYS"))


# Reference SQL (DuckDB dialect).

BIKE_DAILY_SQL = """
WITH r AS (SELECT * FROM bike_counts WHERE id_compteur IS NOT NULL),
     p AS (SELECT id_compteur AS ID, avg(longitude) AS LON, avg(latitude) AS LAT, coalesce(sum(nb_passages), 0) AS PASSAGES_BY_ID
           FROM r GROUP BY 1),
     d AS (SELECT id_compteur AS ID, CAST(strptime(date, '%m/%d/%Y') AS DATE) AS DATE, coalesce(sum(nb_passages), 0) AS PASSAGES
           FROM r GROUP BY 1, 2)
SELECT d.ID, d.DATE, p.LON, p.LAT, d.PASSAGES, p.PASSAGES_BY_ID, c.location_name AS LOCATION_NAME, c.nearby AS NEARBY
FROM d JOIN p USING (ID) LEFT JOIN bike_counters c ON c.id = d.ID
"""

DAILY_TOTALS_SQL = f"SELECT DATE, sum(PASSAGES) AS PASSAGES, count(DISTINCT ID) AS COUNTERS FROM ({BIKE_DAILY_SQL}) GROUP BY 1"

COUNTER_TOTALS_SQL = f"""
SELECT ID, row_number() OVER (ORDER BY PASSAGES_BY_ID DESC, ID) AS RANK, PASSAGES_BY_ID, LON, LAT, LOCATION_NAME
FROM (SELECT DISTINCT ID, PASSAGES_BY_ID, LON, LAT, LOCATION_NAME FROM ({BIKE_DAILY_SQL}))
"""

COUNTER_LOOKUP_SQL = f"""
SELECT ID, count(*) AS DAYS, any_value(PASSAGES_BY_ID) AS PASSAGES_BY_ID, any_value(LON) AS LON, any_value(LAT) AS LAT,
       any_value(LOCATION_NAME) AS LOCATION_NAME, any_value(NEARBY) AS NEARBY
FROM ({BIKE_DAILY_SQL}) WHERE ID = 100000000 GROUP BY 1
"""

MAP_CENTRE_SQL = f"SELECT median(LAT) AS MEDIAN_LAT, median(LON) AS MEDIAN_LON FROM ({BIKE_DAILY_SQL})"

PERIOD_MEAN_SQL = f"""
WITH d AS (SELECT DATE, sum(PASSAGES) AS p FROM ({BIKE_DAILY_SQL}) GROUP BY 1)
SELECT date_trunc('week', DATE)::DATE AS PERIOD_START, count(*) AS DAYS, sum(p) AS TOTAL, sum(p) / count(*) AS MEAN_DAILY
FROM d GROUP BY 1
"""

STREAM_HOURLY_TOTALS_SQL = """
SELECT id_compteur AS ID, strptime(date || ' ' || substr(heure, 1, 2), '%m/%d/%Y %H') AS HOUR_START,
       coalesce(sum(nb_passages), 0) AS PASSAGES
FROM bike_counts WHERE id_compteur IS NOT NULL GROUP BY 1, 2
"""
