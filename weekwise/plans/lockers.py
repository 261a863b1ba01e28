"""Parcel-locker reservations: cleaning, per-address counts, calendar views.

The raw export is cleaned once by :func:`locker_clean_cache` and stored as
Parquet; every other locker query reads that stored table.

Scale notes.  One locker holds about a tenth of all rows, so nothing here
partitions rows by locker or address: per-address and per-door counts are
map-side partial aggregates (a few rows per task and key), and the clean
table gets them back through a broadcast hash join of that small count table
(size checked first), which never moves the big table.  Calendar views
aggregate first and only then run windows, over (borough, day)-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import WEEKDAYS, iso_weekday, parse_wallclock, period_start
from weekwise.functions.numbers import pct, truncate_to_long
from weekwise.functions.text import before_first, last_token, recode
from weekwise.operators.frames import running_sum
from weekwise.operators.joins import checked_broadcast
from weekwise.operators.selection import normalize_selection
from weekwise.sources.cache import count_rows, materialize
from weekwise.sources.tables import read_table, spread_small_input, table_path

# Locker size codes and their labels; a missing size means Small.
SIZE_LABELS = {"S": "Small", "M": "Medium", "L": "Large", "XL": "Extra Large"}
# Declared display order of the size labels.
SIZE_ORDER = ["Small", "Medium", "Large", "Extra Large"]

CLEAN_COLUMNS = [
    "BOROUGH", "LOCKER_NAME", "ADDRESS", "LOCKER_SIZE", "LOCATION_TYPE", "DELIVERY_DATE",
    "LATITUDE", "LONGITUDE", "ZIP_CODE", "RENTAL_COUNT", "LOCKER_COUNT",
]


def clean_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning: typed delivery time, recoded size, address parts."""
    return raw.select(
        F.col("borough").alias("BOROUGH"),
        F.col("locker_name").alias("LOCKER_NAME"),
        before_first("address", ",").alias("ADDRESS"),
        F.coalesce(recode("locker_size", SIZE_LABELS), F.lit("Small")).alias("LOCKER_SIZE"),
        F.col("location_type").alias("LOCATION_TYPE"),
        parse_wallclock("delivery_date", "MM/dd/yyyy HH:mm").alias("DELIVERY_DATE"),
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        last_token("address", " ").alias("ZIP_CODE"),
        F.col("locker_box_door").alias("LOCKER_BOX_DOOR"),
    )


def with_address_counts(rows: DataFrame) -> DataFrame:
    """Add RENTAL_COUNT (rows per address) and LOCKER_COUNT (rows per address and door)."""
    per_door = rows.groupBy("ADDRESS", "LOCKER_BOX_DOOR").agg(F.count(F.lit(1)).alias("LOCKER_COUNT"))
    per_door = per_door.withColumn(
        "RENTAL_COUNT",
        F.when(F.col("ADDRESS").isNull(), F.lit(0)).otherwise(F.sum("LOCKER_COUNT").over(Window.partitionBy("ADDRESS"))).cast("bigint"),
    )
    counts = checked_broadcast(per_door.withColumnsRenamed({"ADDRESS": "_a", "LOCKER_BOX_DOOR": "_d"}))
    same_key = rows["ADDRESS"].eqNullSafe(F.col("_a")) & rows["LOCKER_BOX_DOOR"].eqNullSafe(F.col("_d"))
    return rows.join(counts, same_key, "left").select(*CLEAN_COLUMNS, "LOCKER_BOX_DOOR")


def stored_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table (clean columns plus the raw box door)."""
    seen = count_rows("locker_rentals")

    def build() -> DataFrame:
        raw = spread_small_input(read_table(spark, data_dir, "locker_rentals")).observe(seen, F.count(F.lit(1)).alias("rows"))
        return with_address_counts(clean_rows(raw))

    return materialize(
        spark, "locker_clean", build, inputs=[table_path(data_dir, "locker_rentals")],
        read_observation=seen,
    )


def locker_clean_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reservations with rental and door counts per address, stored once.

    The first call cleans the raw table and writes it as Parquet (atomically,
    with rows read and written logged); later calls on the same input read
    the stored table.
    """
    return stored_clean_table(spark, data_dir).select(*CLEAN_COLUMNS)


def dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_clean_table(spark, data_dir).where(F.col("DELIVERY_DATE").isNotNull())


def monthly_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per borough and calendar month."""
    return dated(spark, data_dir).groupBy("BOROUGH", period_start("DELIVERY_DATE", "month").alias("MONTH")).agg(
        F.count(F.lit(1)).alias("RENTALS")
    )


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per borough and size, with the size's display order and borough share."""
    counts = locker_clean_cache(spark, data_dir).groupBy("BOROUGH", "LOCKER_SIZE").agg(F.count(F.lit(1)).alias("RENTALS"))
    order = F.array_position(F.array(*[F.lit(s) for s in SIZE_ORDER]), F.col("LOCKER_SIZE")).cast("int")
    share = pct("RENTALS", F.sum("RENTALS").over(Window.partitionBy("BOROUGH")))
    return counts.select(
        "BOROUGH", "LOCKER_SIZE", F.when(order > 0, order).alias("SIZE_ORDER"), "RENTALS", share.alias("SHARE")
    )


def cumulative_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running rentals per borough."""
    daily = dated(spark, data_dir).groupBy("BOROUGH", F.to_date("DELIVERY_DATE").alias("DAY")).agg(
        F.count(F.lit(1)).alias("DAILY")
    )
    return running_sum(daily, ["BOROUGH"], "DAY", "DAILY")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals per calendar day of each weekday between the first and last delivery.

    One aggregate gives the span and the rentals of each weekday; the number
    of days of each weekday in the span follows arithmetically from the
    span's first day and length, so no calendar table is built.
    """
    days = dated(spark, data_dir).select(F.to_date("DELIVERY_DATE").alias("DAY"))
    per_day = days.groupBy("DAY").agg(F.count(F.lit(1)).alias("_n"))
    wd = iso_weekday("DAY")
    summary = per_day.agg(
        F.min("DAY").alias("_first"),
        F.max("DAY").alias("_last"),
        *[F.coalesce(F.sum(F.when(wd == i + 1, F.col("_n"))), F.lit(0)).alias(f"_r{i + 1}") for i in range(7)],
    )
    weekdays = F.inline(
        F.array(*[F.struct(F.lit(name).alias("WEEKDAY"), F.lit(i + 1).alias("WEEKDAY_NUM"), F.col(f"_r{i + 1}").alias("RENTALS"))
                  for i, name in enumerate(WEEKDAYS)])
    )
    total = F.datediff("_last", "_first") + 1
    offset = (F.col("WEEKDAY_NUM") - iso_weekday("_first") + 7) % 7
    n_days = (F.floor(total / 7) + F.when(offset < total % 7, 1).otherwise(0)).cast("bigint")
    out = summary.select("_first", "_last", weekdays)
    return out.select(
        "WEEKDAY", F.col("WEEKDAY_NUM").cast("int"), F.col("RENTALS").cast("bigint"), n_days.alias("DAYS")
    ).withColumn("MEAN_PER_DAY", F.try_divide(F.col("RENTALS").cast("double"), F.col("DAYS")))


def yearly_projection(spark: SparkSession, data_dir: str, base_year: int = 2024) -> DataFrame:
    """Yearly rentals plus a projected next year: c(b) + 0.5 x (c(b) - c(b-2))."""
    yearly = dated(spark, data_dir).groupBy(F.year("DELIVERY_DATE").alias("YEAR")).agg(F.count(F.lit(1)).alias("RENTALS"))

    def c(y: int):
        return F.coalesce(F.sum(F.when(F.col("YEAR") == y, F.col("RENTALS"))), F.lit(0))

    projected = yearly.agg(truncate_to_long(c(base_year) + 0.5 * (c(base_year) - c(base_year - 2))).alias("RENTALS")).select(
        F.lit(base_year + 1).cast("int").alias("YEAR"), F.lit(True).alias("PROJECTED"), "RENTALS"
    )
    actual = yearly.select(F.col("YEAR").cast("int"), F.lit(False).alias("PROJECTED"), F.col("RENTALS").cast("bigint"))
    return actual.unionByName(projected)


MAP_KEYS = ["BOROUGH", "LOCKER_NAME", "ADDRESS", "LOCATION_TYPE", "LATITUDE", "LONGITUDE", "ZIP_CODE"]


def map_by_address(spark: SparkSession, data_dir: str, boroughs: list[str] | None = None) -> DataFrame:
    """Rentals and distinct box doors per locker location, optionally for some boroughs."""
    rows = stored_clean_table(spark, data_dir)
    chosen = normalize_selection(boroughs)
    if chosen is not None:
        rows = rows.where(F.col("BOROUGH").isin(chosen))
    return rows.groupBy(*MAP_KEYS).agg(
        F.count(F.lit(1)).alias("RENTALS"), F.count_distinct("LOCKER_BOX_DOOR").alias("DOORS")
    )


def repeated_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservation ids exported more than once, with their number of copies (a load check)."""
    raw = read_table(spark, data_dir, "locker_rentals")
    copies = raw.groupBy(F.col("reservation_id").alias("RESERVATION_ID")).agg(F.count(F.lit(1)).alias("COPIES"))
    return copies.where(F.col("COPIES") > 1)


def distinct_doors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (locker, door) pairs per borough from a HyperLogLog++ sketch."""
    raw = read_table(spark, data_dir, "locker_rentals")
    return raw.groupBy(F.col("borough").alias("BOROUGH")).agg(
        F.approx_count_distinct(F.struct("locker_name", "locker_box_door"), rsd).alias("DOORS_EST")
    )


def box_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rentals of every box door against the busiest door of its locker; idle doors show 0.

    Rentals are counted per door and month first; a locker's months are then gathered from these counts.
    """
    locker, month = ["LOCKER_NAME", "ADDRESS"], period_start("DELIVERY_DATE", "month")
    rows = stored_clean_table(spark, data_dir).withColumnRenamed("LOCKER_BOX_DOOR", "DOOR")
    counts = rows.groupBy(*locker, "DOOR", month.alias("MONTH")).agg(F.count("*").alias("RENTALS"))
    used = F.when(F.col("MONTH").isNotNull(), F.struct("MONTH", "RENTALS"))
    doors = counts.groupBy(*locker, "DOOR").agg(F.map_from_entries(F.collect_list(used)).alias("_used"))
    months = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_used")).over(Window.partitionBy(*locker))))
    grid = doors.withColumn("_months", months).select(*locker, "DOOR", "_used", F.explode("_months").alias("MONTH"))
    rentals = grid.select(*locker, "DOOR", "MONTH", F.coalesce(F.col("_used")[F.col("MONTH")], F.lit(0)).alias("RENTALS"))
    busiest = F.max("RENTALS").over(Window.partitionBy(*locker, "MONTH"))
    return rentals.withColumn("PCT_OF_BUSIEST", F.col("RENTALS") * 100 / busiest)


# Reference SQL (DuckDB dialect).

LOCKER_CLEAN_SQL = """
SELECT borough AS BOROUGH, locker_name AS LOCKER_NAME, split_part(address, ',', 1) AS ADDRESS,
       CASE WHEN locker_size IS NULL OR locker_size = 'S' THEN 'Small' WHEN locker_size = 'M' THEN 'Medium'
            WHEN locker_size = 'L' THEN 'Large' WHEN locker_size = 'XL' THEN 'Extra Large' ELSE locker_size END AS LOCKER_SIZE,
       location_type AS LOCATION_TYPE, try_strptime(delivery_date, '%m/%d/%Y %H:%M') AS DELIVERY_DATE,
       latitude AS LATITUDE, longitude AS LONGITUDE, string_split(address, ' ')[-1] AS ZIP_CODE,
       CASE WHEN address IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY split_part(address, ',', 1)) END AS RENTAL_COUNT,
       count(*) OVER (PARTITION BY split_part(address, ',', 1), locker_box_door) AS LOCKER_COUNT
FROM locker_rentals
"""

_DATED = f"(SELECT * FROM ({LOCKER_CLEAN_SQL}) WHERE DELIVERY_DATE IS NOT NULL)"

MONTHLY_BY_BOROUGH_SQL = f"""
SELECT BOROUGH, date_trunc('month', DELIVERY_DATE)::DATE AS MONTH, count(*) AS RENTALS FROM {_DATED} GROUP BY 1, 2
"""

SIZE_HISTOGRAM_SQL = f"""
SELECT BOROUGH, LOCKER_SIZE,
       CASE LOCKER_SIZE WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Large' THEN 3 WHEN 'Extra Large' THEN 4 END AS SIZE_ORDER,
       count(*) AS RENTALS, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY BOROUGH) AS SHARE
FROM ({LOCKER_CLEAN_SQL}) GROUP BY 1, 2
"""

CUMULATIVE_TIMELINE_SQL = f"""
SELECT BOROUGH, DELIVERY_DATE::DATE AS DAY, count(*) AS DAILY,
       sum(count(*)) OVER (PARTITION BY BOROUGH ORDER BY DELIVERY_DATE::DATE ROWS UNBOUNDED PRECEDING) AS CUMULATIVE
FROM {_DATED} GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = f"""
WITH d AS (SELECT DELIVERY_DATE::DATE AS DAY FROM {_DATED}),
     cal AS (SELECT unnest(generate_series((SELECT min(DAY) FROM d), (SELECT max(DAY) FROM d), INTERVAL 1 DAY))::DATE AS DAY),
     w AS (SELECT isodow(DAY) AS n, count(*) AS days FROM cal GROUP BY 1),
     r AS (SELECT isodow(DAY) AS n, count(*) AS rentals FROM d GROUP BY 1)
SELECT CASE w.n WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
              WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS WEEKDAY,
       w.n::INT AS WEEKDAY_NUM, coalesce(r.rentals, 0) AS RENTALS, w.days AS DAYS,
       coalesce(r.rentals, 0) / w.days AS MEAN_PER_DAY
FROM w LEFT JOIN r USING (n)
"""

YEARLY_PROJECTION_SQL = f"""
WITH y AS (SELECT year(DELIVERY_DATE)::INT AS YEAR, count(*) AS RENTALS FROM {_DATED} GROUP BY 1)
SELECT YEAR, false AS PROJECTED, RENTALS FROM y
UNION ALL
SELECT 2025, true,
       CAST(trunc(coalesce((SELECT RENTALS FROM y WHERE YEAR = 2024), 0)
            + 0.5 * (coalesce((SELECT RENTALS FROM y WHERE YEAR = 2024), 0) - coalesce((SELECT RENTALS FROM y WHERE YEAR = 2022), 0))) AS BIGINT)
"""

MAP_BY_ADDRESS_SQL = f"""
SELECT borough AS BOROUGH, locker_name AS LOCKER_NAME, split_part(address, ',', 1) AS ADDRESS, location_type AS LOCATION_TYPE,
       latitude AS LATITUDE, longitude AS LONGITUDE, string_split(address, ' ')[-1] AS ZIP_CODE,
       count(*) AS RENTALS, count(DISTINCT locker_box_door) AS DOORS
FROM locker_rentals GROUP BY ALL
"""

STREAM_DAILY_COUNTS_SQL = """
SELECT borough AS BOROUGH, CAST(try_strptime(delivery_date, '%m/%d/%Y %H:%M') AS DATE) AS DAY, count(*) AS RENTALS
FROM locker_rentals WHERE try_strptime(delivery_date, '%m/%d/%Y %H:%M') IS NOT NULL GROUP BY 1, 2
"""

STREAM_DEDUPE_SQL = "SELECT DISTINCT * FROM locker_rentals"

STREAM_RUNNING_BY_LOCKER_SQL = "SELECT locker_name AS LOCKER_NAME, count(*) AS RENTALS FROM locker_rentals GROUP BY 1"

REPEATED_RESERVATIONS_SQL = """
SELECT reservation_id AS RESERVATION_ID, count(*) AS COPIES FROM locker_rentals GROUP BY 1 HAVING count(*) > 1
"""

BOX_UTILISATION_SQL = """
WITH r AS (SELECT locker_name AS LOCKER_NAME, split_part(address, ',', 1) AS ADDRESS, locker_box_door AS DOOR,
                  date_trunc('month', try_strptime(delivery_date, '%m/%d/%Y %H:%M'))::DATE AS MONTH FROM locker_rentals),
     d AS (SELECT DISTINCT LOCKER_NAME, ADDRESS, DOOR FROM r),
     m AS (SELECT DISTINCT LOCKER_NAME, ADDRESS, MONTH FROM r WHERE MONTH IS NOT NULL),
     g AS (SELECT d.LOCKER_NAME, d.ADDRESS, d.DOOR, m.MONTH FROM d JOIN m
           ON d.LOCKER_NAME IS NOT DISTINCT FROM m.LOCKER_NAME AND d.ADDRESS IS NOT DISTINCT FROM m.ADDRESS),
     n AS (SELECT LOCKER_NAME, ADDRESS, DOOR, MONTH, count(*) AS n FROM r GROUP BY ALL),
     x AS (SELECT g.*, coalesce(n.n, 0) AS RENTALS FROM g LEFT JOIN n
           ON g.LOCKER_NAME IS NOT DISTINCT FROM n.LOCKER_NAME AND g.ADDRESS IS NOT DISTINCT FROM n.ADDRESS
          AND g.DOOR IS NOT DISTINCT FROM n.DOOR AND g.MONTH = n.MONTH)
SELECT *, 100.0 * RENTALS / max(RENTALS) OVER (PARTITION BY LOCKER_NAME, ADDRESS, MONTH) AS PCT_OF_BUSIEST FROM x
"""
