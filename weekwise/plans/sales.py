"""Online-store order lines: typed lines, monthly and running sales, shares.

Every query starts from :func:`sales_clean` (one typed row per raw line) and
is a single DataFrame plan.  The country code list is a fixed-size dimension
joined with a checked broadcast, so the large order table is never shuffled
for the enrichment; monthly and yearly aggregates use map-side partial
aggregation before their shuffle, and running sums are windows over the
(small) aggregated series partitioned by country or segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import month_abbr, parse_date, parse_wallclock, period_start
from weekwise.functions.numbers import pct, sum_or_zero
from weekwise.functions.text import before_first, parse_number
from weekwise.operators.frames import above_mean, attach_totals, running_sum
from weekwise.operators.joins import join_dimension, unique_on
from weekwise.operators.quantiles import exact_median
from weekwise.operators.ranking import sort_cols, top_k, top_n_per_group
from weekwise.operators.reshape import pivot
from weekwise.operators.stats import equal_width_histogram
from weekwise.sources.tables import read_csv_after_preamble, read_table

DEFAULT_YEARS = (2021, 2022, 2023, 2024)
# Columns of an order export; dates and amounts are text there.
EXPORT_COLUMNS = """row_id bigint, order_id string, order_date string, country string, segment string, category string,
    sub_category string, product_name string, sales string, quantity bigint, discount double, profit double"""


def country_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """country_name -> country_code, one code per name (smallest if repeated)."""
    codes = read_table(spark, data_dir, "country_codes").select(
        F.col("country_name").alias("COUNTRY"), F.col("country_code").alias("ISO_3")
    )
    return unique_on(codes.where(F.col("COUNTRY").isNotNull()), ["COUNTRY"])


def clean_order_lines(orders: DataFrame) -> DataFrame:
    """Typed columns of raw order lines (no join)."""
    return orders.select(
        F.col("row_id").alias("ROW_ID"),
        F.col("order_id").alias("ORDER_ID"),
        parse_date(before_first("order_date", " "), "M/d/yyyy").alias("DATE"),
        parse_number("sales", strip=",").alias("SALES"),
        F.col("country").alias("COUNTRY"),
        F.col("segment").alias("SEGMENT"),
    )


def load_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed order lines from CSV exports, each with a title line above its header.

    Every line of the exports gives one row, repeated ones included.  An
    unreadable cell is null, as is an empty one; other text stays as written.
    """
    lines = read_csv_after_preamble(spark, path, EXPORT_COLUMNS, skip_lines=1)
    typed = {"order_date": parse_wallclock("order_date", "M/d/yyyy H:mm"), "sales": parse_number("sales", strip=",")}
    texts = {name: F.nullif(F.col(name), F.lit("")) for name, kind in lines.dtypes if kind == "string" and name not in typed}
    return lines.withColumns(texts | typed)


def enrich_with_codes(lines: DataFrame, codes: DataFrame) -> DataFrame:
    out = join_dimension(lines, codes, "COUNTRY", "left", max_rows=100_000)
    return out.select("ROW_ID", "ORDER_ID", "DATE", "SALES", "COUNTRY", "SEGMENT", "ISO_3")


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per order line: day, numeric sales, country and its code.

    Sales text loses its thousands commas; empty or unreadable amounts and
    dates become null.  Repeated lines are kept.
    """
    orders = read_table(spark, data_dir, "store_orders")
    return enrich_with_codes(clean_order_lines(orders), country_code_lookup(spark, data_dir))


def dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_clean(spark, data_dir).where(F.col("DATE").isNotNull())


def monthly_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals and whether each month is above the mean month."""
    monthly = (
        dated_lines(spark, data_dir)
        .groupBy(period_start("DATE", "month").alias("MONTH"))
        .agg(sum_or_zero("SALES").cast("double").alias("SALES"))
    )
    # one row per month: the whole series fits one window partition
    return above_mean(monthly, "SALES").select("MONTH", "SALES", "MEAN", "ABOVE_MEAN")


def _cumulative(lines: DataFrame, series: list[str]) -> DataFrame:
    monthly = lines.groupBy(*series, period_start("DATE", "month").alias("MONTH")).agg(
        sum_or_zero("SALES").cast("double").alias("MONTH_SALES")
    )
    return running_sum(monthly, series, "MONTH", "MONTH_SALES")


def cumulative_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and running sales per country, with the country's code."""
    out = _cumulative(dated_lines(spark, data_dir), ["COUNTRY", "ISO_3"])
    return out.select("COUNTRY", "ISO_3", "MONTH", "MONTH_SALES", "CUMULATIVE")


def cumulative_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and running sales per customer segment."""
    return _cumulative(dated_lines(spark, data_dir), ["SEGMENT"]).select("SEGMENT", "MONTH", "MONTH_SALES", "CUMULATIVE")


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, distinct orders and lines per country, for a map."""
    return (
        dated_lines(spark, data_dir)
        .groupBy("COUNTRY", "ISO_3")
        .agg(
            sum_or_zero("SALES").cast("double").alias("SALES"),
            F.count_distinct("ORDER_ID").alias("ORDERS"),
            F.count(F.lit(1)).alias("LINES"),
        )
        .select("COUNTRY", "ISO_3", "SALES", "ORDERS", "LINES")
    )


def country_share_by_year(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Each country's share of its year's sales, completeness and top-5 flag.

    Shares use a window per year over the aggregated (year, country) table;
    the number of years is a global aggregate attached as one row, and the
    top countries come from a take-ordered plan over per-country totals.
    """
    yearly = dated_lines(spark, data_dir).groupBy(F.year("DATE").alias("YEAR"), "COUNTRY").agg(
        sum_or_zero("SALES").cast("double").alias("SALES")
    )
    per_country = yearly.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("_years"), F.sum("SALES").alias("_total"))
    years = yearly.agg(F.count_distinct("YEAR").alias("_all_years"))
    leaders = top_k(per_country, sort_cols([("_total", False), ("COUNTRY", True)]), top, rank_name=None).select(
        "COUNTRY", F.lit(True).alias("TOP5")
    )
    flags = attach_totals(per_country, years).select("COUNTRY", (F.col("_years") == F.col("_all_years")).alias("COMPLETE"))
    out = (
        yearly.withColumn("PCT_OF_YEAR", pct("SALES", F.sum("SALES").over(Window.partitionBy("YEAR"))))
        .join(flags, "COUNTRY", "left")
        .join(F.broadcast(leaders), "COUNTRY", "left")
    )
    return out.select("YEAR", "COUNTRY", "SALES", "PCT_OF_YEAR", "COMPLETE", F.coalesce("TOP5", F.lit(False)).alias("TOP5"))


def sales_histogram(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 2000.0, n: int = 20) -> DataFrame:
    """Order lines per equal-width sales bin (with under- and overflow bins)."""
    return equal_width_histogram(sales_clean(spark, data_dir), "SALES", lo, hi, n)


def median_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median line sales and the number of priced lines per country."""
    lines = dated_lines(spark, data_dir)
    counts = lines.groupBy("COUNTRY").agg(F.count("SALES").alias("LINES"))
    medians = exact_median(lines, ["COUNTRY"], "SALES", "MEDIAN_SALES")
    return counts.join(medians, "COUNTRY", "left").select("COUNTRY", "LINES", "MEDIAN_SALES")


def month_year_pivot(spark: SparkSession, data_dir: str, country: str | None = None, years=DEFAULT_YEARS) -> DataFrame:
    """Seasonal table: one row per calendar month, one sales column per year."""
    lines = dated_lines(spark, data_dir)
    if country is not None:
        lines = lines.where(F.col("COUNTRY") == country)
    lines = lines.select(F.month("DATE").alias("MONTH"), F.year("DATE").alias("_year"), "SALES")
    table = pivot(
        lines, ["MONTH"], "_year", list(years), sum_or_zero("SALES").cast("double"), names=lambda y: f"Y{y}"
    )
    return table.select("MONTH", month_abbr("MONTH").alias("MONTH_NAME"), *[f"Y{y}" for y in years])


SEGMENTS = ["Consumer", "Corporate", "Home Office"]


def segment_country_grid(spark: SparkSession, data_dir: str, segments: list[str] = SEGMENTS) -> DataFrame:
    """Sales grid: one row per country, one column per customer segment (null when none)."""
    lines = dated_lines(spark, data_dir)
    table = pivot(lines, ["COUNTRY"], "SEGMENT", list(segments), F.sum("SALES"), names=lambda s: s.upper().replace(" ", "_"))
    return table.select("COUNTRY", *[s.upper().replace(" ", "_") for s in segments])


def top_products_per_subcategory(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n best-selling products of every sub-category (ties by product name).

    Product totals are partial aggregates; the per-sub-category limit runs
    before the shuffle, so a sub-category with most of the lines costs no more
    than the others.
    """
    orders = read_table(spark, data_dir, "store_orders")
    lines = orders.select("sub_category", "product_name", parse_number("sales", strip=",").alias("SALES"))
    totals = lines.groupBy(F.col("sub_category").alias("SUB_CATEGORY"), F.col("product_name").alias("PRODUCT")).agg(
        sum_or_zero("SALES").cast("double").alias("SALES")
    )
    order = [F.col("SALES").desc(), F.col("PRODUCT").asc_nulls_last()]
    top = top_n_per_group(totals, ["SUB_CATEGORY"], order, n)
    return top.select("SUB_CATEGORY", F.col("RANK").cast("int"), "PRODUCT", "SALES")


def weekly_running_mean(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Weekly sales per segment with the mean of the last ``weeks`` weeks having sales.

    The window runs over the weekly series of each segment (a few hundred rows
    per segment), partitioned by segment.
    """
    weekly = dated_lines(spark, data_dir).groupBy("SEGMENT", period_start("DATE", "week").alias("WEEK")).agg(
        sum_or_zero("SALES").cast("double").alias("SALES")
    )
    w = Window.partitionBy("SEGMENT").orderBy("WEEK").rowsBetween(-(weeks - 1), Window.currentRow)
    return weekly.withColumn("RUNNING_MEAN", F.avg("SALES").over(w))


# Reference SQL (DuckDB dialect) stating what the queries above return.

SALES_CLEAN_SQL = """
SELECT s.row_id AS ROW_ID, s.order_id AS ORDER_ID,
       CAST(try_strptime(split_part(s.order_date, ' ', 1), '%m/%d/%Y') AS DATE) AS DATE,
       TRY_CAST(NULLIF(replace(s.sales, ',', ''), '') AS DOUBLE) AS SALES,
       s.country AS COUNTRY, s.segment AS SEGMENT, c.code AS ISO_3
FROM store_orders s
LEFT JOIN (SELECT country_name, min(country_code) AS code FROM country_codes GROUP BY 1) c
       ON s.country = c.country_name
"""

_LINES = f"(SELECT * FROM ({SALES_CLEAN_SQL}) WHERE DATE IS NOT NULL)"

MONTHLY_VS_MEAN_SQL = f"""
WITH m AS (SELECT date_trunc('month', DATE)::DATE AS MONTH, coalesce(sum(SALES), 0)::DOUBLE AS SALES
           FROM {_LINES} GROUP BY 1)
SELECT MONTH, SALES, avg(SALES) OVER () AS MEAN, SALES > avg(SALES) OVER () AS ABOVE_MEAN FROM m
"""

CUMULATIVE_BY_COUNTRY_SQL = f"""
WITH m AS (SELECT COUNTRY, ISO_3, date_trunc('month', DATE)::DATE AS MONTH,
                  coalesce(sum(SALES), 0)::DOUBLE AS MONTH_SALES
           FROM {_LINES} GROUP BY 1, 2, 3)
SELECT COUNTRY, ISO_3, MONTH, MONTH_SALES,
       sum(MONTH_SALES) OVER (PARTITION BY COUNTRY ORDER BY MONTH ROWS UNBOUNDED PRECEDING) AS CUMULATIVE
FROM m
"""

CUMULATIVE_BY_SEGMENT_SQL = f"""
WITH m AS (SELECT SEGMENT, date_trunc('month', DATE)::DATE AS MONTH, coalesce(sum(SALES), 0)::DOUBLE AS MONTH_SALES
           FROM {_LINES} GROUP BY 1, 2)
SELECT SEGMENT, MONTH, MONTH_SALES,
       sum(MONTH_SALES) OVER (PARTITION BY SEGMENT ORDER BY MONTH ROWS UNBOUNDED PRECEDING) AS CUMULATIVE
FROM m
"""

COUNTRY_TOTALS_SQL = f"""
SELECT COUNTRY, ISO_3, coalesce(sum(SALES), 0)::DOUBLE AS SALES, count(DISTINCT ORDER_ID) AS ORDERS, count(*) AS LINES
FROM {_LINES} GROUP BY 1, 2
"""

COUNTRY_SHARE_BY_YEAR_SQL = f"""
WITH y AS (SELECT year(DATE)::INT AS YEAR, COUNTRY, coalesce(sum(SALES), 0)::DOUBLE AS SALES FROM {_LINES} GROUP BY 1, 2),
     t AS (SELECT COUNTRY, sum(SALES) AS tot, count(*) AS years FROM y GROUP BY 1),
     r AS (SELECT COUNTRY, row_number() OVER (ORDER BY tot DESC, COUNTRY) AS rk, years FROM t)
SELECT y.YEAR, y.COUNTRY, y.SALES, 100.0 * y.SALES / sum(y.SALES) OVER (PARTITION BY y.YEAR) AS PCT_OF_YEAR,
       r.years = (SELECT count(DISTINCT YEAR) FROM y) AS COMPLETE, r.rk <= 5 AS TOP5
FROM y JOIN r USING (COUNTRY)
"""

SALES_HISTOGRAM_SQL = f"""
WITH s AS (SELECT SALES FROM ({SALES_CLEAN_SQL}) WHERE SALES IS NOT NULL),
     b AS (SELECT CASE WHEN SALES < 0 THEN 0 WHEN SALES >= 2000 THEN 21
                       ELSE least(CAST(floor(20 * SALES / 2000.0) AS INT) + 1, 20) END AS BIN FROM s)
SELECT BIN::INT AS BIN,
       CASE WHEN BIN = 0 THEN NULL ELSE (BIN - 1) * 100.0 END AS BIN_LO,
       CASE WHEN BIN = 21 THEN NULL ELSE BIN * 100.0 END AS BIN_HI,
       count(*) AS LINES
FROM b GROUP BY BIN
"""

MEDIAN_BY_COUNTRY_SQL = f"""
SELECT COUNTRY, count(SALES) AS LINES, median(SALES) AS MEDIAN_SALES FROM {_LINES} GROUP BY 1
"""

MONTH_YEAR_PIVOT_SQL = f"""
SELECT month(DATE)::INT AS MONTH, strftime(min(DATE), '%b') AS MONTH_NAME,
       CASE WHEN count(*) FILTER (WHERE year(DATE) = 2021) > 0 THEN coalesce(sum(SALES) FILTER (WHERE year(DATE) = 2021), 0) END AS Y2021,
       CASE WHEN count(*) FILTER (WHERE year(DATE) = 2022) > 0 THEN coalesce(sum(SALES) FILTER (WHERE year(DATE) = 2022), 0) END AS Y2022,
       CASE WHEN count(*) FILTER (WHERE year(DATE) = 2023) > 0 THEN coalesce(sum(SALES) FILTER (WHERE year(DATE) = 2023), 0) END AS Y2023,
       CASE WHEN count(*) FILTER (WHERE year(DATE) = 2024) > 0 THEN coalesce(sum(SALES) FILTER (WHERE year(DATE) = 2024), 0) END AS Y2024
FROM {_LINES} GROUP BY 1
"""

SEGMENT_COUNTRY_GRID_SQL = f"""
SELECT COUNTRY, sum(SALES) FILTER (WHERE SEGMENT = 'Consumer') AS CONSUMER,
       sum(SALES) FILTER (WHERE SEGMENT = 'Corporate') AS CORPORATE,
       sum(SALES) FILTER (WHERE SEGMENT = 'Home Office') AS HOME_OFFICE
FROM {_LINES} GROUP BY 1
"""

TOP_PRODUCTS_PER_SUBCATEGORY_SQL = """
WITH t AS (SELECT sub_category AS SUB_CATEGORY, product_name AS PRODUCT,
                  coalesce(sum(TRY_CAST(NULLIF(replace(sales, ',', ''), '') AS DOUBLE)), 0) AS SALES
           FROM store_orders GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY SUB_CATEGORY ORDER BY SALES DESC, PRODUCT NULLS LAST) AS RANK FROM t)
SELECT SUB_CATEGORY, RANK::INT AS RANK, PRODUCT, SALES FROM r WHERE RANK <= 3
"""

WEEKLY_RUNNING_MEAN_SQL = f"""
WITH w AS (SELECT SEGMENT, date_trunc('week', DATE)::DATE AS WEEK, coalesce(sum(SALES), 0)::DOUBLE AS SALES FROM {_LINES} GROUP BY 1, 2)
SELECT SEGMENT, WEEK, SALES, avg(SALES) OVER (PARTITION BY SEGMENT ORDER BY WEEK ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS RUNNING_MEAN
FROM w
"""
