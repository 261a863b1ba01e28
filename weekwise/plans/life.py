"""Life-expectancy series: the wide yearly export stored long, and its views.

:func:`life_expectancy_cache` unpivots one indicator's year columns
(y1960..y2023) into (area, year, value) rows and stores them once; all other
queries read the long table, so year ranges become row filters and per-area
figures become grouped aggregates or windows partitioned by area.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import decade_label
from weekwise.operators.joins import checked_broadcast
from weekwise.operators.quantiles import exact_median, five_number_summary
from weekwise.operators.ranking import sort_cols, top_and_bottom
from weekwise.operators.reshape import labelled_unpivot
from weekwise.operators.stats import linear_fit
from weekwise.sources.cache import count_rows, export_once, materialize
from weekwise.sources.tables import read_table, table_path, write_csv

DEFAULT_INDICATOR = "LE.TOT"
SERIES_COLUMNS = ["COUNTRY_CODE", "COUNTRY_NAME", "YEAR", "VALUE"]


def year_columns(df: DataFrame) -> list[tuple[int, str]]:
    """(year, column) for every 'yNNNN' column of the wide export, in year order."""
    found = [(int(m.group(1)), c) for c in df.columns if (m := re.fullmatch(r"y(\d{4})", c))]
    return sorted(found)


def long_series(wide: DataFrame, indicator: str) -> DataFrame:
    rows = wide.where(F.col("indicator_code") == F.lit(indicator))
    long = labelled_unpivot(
        rows.select("country_code", "country_name", *[c for _, c in year_columns(wide)]),
        ["country_code", "country_name"],
        year_columns(wide),
        "YEAR",
        "VALUE",
    )
    return long.select(
        F.col("country_code").alias("COUNTRY_CODE"), F.col("country_name").alias("COUNTRY_NAME"),
        F.col("YEAR").cast("int"), F.col("VALUE").cast("double"),
    )


def life_expectancy_cache(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """One indicator's yearly series per area, stored long once and reused."""
    seen = count_rows("life_expectancy")

    def build() -> DataFrame:
        wide = read_table(spark, data_dir, "life_expectancy").observe(seen, F.count(F.lit(1)).alias("rows"))
        return long_series(wide, indicator)

    return materialize(
        spark, "life_series", build, inputs=[table_path(data_dir, "life_expectancy")],
        params={"indicator": indicator}, read_observation=seen,
    ).select(*SERIES_COLUMNS)


def in_range(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.where(F.col("YEAR").between(first, last))


def normalised_series(
    spark: SparkSession, data_dir: str, first: int = 1960, last: int = 2023, areas: list[str] | None = None,
    indicator: str = DEFAULT_INDICATOR,
) -> DataFrame:
    """Value, difference to the first year of the range, and percent change from it."""
    rows = in_range(life_expectancy_cache(spark, data_dir, indicator), first, last)
    if areas:
        rows = rows.where(F.col("COUNTRY_CODE").isin(list(areas)))
    base = F.max(F.when(F.col("YEAR") == first, F.col("VALUE"))).over(Window.partitionBy("COUNTRY_CODE"))
    out = rows.withColumn("_base", base)
    return out.select(
        "COUNTRY_CODE", "COUNTRY_NAME", "YEAR", "VALUE",
        (F.col("VALUE") - F.col("_base")).alias("DIFF"),
        (F.try_divide(F.col("VALUE") * 100.0, F.col("_base")) - 100).alias("PCT"),
    )


def decade_distribution(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Box-plot figures of all non-null values per decade."""
    rows = life_expectancy_cache(spark, data_dir, indicator).where(F.col("VALUE").isNotNull())
    return five_number_summary(rows.withColumn("DECADE", decade_label("YEAR")), ["DECADE"], "VALUE")


def linear_trend(
    spark: SparkSession, data_dir: str, first: int = 1960, last: int = 2023, indicator: str = DEFAULT_INDICATOR
) -> DataFrame:
    """Least-squares line of value on year per area, with fit quality and standard errors."""
    rows = in_range(life_expectancy_cache(spark, data_dir, indicator), first, last)
    areas = rows.select("COUNTRY_CODE").distinct()
    fit = linear_fit(rows.where(F.col("VALUE").isNotNull()), ["COUNTRY_CODE"], "YEAR", "VALUE")
    out = areas.join(fit, "COUNTRY_CODE", "left")
    return out.select(
        "COUNTRY_CODE", F.coalesce("N", F.lit(0)).cast("bigint").alias("N"), "SLOPE", "INTERCEPT", "R", "R2", "STDERR",
        "INTERCEPT_STDERR", "FIT_MIN", "FIT_MAX",
    )


def area_gains(spark: SparkSession, data_dir: str, first: int, last: int, indicator: str) -> DataFrame:
    rows = in_range(life_expectancy_cache(spark, data_dir, indicator), first, last)
    per_area = rows.groupBy("COUNTRY_CODE").agg(
        F.first("COUNTRY_NAME").alias("COUNTRY_NAME"),
        F.avg("VALUE").alias("MEAN"),
        F.max(F.when(F.col("YEAR") == first, F.col("VALUE"))).alias("_v0"),
        F.max(F.when(F.col("YEAR") == last, F.col("VALUE"))).alias("_v1"),
    )
    gain = F.col("_v1") - F.col("_v0")
    return per_area.select(
        "COUNTRY_CODE", "COUNTRY_NAME", "MEAN", gain.alias("GAIN"), F.try_divide(gain * 100.0, F.col("_v0")).alias("PCT_GAIN")
    )


def mean_gain_top_bottom(
    spark: SparkSession, data_dir: str, first: int = 1960, last: int = 2023, measure: str = "GAIN", n: int = 10,
    indicator: str = DEFAULT_INDICATOR, csv_path: str | None = None,
) -> DataFrame:
    """Per-area mean, gain and percent gain; the n highest and n lowest by ``measure``.

    The per-area table is also written as CSV with a header: to ``csv_path``
    (which must not exist yet), or by default once per input version under the
    shared folder's ``exports``.
    """
    if measure not in ("MEAN", "GAIN", "PCT_GAIN"):
        raise ValueError("measure must be MEAN, GAIN or PCT_GAIN")
    gains = area_gains(spark, data_dir, first, last, indicator)
    if csv_path is None:
        export_once(spark, "life_gains", gains, inputs=[table_path(data_dir, "life_expectancy")],
                    params={"indicator": indicator, "first": first, "last": last})
    else:
        write_csv(gains, csv_path)
    ranked = gains.where(F.col(measure).isNotNull())
    out = top_and_bottom(ranked, [(measure, False), ("COUNTRY_CODE", True)], n, rank_from_each_end=True)
    return out.select("END", F.col("RANK").cast("int"), "COUNTRY_CODE", "COUNTRY_NAME", "MEAN", "GAIN", "PCT_GAIN")


def female_male_gap(spark: SparkSession, data_dir: str, female: str = "LE.FEM", male: str = "LE.MAL") -> DataFrame:
    """Yearly gap between the female and male series of each area (female minus male).

    Both series come from their stored long tables and meet in one join on
    (area, year); years where either value is missing are left out.
    """
    fem = life_expectancy_cache(spark, data_dir, female).where(F.col("VALUE").isNotNull())
    mal = life_expectancy_cache(spark, data_dir, male).where(F.col("VALUE").isNotNull())
    both = fem.select("COUNTRY_CODE", "COUNTRY_NAME", "YEAR", F.col("VALUE").alias("FEMALE")).join(
        mal.select("COUNTRY_CODE", "YEAR", F.col("VALUE").alias("MALE")), ["COUNTRY_CODE", "YEAR"], "inner"
    )
    return both.withColumn("GAP", F.col("FEMALE") - F.col("MALE")).select("COUNTRY_CODE", "COUNTRY_NAME", "YEAR", "FEMALE", "MALE", "GAP")


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = read_table(spark, data_dir, "country_codes").where(~F.col("is_aggregate"))
    return codes.select(F.col("country_code").alias("COUNTRY_CODE"), F.col("region").alias("REGION")).dropDuplicates(["COUNTRY_CODE"])


def regional_medians(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Exact median value per region and year across its countries."""
    rows = life_expectancy_cache(spark, data_dir, indicator).where(F.col("VALUE").isNotNull())
    countries = checked_broadcast(_countries(spark, data_dir).where(F.col("REGION").isNotNull()), max_rows=100_000)
    joined = rows.join(countries, "COUNTRY_CODE", "inner")
    out = exact_median(joined, ["REGION", "YEAR"], "VALUE", "MEDIAN", count_name="COUNTRIES")
    return out.select("REGION", "YEAR", "COUNTRIES", "MEDIAN")


def rank_series(spark: SparkSession, data_dir: str, indicator: str = DEFAULT_INDICATOR) -> DataFrame:
    """Each country's competition rank by value within every year (windows per year)."""
    rows = life_expectancy_cache(spark, data_dir, indicator).where(F.col("VALUE").isNotNull())
    countries = checked_broadcast(_countries(spark, data_dir).select("COUNTRY_CODE"), max_rows=100_000)
    kept = rows.join(countries, "COUNTRY_CODE", "left_semi")
    ranked = kept.withColumn("RANK", F.rank().over(Window.partitionBy("YEAR").orderBy(*sort_cols([("VALUE", False)]))))
    return ranked.select("COUNTRY_CODE", "YEAR", "VALUE", F.col("RANK").cast("bigint"))


def balanced_trend(
    spark: SparkSession, data_dir: str, first: int = 1960, last: int = 2023, max_missing: int = 1, indicator: str = DEFAULT_INDICATOR
) -> DataFrame:
    """Yearly mean over the countries that lack at most ``max_missing`` years, beside the mean over all countries.

    Series that start late would bend the plain mean.  Every year of the range has a row.
    """
    countries = read_table(spark, data_dir, "country_codes").where(~F.col("is_aggregate")).select(F.col("country_code").alias("COUNTRY_CODE"))
    rows = in_range(life_expectancy_cache(spark, data_dir, indicator), first, last).where(F.col("VALUE").isNotNull())
    rows = rows.join(countries, "COUNTRY_CODE", "left_semi").select("COUNTRY_CODE", "YEAR", "VALUE").distinct()
    complete = F.count("*").over(Window.partitionBy("COUNTRY_CODE")) >= last - first + 1 - max_missing
    kept = F.when(F.col("_complete"), F.col("VALUE"))
    means = rows.withColumn("_complete", complete).groupBy("YEAR").agg(
        F.count(kept).alias("COUNTRIES"), F.avg(kept).alias("MEAN"), F.count("VALUE").alias("ALL_COUNTRIES"), F.avg("VALUE").alias("ALL_MEAN")
    )
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("YEAR"))
    return years.join(means, "YEAR", "left").fillna(0, ["COUNTRIES", "ALL_COUNTRIES"])


# Reference SQL (DuckDB dialect).

LIFE_SERIES_SQL = """
SELECT country_code AS COUNTRY_CODE, country_name AS COUNTRY_NAME, CAST(substr(y, 2) AS INT) AS YEAR, CAST(v AS DOUBLE) AS VALUE
FROM (SELECT * FROM life_expectancy WHERE indicator_code = 'LE.TOT')
UNPIVOT INCLUDE NULLS (v FOR y IN (""" + ", ".join(f"y{y}" for y in range(1960, 2024)) + """))
"""

NORMALISED_SERIES_SQL = f"""
SELECT COUNTRY_CODE, COUNTRY_NAME, YEAR, VALUE, VALUE - base AS DIFF,
       CASE WHEN base = 0 THEN NULL ELSE 100 * VALUE / base - 100 END AS PCT
FROM (SELECT *, max(CASE WHEN YEAR = 1960 THEN VALUE END) OVER (PARTITION BY COUNTRY_CODE) AS base FROM ({LIFE_SERIES_SQL}))
"""

DECADE_DISTRIBUTION_SQL = f"""
SELECT CAST(YEAR // 10 * 10 AS VARCHAR) || 's' AS DECADE, count(*) AS N, min(VALUE) AS MIN, quantile_cont(VALUE, 0.25) AS Q1,
       median(VALUE) AS MEDIAN, quantile_cont(VALUE, 0.75) AS Q3, max(VALUE) AS MAX, avg(VALUE) AS MEAN
FROM ({LIFE_SERIES_SQL}) WHERE VALUE IS NOT NULL GROUP BY 1
"""

LINEAR_TREND_SQL = f"""
WITH p AS (SELECT COUNTRY_CODE, YEAR::DOUBLE AS x, VALUE AS y FROM ({LIFE_SERIES_SQL})),
     s AS (SELECT COUNTRY_CODE, count(y) AS N, regr_sxx(CASE WHEN y IS NOT NULL THEN y END, x) AS sxx,
                  regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(CASE WHEN y IS NOT NULL THEN x END) AS mx, avg(y) AS my,
                  min(CASE WHEN y IS NOT NULL THEN x END) AS x0, max(CASE WHEN y IS NOT NULL THEN x END) AS x1
           FROM p GROUP BY 1),
     f AS (SELECT *, CASE WHEN N >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
                     CASE WHEN N >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM s)
SELECT COUNTRY_CODE, N, slope AS SLOPE, my - slope * mx AS INTERCEPT, r AS R, r * r AS R2,
       CASE WHEN N >= 3 THEN sqrt(greatest(0, (1 - r * r) * syy / sxx / (N - 2))) END AS STDERR,
       CASE WHEN N >= 3 THEN sqrt(greatest(0, (1 - r * r) * syy / sxx / (N - 2))) * sqrt(sxx / N + mx * mx) END AS INTERCEPT_STDERR,
       slope * x0 + (my - slope * mx) AS FIT_MIN, slope * x1 + (my - slope * mx) AS FIT_MAX
FROM f
"""

MEAN_GAIN_TOP_BOTTOM_SQL = f"""
WITH g AS (SELECT COUNTRY_CODE, any_value(COUNTRY_NAME) AS COUNTRY_NAME, avg(VALUE) AS MEAN,
                  max(CASE WHEN YEAR = 2023 THEN VALUE END) - max(CASE WHEN YEAR = 1960 THEN VALUE END) AS GAIN,
                  100 * (max(CASE WHEN YEAR = 2023 THEN VALUE END) - max(CASE WHEN YEAR = 1960 THEN VALUE END))
                      / nullif(max(CASE WHEN YEAR = 1960 THEN VALUE END), 0) AS PCT_GAIN
           FROM ({LIFE_SERIES_SQL}) GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY GAIN DESC, COUNTRY_CODE) AS t,
                     row_number() OVER (ORDER BY GAIN ASC, COUNTRY_CODE DESC) AS b FROM g WHERE GAIN IS NOT NULL)
SELECT 'top' AS END, t::INT AS RANK, COUNTRY_CODE, COUNTRY_NAME, MEAN, GAIN, PCT_GAIN FROM r WHERE t <= 10
UNION ALL SELECT 'bottom', b::INT, COUNTRY_CODE, COUNTRY_NAME, MEAN, GAIN, PCT_GAIN FROM r WHERE b <= 10
"""

REGIONAL_MEDIANS_SQL = f"""
SELECT c.region AS REGION, s.YEAR, count(*) AS COUNTRIES, median(s.VALUE) AS MEDIAN
FROM ({LIFE_SERIES_SQL}) s JOIN country_codes c ON c.country_code = s.COUNTRY_CODE AND NOT c.is_aggregate
WHERE s.VALUE IS NOT NULL AND c.region IS NOT NULL GROUP BY 1, 2
"""

RANK_SERIES_SQL = f"""
SELECT s.COUNTRY_CODE, s.YEAR, s.VALUE, rank() OVER (PARTITION BY s.YEAR ORDER BY s.VALUE DESC) AS RANK
FROM ({LIFE_SERIES_SQL}) s JOIN country_codes c ON c.country_code = s.COUNTRY_CODE AND NOT c.is_aggregate
WHERE s.VALUE IS NOT NULL
"""

FEMALE_MALE_GAP_SQL = f"""
SELECT f.COUNTRY_CODE, f.COUNTRY_NAME, f.YEAR, f.VALUE AS FEMALE, m.VALUE AS MALE, f.VALUE - m.VALUE AS GAP
FROM ({LIFE_SERIES_SQL.replace("'LE.TOT'", "'LE.FEM'")}) f
JOIN ({LIFE_SERIES_SQL.replace("'LE.TOT'", "'LE.MAL'")}) m USING (COUNTRY_CODE, YEAR)
WHERE f.VALUE IS NOT NULL AND m.VALUE IS NOT NULL
"""

BALANCED_TREND_SQL = f"""
WITH r AS (SELECT DISTINCT COUNTRY_CODE, YEAR, VALUE FROM ({LIFE_SERIES_SQL}) WHERE VALUE IS NOT NULL AND YEAR BETWEEN 1960 AND 2023
             AND COUNTRY_CODE IN (SELECT country_code FROM country_codes WHERE NOT is_aggregate)),
     c AS (SELECT *, count(*) OVER (PARTITION BY COUNTRY_CODE) >= 63 AS complete FROM r)
SELECT y::INT AS YEAR, count(VALUE) FILTER (complete) AS COUNTRIES, avg(VALUE) FILTER (complete) AS MEAN,
       count(VALUE) AS ALL_COUNTRIES, avg(VALUE) AS ALL_MEAN
FROM range(1960, 2024) t(y) LEFT JOIN c ON YEAR = y GROUP BY 1
"""
