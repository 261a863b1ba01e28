"""Table-level checks: null profiles, numeric summaries, key differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.text import strip_whitespace
from weekwise.operators.profile import describe_numeric, null_profile
from weekwise.sources.tables import read_table

# Input tables a profile can be asked for.
PROFILE_TABLES = [
    "locker_rentals", "port_crossings", "dog_listings", "bike_counts", "survey_responses",
    "store_orders", "athlete_seasons", "grocery_products",
]


def _table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table not in PROFILE_TABLES:
        raise ValueError(f"table must be one of {PROFILE_TABLES}")
    return read_table(spark, data_dir, table)


def table_null_profile(spark: SparkSession, data_dir: str, table: str = "dog_listings") -> DataFrame:
    """Null count and percent for every column of a table (one aggregate)."""
    return null_profile(_table(spark, data_dir, table))


def table_describe(spark: SparkSession, data_dir: str, table: str = "grocery_products") -> DataFrame:
    """Count, nulls, mean, sample deviation and exact quartiles of every numeric column."""
    return describe_numeric(_table(spark, data_dir, table))


def country_key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names used by orders or survey answers but missing from the code list, and listed names never used.

    Each side is reduced to its distinct names first, so the anti joins run
    on name sets, not on the order or survey rows.
    """
    listed = (
        read_table(spark, data_dir, "country_codes")
        .where(~F.col("is_aggregate") & F.col("country_name").isNotNull())
        .select(F.col("country_name").alias("COUNTRY"))
        .distinct()
    )
    sources = {
        "orders": read_table(spark, data_dir, "store_orders").select(F.col("country").alias("COUNTRY")),
        "survey": read_table(spark, data_dir, "survey_responses").select(F.col("q01_country").alias("COUNTRY")),
    }
    parts = []
    for name, rows in sources.items():
        used = rows.where(F.col("COUNTRY").isNotNull()).distinct()
        missing = used.join(listed, "COUNTRY", "left_anti").select(F.lit(name).alias("SOURCE"), "COUNTRY", F.lit("missing").alias("SIDE"))
        unused = listed.join(used, "COUNTRY", "left_anti").select(F.lit(name).alias("SOURCE"), "COUNTRY", F.lit("unused").alias("SIDE"))
        parts += [missing, unused]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names that miss the code list only by case or white space, with the listed country meant."""

    def folded(name: str) -> Column:
        return F.lower(F.regexp_replace(strip_whitespace(name), r"\s+", " "))

    codes = read_table(spark, data_dir, "country_codes").where(~F.col("is_aggregate") & F.col("country_name").isNotNull())
    listed = codes.select(F.col("country_code").alias("COUNTRY_CODE"), F.col("country_name").alias("LISTED_NAME")).distinct()
    orders = read_table(spark, data_dir, "store_orders").select(F.lit("orders").alias("SOURCE"), F.col("country").alias("COUNTRY"))
    answers = read_table(spark, data_dir, "survey_responses").select(F.lit("survey").alias("SOURCE"), F.col("q01_country").alias("COUNTRY"))
    names = orders.unionByName(answers).where("COUNTRY IS NOT NULL").groupBy("SOURCE", "COUNTRY").agg(F.count("*").alias("ROWS"))
    unlisted = names.join(listed, F.col("COUNTRY") == F.col("LISTED_NAME"), "left_anti")
    near = unlisted.withColumn("_key", folded("COUNTRY")).join(listed.withColumn("_key", folded("LISTED_NAME")), "_key")
    return near.select("SOURCE", "COUNTRY", "COUNTRY_CODE", "LISTED_NAME", "ROWS")


# Reference SQL (DuckDB dialect).

_DOG_COLUMNS = ['id', 'org_id', 'name', 'breed_primary', 'breed_mixed', 'age', 'sex', 'size', 'fixed', 'house_trained', 'shots_current', 'posted', 'contact_city', 'contact_state', 'contact_zip']
_GROCERY_NUMERIC = ['product_id', 'price', 'calories', 'total_fat', 'saturated_fat', 'cholesterol', 'sodium', 'carbohydrate', 'fiber', 'sugars', 'protein', 'vitamin_c', 'calcium', 'iron']

COUNTRY_KEY_DIFFERENCES_SQL = """
WITH l AS (SELECT DISTINCT country_name AS c FROM country_codes WHERE NOT is_aggregate AND country_name IS NOT NULL),
     o AS (SELECT DISTINCT country AS c FROM store_orders WHERE country IS NOT NULL),
     s AS (SELECT DISTINCT q01_country AS c FROM survey_responses WHERE q01_country IS NOT NULL)
SELECT 'orders' AS SOURCE, c AS COUNTRY, 'missing' AS SIDE FROM o WHERE c NOT IN (SELECT c FROM l)
UNION ALL SELECT 'orders', c, 'unused' FROM l WHERE c NOT IN (SELECT c FROM o)
UNION ALL SELECT 'survey', c, 'missing' FROM s WHERE c NOT IN (SELECT c FROM l)
UNION ALL SELECT 'survey', c, 'unused' FROM l WHERE c NOT IN (SELECT c FROM s)
"""

NULL_PROFILE_DOGS_SQL = """
SELECT c AS "COLUMN", n AS NULLS, round(100.0 * n / (SELECT count(*) FROM dog_listings), 2) AS PCT
FROM (SELECT """ + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _DOG_COLUMNS) + """ FROM dog_listings)
UNPIVOT INCLUDE NULLS (n FOR c IN (""" + ", ".join(_DOG_COLUMNS) + """))
"""

DESCRIBE_GROCERY_SQL = """
WITH c AS (SELECT * FROM (SELECT """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _GROCERY_NUMERIC) + """ FROM grocery_products)
           UNPIVOT INCLUDE NULLS (v FOR col IN (""" + ", ".join(_GROCERY_NUMERIC) + """)))
SELECT col AS "COLUMN", count(v) AS COUNT, count(*) - count(v) AS NULL_COUNT, avg(v) AS MEAN,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS STD, min(v) AS MIN, quantile_cont(v, 0.25) AS Q25,
       median(v) AS MEDIAN, quantile_cont(v, 0.75) AS Q75, max(v) AS MAX
FROM c GROUP BY 1
"""

COUNTRY_NEAR_MATCHES_SQL = r"""
WITH l AS (SELECT DISTINCT country_code, country_name FROM country_codes WHERE NOT is_aggregate AND country_name IS NOT NULL),
     u AS (SELECT 'orders' AS SOURCE, country AS COUNTRY FROM store_orders UNION ALL SELECT 'survey', q01_country FROM survey_responses),
     n AS (SELECT SOURCE, COUNTRY, count(*) AS ROWS FROM u WHERE COUNTRY IS NOT NULL GROUP BY 1, 2)
SELECT SOURCE, COUNTRY, country_code AS COUNTRY_CODE, country_name AS LISTED_NAME, ROWS FROM n JOIN l
  ON lower(trim(regexp_replace(COUNTRY, '\s+', ' ', 'g'))) = lower(trim(regexp_replace(country_name, '\s+', ' ', 'g')))
WHERE COUNTRY NOT IN (SELECT country_name FROM l)
"""
