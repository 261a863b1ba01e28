"""Packaged foods: nutrient means, price distributions, flags, similarity.

The similarity search scales each nutrient over all candidates (one global
min/max aggregate, broadcast back as a single row), broadcasts the chosen
product's vector (one row, checked) and scores every candidate with a
JVM-side dot product; the six best come from a take-ordered plan.  No
candidate pair table is ever built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.functions.numbers import count_true
from weekwise.functions.text import parse_number, title_case
from weekwise.operators.frames import attach_totals
from weekwise.operators.quantiles import exact_median, exact_quantiles_narrowed, five_number_summary, medians_outside
from weekwise.operators.ranking import sort_cols, top_k
from weekwise.operators.reshape import labelled_unpivot, record_view
from weekwise.operators.stats import cosine_to_reference, min_max_scale
from weekwise.sources.tables import read_table

# Nutrient columns per serving, in table order.
NUTRIENTS = [
    "calories", "total_fat", "saturated_fat", "cholesterol", "sodium", "carbohydrate",
    "fiber", "sugars", "protein", "vitamin_c", "calcium", "iron",
]
# Nutrition limits: (column, threshold, label), in the order labels are listed.
LIMITS = [("total_fat", 20, "high in fats"), ("sugars", 15, "high in sugars"), ("sodium", 500, "high in sodium")]


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grocery_products")


def category_label(col: str = "category") -> F.Column:
    """'drink-soft-energy' -> 'Drink Soft Energy' (hyphen- and space-separated words)."""
    return F.regexp_replace(title_case(col, separators=r"\- "), "-", " ")


def category_means(
    spark: SparkSession, data_dir: str, categories: list[str] | None = None, nutrients: list[str] | None = None
) -> DataFrame:
    """Mean of each nutrient per category label (nulls skipped), with product counts."""
    chosen = [n for n in NUTRIENTS if nutrients is None or n in nutrients or n.upper() in nutrients]
    rows = products(spark, data_dir).withColumn("CATEGORY", category_label())
    if categories:
        rows = rows.where(F.col("CATEGORY").isin(list(categories)))
    return rows.groupBy("CATEGORY").agg(
        F.count(F.lit(1)).alias("PRODUCTS"), *[F.avg(n).alias(n.upper()) for n in chosen]
    )


def median_price_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price inside each category minus the median of all other products."""
    priced = products(spark, data_dir).where(F.col("price").isNotNull()).select("category", "price")
    inside = exact_median(priced, ["category"], "price", "MEDIAN_IN")
    out = inside.join(medians_outside(priced, "category", "price", "MEDIAN_OUT"), "category", "left")
    return out.select(
        F.col("category").alias("CATEGORY"), "MEDIAN_IN", "MEDIAN_OUT", (F.col("MEDIAN_IN") - F.col("MEDIAN_OUT")).alias("SHIFT")
    )


def price_five_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of price per category."""
    priced = products(spark, data_dir).where(F.col("price").isNotNull()).withColumnRenamed("category", "CATEGORY")
    return five_number_summary(priced, ["CATEGORY"], "price")


def nutrition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how many of the three limits it exceeds and their labels."""
    over = [F.col(c) > t for c, t, _ in LIMITS]
    notes = F.array_compact(F.array(*[F.when(o, F.lit(label)) for o, (_, _, label) in zip(over, LIMITS)]))
    return products(spark, data_dir).select(
        F.col("product_id").alias("PRODUCT_ID"), count_true(*over).cast("int").alias("FLAGS"), notes.alias("NOTES")
    )


def nutrient_matrix(measured: DataFrame, fence: float = 1.5) -> DataFrame:
    """Numeric nutrients of the products that have them all and no outlier, for a scatter matrix.

    ``measured`` has ``product_id`` and the nutrients as laboratory texts: '<1'
    and '>1000' count as their limit, unreadable text as missing.  A value is an
    outlier if it lies more than ``fence`` times the interquartile range beyond
    the quartiles of its nutrient, taken over all products that have a value.
    """
    values = measured.select(F.col("product_id").alias("PRODUCT_ID"), *[parse_number(n, strip="[<>]").alias(n.upper()) for n in NUTRIENTS])
    values = values.checkpoint()  # read three times below, parsed once
    names = [n.upper() for n in NUTRIENTS]
    long = labelled_unpivot(values, [], [(n, n) for n in names], "NUTRIENT", "VALUE")
    quartiles = exact_quantiles_narrowed(long, ["NUTRIENT"], "VALUE", {"Q1": 0.25, "Q3": 0.75}, None)
    # excesses under a billionth are rounding, not outliers
    reach = fence * (F.col("Q3") - F.col("Q1")) + 1e-9
    fences = quartiles.agg(F.map_from_entries(F.collect_list(F.struct("NUTRIENT", F.struct((F.col("Q1") - reach).alias("low"), (F.col("Q3") + reach).alias("high"))))).alias("_fences"))
    usual = [F.col(n).between(F.col("_fences")[n]["low"], F.col("_fences")[n]["high"]) for n in names]
    return attach_totals(values, fences).where(reduce(lambda a, b: a & b, usual)).select("PRODUCT_ID", *names)


def product_record_view(spark: SparkSession, data_dir: str, product_id: int = 1) -> DataFrame:
    """One product as (position, column, value-as-text) rows."""
    row = products(spark, data_dir).where(F.col("product_id") == F.lit(product_id))
    return record_view(row).select(F.col("POSITION").cast("int"), "ITEM", "VALUE")


def similar_products(spark: SparkSession, data_dir: str, product_id: int = 1, k: int = 6) -> DataFrame:
    """The k products whose min-max scaled nutrient vectors have the highest cosine to the chosen one."""
    cand = products(spark, data_dir).where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["price", *NUTRIENTS]]))
    scaled = min_max_scale(cand, NUTRIENTS, suffix="_s").select(
        "product_id", "name", "brand", "price", F.array(*[F.col(f"{c}_s").cast("double") for c in NUTRIENTS]).alias("_v")
    )
    ref = scaled.where(F.col("product_id") == F.lit(product_id))
    others = scaled.where(F.col("product_id") != F.lit(product_id))
    scored = cosine_to_reference(others, ref, "_v", "_v")
    best = top_k(scored, sort_cols([("SIMILARITY", False), ("product_id", True)]), k)
    return best.select(
        F.col("RANK").cast("int"), F.col("product_id").alias("PRODUCT_ID"), F.col("name").alias("NAME"),
        F.col("brand").alias("BRAND"), F.col("price").alias("PRICE"), "SIMILARITY",
    )


# Reference SQL (DuckDB dialect).

_LABEL = ("replace(list_aggr(list_transform(regexp_extract_all(lower(category), '[^- ]+|[- ]+'), "
          "lambda x: upper(x[1]) || x[2:]), 'string_agg', ''), '-', ' ')")

CATEGORY_MEANS_SQL = f"""
SELECT {_LABEL} AS CATEGORY, count(*) AS PRODUCTS,
""" + ",\n".join(f"       avg({n}) AS {n.upper()}" for n in NUTRIENTS) + """
FROM grocery_products GROUP BY 1
"""

MEDIAN_PRICE_SHIFT_SQL = """
WITH p AS (SELECT category, price FROM grocery_products WHERE price IS NOT NULL),
     c AS (SELECT DISTINCT category FROM p)
SELECT c.category AS CATEGORY,
       (SELECT median(price) FROM p WHERE p.category = c.category) AS MEDIAN_IN,
       (SELECT median(price) FROM p WHERE p.category <> c.category) AS MEDIAN_OUT,
       (SELECT median(price) FROM p WHERE p.category = c.category) - (SELECT median(price) FROM p WHERE p.category <> c.category) AS SHIFT
FROM c
"""

PRICE_FIVE_NUMBER_SQL = """
SELECT category AS CATEGORY, count(*) AS N, min(price) AS MIN, quantile_cont(price, 0.25) AS Q1, median(price) AS MEDIAN,
       quantile_cont(price, 0.75) AS Q3, max(price) AS MAX, avg(price) AS MEAN
FROM grocery_products WHERE price IS NOT NULL GROUP BY 1
"""

NUTRITION_FLAGS_SQL = """
SELECT product_id AS PRODUCT_ID,
       (coalesce(total_fat > 20, false)::INT + coalesce(sugars > 15, false)::INT + coalesce(sodium > 500, false)::INT) AS FLAGS,
       list_filter(['high in fats', 'high in sugars', 'high in sodium'],
                   lambda x, i: [coalesce(total_fat > 20, false), coalesce(sugars > 15, false), coalesce(sodium > 500, false)][i]) AS NOTES
FROM grocery_products
"""

SIMILAR_PRODUCTS_SQL = """
WITH c AS (SELECT * FROM grocery_products WHERE price IS NOT NULL AND """ + " AND ".join(f"{n} IS NOT NULL" for n in NUTRIENTS) + """),
     s AS (SELECT product_id, name, brand, price, [""" + ", ".join(
    f"CASE WHEN max({n}) OVER () = min({n}) OVER () THEN 0.0 ELSE ({n} - min({n}) OVER ()) / (max({n}) OVER () - min({n}) OVER ()) END"
    for n in NUTRIENTS) + """] AS v FROM c),
     r AS (SELECT v AS rv FROM s WHERE product_id = 1),
     sc AS (SELECT s.*, CASE WHEN list_dot_product(v, v) = 0 OR list_dot_product(rv, rv) = 0 THEN 0.0
                        ELSE list_dot_product(v, rv) / sqrt(list_dot_product(v, v) * list_dot_product(rv, rv)) END AS SIMILARITY
            FROM s, r WHERE product_id <> 1)
SELECT CAST(row_number() OVER (ORDER BY SIMILARITY DESC, product_id) AS INT) AS RANK, product_id AS PRODUCT_ID, name AS NAME,
       brand AS BRAND, price AS PRICE, SIMILARITY FROM sc ORDER BY SIMILARITY DESC, product_id LIMIT 6
"""
