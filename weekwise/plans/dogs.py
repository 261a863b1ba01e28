"""Adoptable-dog listings: cleaning with quarantine, selections and counts.

:func:`dog_clean_cache` keeps listings with a plain name and a two-letter
state, types the zip and the posting stamp, and checks age, sex and size
against their declared domains.  Rows failing the domain check are not
dropped silently: cleaning writes every kept row once, partitioned by a
STATUS of 'clean' or 'quarantine', so the clean table and the quarantine are
two partitions of one atomic write, and readers of the clean rows only scan
their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import parse_date, period_start
from weekwise.functions.numbers import pct, pct_or_zero
from weekwise.functions.text import first_match, strip_whitespace, title_case
from weekwise.operators.frames import attach_totals
from weekwise.operators.profile import value_profile
from weekwise.operators.ranking import rank_all, sort_cols, top_k
from weekwise.operators.selection import all_in_domain, apply_selection, domain_violations
from weekwise.sources.cache import count_rows, materialize
from weekwise.sources.tables import read_table, spread_small_input, table_path

# Declared value domains of the categorical columns (exact, case-sensitive).
AGES = ["Baby", "Young", "Adult", "Senior"]
SEXES = ["Male", "Female", "Unknown"]
SIZES = ["Small", "Medium", "Large", "Extra Large"]
DOMAINS = {"age": AGES, "sex": SEXES, "size": SIZES}

CLEAN_COLUMNS = [
    "ID", "ORG_ID", "NAME", "CONTACT_CITY", "CONTACT_STATE", "CONTACT_ZIP", "BREED_PRIMARY", "BREED_MIXED",
    "AGE", "SEX", "SIZE", "FIXED", "HOUSE_TRAINED", "SHOTS_CURRENT", "DATE", "TIME",
]


def clean_listing_rows(raw: DataFrame) -> DataFrame:
    """Valid name and state only; typed zip, date and time; STATUS 'quarantine' for domain failures."""
    kept = raw.where(F.col("name").rlike(r"^[A-Za-z\s]+\z") & F.col("contact_state").rlike(r"^[A-Z]{2}\z"))
    zip_ = F.when(F.col("contact_zip").rlike(r"^[0-9]+\z"), F.col("contact_zip").try_cast("bigint"))
    return kept.select(
        F.col("id").alias("ID"),
        F.col("org_id").alias("ORG_ID"),
        title_case(strip_whitespace("name"), separators=r"\s").alias("NAME"),
        F.col("contact_city").alias("CONTACT_CITY"),
        F.col("contact_state").alias("CONTACT_STATE"),
        zip_.alias("CONTACT_ZIP"),
        F.col("breed_primary").alias("BREED_PRIMARY"),
        F.col("breed_mixed").alias("BREED_MIXED"),
        F.col("age").alias("AGE"),
        F.col("sex").alias("SEX"),
        F.col("size").alias("SIZE"),
        F.col("fixed").alias("FIXED"),
        F.col("house_trained").alias("HOUSE_TRAINED"),
        F.col("shots_current").alias("SHOTS_CURRENT"),
        parse_date(first_match("posted", r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), "yyyy-MM-dd").alias("DATE"),
        first_match("posted", r"([0-9]{2}:[0-9]{2}:[0-9]{2})").alias("TIME"),
        F.when(all_in_domain(DOMAINS), F.lit("clean")).otherwise(F.lit("quarantine")).alias("STATUS"),
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = count_rows("dog_listings")

    def build() -> DataFrame:
        raw = spread_small_input(read_table(spark, data_dir, "dog_listings")).observe(seen, F.count(F.lit(1)).alias("rows"))
        return clean_listing_rows(raw)

    return materialize(
        spark,
        "dog_clean",
        build,
        inputs=[table_path(data_dir, "dog_listings")],
        partition_by=["STATUS"],
        read_observation=seen,
    )


def dog_clean_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings (quarantined rows excluded), stored once and reused."""
    return _stored(spark, data_dir).where(F.col("STATUS") == "clean").select(*CLEAN_COLUMNS)


def dog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings whose age, sex or size is outside its domain."""
    return _stored(spark, data_dir).where(F.col("STATUS") == "quarantine").select(*CLEAN_COLUMNS)


def domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw (row, column) whose age, sex or size is outside its domain."""
    raw = read_table(spark, data_dir, "dog_listings")
    return domain_violations(raw, "id", DOMAINS)


def selection_summary(
    spark: SparkSession,
    data_dir: str,
    sizes: list[str] | None = None,
    ages: list[str] | None = None,
    sexes: list[str] | None = None,
    breeds: list[str] | None = None,
) -> DataFrame:
    """Headline figures of the listings matching four multi-select filters (one aggregate)."""
    rows = apply_selection(
        dog_clean_cache(spark, data_dir), {"SIZE": sizes, "AGE": ages, "SEX": sexes, "BREED_PRIMARY": breeds}
    )
    n = F.count(F.lit(1))
    age_counts = [F.count_if(F.col("AGE") == a) for a in AGES]
    # most frequent age; ties go to the earlier age in the declared order
    best = F.greatest(*[F.struct(c.alias("n"), F.lit(-i).alias("o"), F.lit(a).alias("age")) for i, (a, c) in enumerate(zip(AGES, age_counts))])
    out = rows.agg(
        n.alias("DOGS"),
        pct_or_zero(F.count_if(F.col("FIXED")), n, 1).alias("PCT_FIXED"),
        pct_or_zero(F.count_if(F.col("HOUSE_TRAINED")), n, 1).alias("PCT_HOUSE_TRAINED"),
        pct_or_zero(F.count_if(F.col("SHOTS_CURRENT")), n, 1).alias("PCT_SHOTS"),
        best.alias("_best"),
        F.count_distinct("NAME").alias("NAMES"),
    )
    top_age = F.when((F.col("DOGS") == 0) | (F.col("_best.n") == 0), F.lit("N/A")).otherwise(F.col("_best.age"))
    return out.select("DOGS", "PCT_FIXED", "PCT_HOUSE_TRAINED", "PCT_SHOTS", top_age.alias("TOP_AGE"), "NAMES")


def monthly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings per calendar month of posting."""
    rows = dog_clean_cache(spark, data_dir).where(F.col("DATE").isNotNull())
    return rows.groupBy(period_start("DATE", "month").alias("MONTH")).agg(F.count(F.lit(1)).alias("LISTINGS"))


def top_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most common cleaned names (take-ordered top-k over name counts)."""
    counts = dog_clean_cache(spark, data_dir).groupBy("NAME").agg(F.count(F.lit(1)).alias("DOGS"))
    out = top_k(counts, sort_cols([("DOGS", False), ("NAME", True)]), n)
    return out.select(F.col("RANK").cast("int"), "NAME", "DOGS")


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per contact state among cleaned rows."""
    return dog_clean_cache(spark, data_dir).groupBy("CONTACT_STATE").agg(F.count(F.lit(1)).alias("DOGS")).orderBy("CONTACT_STATE")


def breed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-breed frequencies with share and rank (breeds are a bounded domain)."""
    rows = dog_clean_cache(spark, data_dir)
    counts = rows.groupBy("BREED_PRIMARY").agg(F.count(F.lit(1)).alias("DOGS"))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    ranked = rank_all(counts, [("DOGS", False), ("BREED_PRIMARY", True)])
    return attach_totals(ranked, total).select(
        "BREED_PRIMARY", "DOGS", pct("DOGS", "_all").alias("PCT"), F.col("RANK").cast("bigint")
    )


def org_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many organisations list how many distinct dogs (count of counts)."""
    raw = read_table(spark, data_dir, "dog_listings")
    per_org = raw.groupBy("org_id").agg(F.count_distinct("id").alias("LISTINGS"))
    return per_org.groupBy("LISTINGS").agg(F.count(F.lit(1)).alias("ORGS"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies and percentages of every raw column, in one job."""
    return value_profile(read_table(spark, data_dir, "dog_listings"))


def random_sample(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """A reproducible sample of n raw rows for a quick look.

    Each row gets a seeded hash of its position (file and offset inside the
    file, which Parquet scans expose as metadata) and the n smallest keys are
    taken with a take-ordered plan (n rows kept per task), so no row is
    favoured and the same seed on the same table always draws the same rows.
    When n reaches the row count the whole table is returned.
    """
    raw = read_table(spark, data_dir, "dog_listings")
    if n >= raw.count():
        return raw
    meta = F.col("_metadata")
    keyed = raw.withColumn(
        "_key", F.xxhash64(F.lit(seed), meta.getField("file_path"), meta.getField("row_index"))
    )
    return keyed.orderBy("_key").limit(n).drop("_key")


def distinct_names_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per contact state (HyperLogLog++ sketch)."""
    return dog_clean_cache(spark, data_dir).groupBy("CONTACT_STATE").agg(
        F.approx_count_distinct("NAME", rsd).alias("NAMES_EST")
    )


def care_by_requirements_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dogs meet each care requirement, by how many of the three they meet (one aggregate)."""
    needs = ["FIXED", "HOUSE_TRAINED", "SHOTS_CURRENT"]
    met = sum(F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in needs)
    rows = dog_clean_cache(spark, data_dir).select(*needs, F.lit(True).alias("DOGS"), met.alias("_met"))
    lines = [
        F.struct(F.lit(c).alias("REQUIREMENT"), *[F.count_if(F.col(c) & (F.col("_met") == k)).alias(f"MET_{k}") for k in range(len(needs) + 1)])
        for c in [*needs, "DOGS"]
    ]
    return rows.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


def _listed_dogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed dog; repeated rows of the export count once."""
    return read_table(spark, data_dir, "dog_listings").where(F.col("id").isNotNull()).dropDuplicates(["id"]).withColumnRenamed("id", "dog_id")


def days_to_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the days from posting to first adoption, per breed and size.

    The quartiles come from counts per day, so a large group costs as much memory as it has different waits.
    """
    changes = read_table(spark, data_dir, "dog_status_changes")
    adopted = changes.where((F.col("stage") == "outcome") & (F.lower(strip_whitespace("status")) == "adoption"))
    first = adopted.groupBy("dog_id").agg(F.min("changed_at").alias("adopted"))
    dogs = _listed_dogs(spark, data_dir).select("dog_id", "posted", F.col("breed_primary").alias("BREED_PRIMARY"), F.col("size").alias("SIZE"))
    posted, left = (parse_date(first_match(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"), "yyyy-MM-dd") for c in ("posted", "adopted"))
    waits = dogs.join(first, "dog_id").select("BREED_PRIMARY", "SIZE", F.datediff(left, posted).alias("DAYS")).where("DAYS > 0")
    figures = waits.groupBy("BREED_PRIMARY", "SIZE").agg(
        F.count("*").alias("DOGS"), F.percentile("DAYS", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("_q"), F.avg("DAYS").alias("MEAN")
    )
    return figures.select("BREED_PRIMARY", "SIZE", "DOGS", *[F.col("_q")[k].alias(c) for k, c in enumerate(["MIN", "Q1", "MEDIAN", "Q3", "MAX"])], "MEAN")


def stray_outcomes_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of strays per breed that were adopted or returned to their owner, and of those that were not.

    An outcome belongs to the dog's latest intake up to then.  Breeds without both kinds are left out.
    """
    changes = read_table(spark, data_dir, "dog_status_changes").where(
        F.col("stage").isin("intake", "outcome") & F.col("changed_at").isNotNull() & F.col("dog_id").isNotNull()
    )
    status = F.lower(strip_whitespace("status"))
    changes = changes.dropDuplicates(["change_id"]).select("dog_id", "change_id", "stage", "changed_at", status.alias("status"))
    so_far = Window.partitionBy("dog_id").orderBy("changed_at", "stage", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    intake = F.last(F.when(F.col("stage") == "intake", F.struct("status")), ignorenulls=True).over(so_far)
    strays = changes.withColumn("intake", intake).where((F.col("stage") == "outcome") & (F.col("intake.status") == "stray"))
    breed = title_case("breed_primary", separators=r"\s")
    dogs = _listed_dogs(spark, data_dir).select("dog_id", breed.alias("BREED")).where("BREED != 'Mixed Breed'")
    good = F.coalesce(F.col("status").isin("adoption", "returned to owner"), F.lit(False))
    counts = strays.join(dogs, "dog_id").groupBy("BREED").agg(F.count("*").alias("OUTCOMES"), F.count_if(good).alias("POS"), F.count_if(~good).alias("NEG"))
    share = F.col("POS") * 100 / F.col("OUTCOMES")
    return counts.where("POS > 0 AND NEG > 0").withColumns({"POS_PCT": share, "NEG_PCT": 100 - share})


# Reference SQL (DuckDB dialect).

_TITLE = "list_aggr(list_transform(regexp_extract_all(lower(trim(name, ' \t\n\r')), '[a-z]+|[^a-z]+'), " \
         "lambda x: upper(x[1]) || x[2:]), 'string_agg', '')"

DOG_CLEAN_SQL = f"""
SELECT id AS ID, org_id AS ORG_ID, {_TITLE} AS NAME, contact_city AS CONTACT_CITY, contact_state AS CONTACT_STATE,
       CASE WHEN regexp_full_match(contact_zip, '[0-9]+') THEN TRY_CAST(contact_zip AS BIGINT) END AS CONTACT_ZIP,
       breed_primary AS BREED_PRIMARY, breed_mixed AS BREED_MIXED, age AS AGE, sex AS SEX, size AS SIZE,
       fixed AS FIXED, house_trained AS HOUSE_TRAINED, shots_current AS SHOTS_CURRENT,
       TRY_CAST(nullif(regexp_extract(posted, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '') AS DATE) AS DATE,
       nullif(regexp_extract(posted, '([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1), '') AS TIME
FROM dog_listings
WHERE regexp_full_match(name, '[A-Za-z\\s]+') AND regexp_full_match(contact_state, '[A-Z]{{2}}')
  AND (age IS NULL OR age IN ('Baby', 'Young', 'Adult', 'Senior'))
  AND (sex IS NULL OR sex IN ('Male', 'Female', 'Unknown'))
  AND (size IS NULL OR size IN ('Small', 'Medium', 'Large', 'Extra Large'))
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT id AS ID, 'age' AS COLUMN, age AS VALUE FROM dog_listings WHERE age NOT IN ('Baby', 'Young', 'Adult', 'Senior')
UNION ALL SELECT id, 'sex', sex FROM dog_listings WHERE sex NOT IN ('Male', 'Female', 'Unknown')
UNION ALL SELECT id, 'size', size FROM dog_listings WHERE size NOT IN ('Small', 'Medium', 'Large', 'Extra Large')
"""

SELECTION_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM ({DOG_CLEAN_SQL})
           WHERE SIZE IS NOT NULL AND AGE IS NOT NULL AND SEX IS NOT NULL AND BREED_PRIMARY IS NOT NULL),
     a AS (SELECT AGE, count(*) AS n FROM d GROUP BY 1
           ORDER BY n DESC, CASE AGE WHEN 'Baby' THEN 1 WHEN 'Young' THEN 2 WHEN 'Adult' THEN 3 ELSE 4 END LIMIT 1)
SELECT count(*) AS DOGS,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE FIXED) / count(*), 1) END AS PCT_FIXED,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE HOUSE_TRAINED) / count(*), 1) END AS PCT_HOUSE_TRAINED,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE SHOTS_CURRENT) / count(*), 1) END AS PCT_SHOTS,
       coalesce((SELECT AGE FROM a), 'N/A') AS TOP_AGE, count(DISTINCT NAME) AS NAMES
FROM d
"""

MONTHLY_POSTINGS_SQL = f"""
SELECT date_trunc('month', DATE)::DATE AS MONTH, count(*) AS LISTINGS FROM ({DOG_CLEAN_SQL}) WHERE DATE IS NOT NULL GROUP BY 1
"""

TOP_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, NAME) AS INT) AS RANK, NAME, count(*) AS DOGS
FROM ({DOG_CLEAN_SQL}) GROUP BY NAME ORDER BY RANK LIMIT 10
"""

STATE_COUNTS_SQL = f"SELECT CONTACT_STATE, count(*) AS DOGS FROM ({DOG_CLEAN_SQL}) GROUP BY 1"

BREED_COUNTS_SQL = f"""
SELECT BREED_PRIMARY, count(*) AS DOGS, 100.0 * count(*) / sum(count(*)) OVER () AS PCT,
       row_number() OVER (ORDER BY count(*) DESC, BREED_PRIMARY NULLS LAST) AS RANK
FROM ({DOG_CLEAN_SQL}) GROUP BY 1
"""

ORG_SIZE_HISTOGRAM_SQL = """
SELECT LISTINGS, count(*) AS ORGS FROM (SELECT org_id, count(DISTINCT id) AS LISTINGS FROM dog_listings GROUP BY 1) GROUP BY 1
"""

COLUMN_PROFILE_SQL = """
WITH cells AS (
  SELECT * FROM (SELECT CAST(id AS VARCHAR) AS id, org_id, name, breed_primary, CAST(breed_mixed AS VARCHAR) AS breed_mixed,
                        age, sex, size, CAST(fixed AS VARCHAR) AS fixed, CAST(house_trained AS VARCHAR) AS house_trained,
                        CAST(shots_current AS VARCHAR) AS shots_current, posted, contact_city, contact_state, contact_zip
                 FROM dog_listings)
  UNPIVOT INCLUDE NULLS (v FOR c IN (id, org_id, name, breed_primary, breed_mixed, age, sex, size, fixed, house_trained,
                                      shots_current, posted, contact_city, contact_state, contact_zip)))
SELECT c AS "COLUMN", v AS "VALUE", count(*) AS COUNT, 100.0 * count(*) / (SELECT count(*) FROM dog_listings) AS PCT
FROM cells GROUP BY ALL
"""

DOG_QUARANTINE_SQL = DOG_CLEAN_SQL.replace(
    """  AND (age IS NULL OR age IN ('Baby', 'Young', 'Adult', 'Senior'))
  AND (sex IS NULL OR sex IN ('Male', 'Female', 'Unknown'))
  AND (size IS NULL OR size IN ('Small', 'Medium', 'Large', 'Extra Large'))""",
    """  AND NOT ((age IS NULL OR age IN ('Baby', 'Young', 'Adult', 'Senior'))
  AND (sex IS NULL OR sex IN ('Male', 'Female', 'Unknown'))
  AND (size IS NULL OR size IN ('Small', 'Medium', 'Large', 'Extra Large')))""",
)

CARE_BY_REQUIREMENTS_MET_SQL = f"""
WITH d AS (SELECT coalesce(FIXED, false) AS f, coalesce(HOUSE_TRAINED, false) AS h, coalesce(SHOTS_CURRENT, false) AS s,
                  f::INT + h::INT + s::INT AS n FROM ({DOG_CLEAN_SQL})),
     r AS (SELECT 'FIXED' AS REQUIREMENT, n, f AS met FROM d UNION ALL SELECT 'HOUSE_TRAINED', n, h FROM d
           UNION ALL SELECT 'SHOTS_CURRENT', n, s FROM d UNION ALL SELECT 'DOGS', n, true FROM d)
SELECT REQUIREMENT, count(*) FILTER (met AND n = 0) AS MET_0, count(*) FILTER (met AND n = 1) AS MET_1,
       count(*) FILTER (met AND n = 2) AS MET_2, count(*) FILTER (met AND n = 3) AS MET_3 FROM r GROUP BY 1
"""

DAYS_TO_ADOPTION_SQL = """
WITH l AS (SELECT DISTINCT ON (id) id, breed_primary, size, try_cast(left(posted, 10) AS DATE) AS posted FROM dog_listings WHERE id IS NOT NULL),
     a AS (SELECT dog_id, try_cast(left(min(changed_at), 10) AS DATE) AS adopted FROM dog_status_changes
           WHERE stage = 'outcome' AND lower(trim(status)) = 'adoption' GROUP BY 1),
     w AS (SELECT breed_primary, size, adopted - posted AS days FROM l JOIN a ON id = dog_id WHERE adopted > posted)
SELECT breed_primary AS BREED_PRIMARY, size AS SIZE, count(*) AS DOGS, min(days)::DOUBLE AS MIN, quantile_cont(days, 0.25) AS Q1,
       quantile_cont(days, 0.5) AS MEDIAN, quantile_cont(days, 0.75) AS Q3, max(days)::DOUBLE AS MAX, avg(days) AS MEAN FROM w GROUP BY 1, 2
"""

STRAY_OUTCOMES_BY_BREED_SQL = r"""
WITH c AS (SELECT DISTINCT ON (change_id) change_id, dog_id, stage, lower(trim(status)) AS status, changed_at
           FROM dog_status_changes WHERE changed_at IS NOT NULL),
     o AS (SELECT o.change_id, o.dog_id, o.status, arg_max(coalesce(i.status, ''), (i.changed_at, i.change_id)) AS intake
           FROM c o JOIN c i ON i.dog_id = o.dog_id AND i.stage = 'intake' AND i.changed_at <= o.changed_at
           WHERE o.stage = 'outcome' GROUP BY ALL),
     l AS (SELECT DISTINCT ON (id) id, array_to_string(list_transform(regexp_extract_all(breed_primary, '\s+|\S+'),
                  lambda w: upper(left(w, 1)) || lower(substr(w, 2))), '') AS BREED FROM dog_listings WHERE breed_primary IS NOT NULL),
     b AS (SELECT BREED, count(*) AS OUTCOMES, count(*) FILTER (status IN ('adoption', 'returned to owner')) AS POS
           FROM o JOIN l ON id = dog_id WHERE intake = 'stray' AND BREED <> 'Mixed Breed' GROUP BY 1)
SELECT BREED, OUTCOMES, POS, OUTCOMES - POS AS NEG, 100.0 * POS / OUTCOMES AS POS_PCT, 100 - 100.0 * POS / OUTCOMES AS NEG_PCT
FROM b WHERE POS BETWEEN 1 AND OUTCOMES - 1
"""
