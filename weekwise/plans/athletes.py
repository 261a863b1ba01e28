"""Athlete season ranks: career figures, league top-five, decade medians.

Per-athlete figures (career counts, median and mean rank, first year) are
windows partitioned by name (a name has at most one season row per league
and year).  League and decade medians, where one league may hold a large
share of all seasons, use the value-count method of
:mod:`weekwise.operators.quantiles`, so no group has to fit one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import decade_label
from weekwise.functions.text import last_token, title_case
from weekwise.operators.quantiles import approx_quantiles, exact_median
from weekwise.operators.ranking import sort_cols, top_n_per_group
from weekwise.operators.reshape import pivot
from weekwise.sources.tables import read_table

# Leagues of the season table, as upper-case abbreviations.
LEAGUES = ["NBA", "WNBA", "NFL", "MLB", "NHL", "MLS"]

CLEAN_COLUMNS = [
    "NAME", "FAMILY_NAME", "NAME_COUNT", "YEAR", "YEARS_TOT", "CAREER_YEAR", "PEAK_CAREER_YEAR", "TEAM",
    "PLAYED_VAL", "RANK", "RANK_MED", "RANK_MEAN", "FIRST_YEAR", "LEAGUE_ABBR", "NAME_ORG",
]


def played_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athlete_seasons").where(~F.col("dnp"))


def athlete_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played seasons with career counts, median/mean rank, first year and labels.

    RANK_MED groups by raw name and league, RANK_MEAN and the counts by raw
    name only (as the displayed figures were defined).  A name holds at most
    one row per league and year (6 leagues x 40 seasons), so the per-name
    figures are windows over one shuffle by name: the (name, league) window
    reuses that partitioning, and no name can grow into a hot partition.
    """
    seasons = played_seasons(spark, data_dir)
    by_name = Window.partitionBy("name")
    by_league = Window.partitionBy("name", "league")
    name = title_case("name")
    league = F.upper("league")
    return seasons.select(
        name.alias("NAME"),
        last_token(name, " ").alias("FAMILY_NAME"),
        F.count(F.lit(1)).over(by_name).alias("NAME_COUNT"),
        F.col("year").alias("YEAR"),
        F.count(F.lit(1)).over(by_name).alias("YEARS_TOT"),
        (F.col("year_index") + 1).alias("CAREER_YEAR"),
        F.col("peak_year_index").alias("PEAK_CAREER_YEAR"),
        F.col("team").alias("TEAM"),
        F.col("played_val").alias("PLAYED_VAL"),
        F.col("rank").alias("RANK"),
        F.median("rank").over(by_league).cast("double").alias("RANK_MED"),
        F.avg("rank").over(by_name).alias("RANK_MEAN"),
        F.min("year").over(by_name).alias("FIRST_YEAR"),
        league.alias("LEAGUE_ABBR"),
        F.concat(league, F.lit(": "), name).alias("NAME_ORG"),
    )


def top5_per_league(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The best n athletes of each league by median rank, then mean rank, then label.

    When two raw spellings share one label, the better of their figures
    represents the label.  The per-league limit is applied before the
    shuffle (window group limit), so only n rows per league and partition move.
    """
    rows = athlete_clean(spark, data_dir)
    cand = rows.groupBy("LEAGUE_ABBR", "NAME_ORG").agg(
        F.min(F.struct(F.col("RANK_MED").isNull().alias("_m0"), "RANK_MED", F.col("RANK_MEAN").isNull().alias("_m1"), "RANK_MEAN")).alias("_b")
    ).select("LEAGUE_ABBR", "NAME_ORG", "_b.RANK_MED", "_b.RANK_MEAN")
    order = sort_cols([("RANK_MED", True), ("RANK_MEAN", True), ("NAME_ORG", True)])
    top = top_n_per_group(cand, ["LEAGUE_ABBR"], order, n, "RANK_LEAGUE")
    return top.select("LEAGUE_ABBR", F.col("RANK_LEAGUE").cast("int"), "NAME_ORG", "RANK_MED", "RANK_MEAN")


def top5_season_series(spark: SparkSession, data_dir: str, leagues: list[str] | None = None) -> DataFrame:
    """Season ranks of the top-five athletes of the chosen leagues."""
    rows = athlete_clean(spark, data_dir)
    if leagues:
        rows = rows.where(F.col("LEAGUE_ABBR").isin([x.upper() for x in leagues]))
    top = top5_per_league(spark, data_dir).select("NAME_ORG")
    # the top list has at most 5 rows per league: a proven small broadcast
    chosen = rows.join(F.broadcast(top), "NAME_ORG", "left_semi")
    return chosen.select("NAME_ORG", "FAMILY_NAME", "LEAGUE_ABBR", "YEAR", "CAREER_YEAR", "RANK")


def repeat_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Athletes with at least n seasons ranked 1-10 in their league."""
    rows = athlete_clean(spark, data_dir)
    counts = rows.groupBy("NAME", "LEAGUE_ABBR").agg(F.count_if(F.col("RANK").between(1, 10)).alias("TOP10_SEASONS"))
    return counts.where(F.col("TOP10_SEASONS") >= n)


def median_rank_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median season rank per decade, one column per league."""
    seasons = played_seasons(spark, data_dir).select(
        decade_label("year").alias("DECADE"), F.upper("league").alias("LEAGUE_ABBR"), "rank"
    )
    decades = seasons.select("DECADE").distinct()
    medians = exact_median(seasons, ["DECADE", "LEAGUE_ABBR"], "rank", "M")
    wide = pivot(medians, ["DECADE"], "LEAGUE_ABBR", LEAGUES, F.first("M"))
    return decades.join(wide, "DECADE", "left").select("DECADE", *LEAGUES)


def median_rank_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median rank per league from a bounded-memory quantile sketch."""
    seasons = played_seasons(spark, data_dir).where(F.col("rank").isNotNull())
    out = approx_quantiles(seasons.withColumn("LEAGUE_ABBR", F.upper("league")), ["LEAGUE_ABBR"], "rank", {"MEDIAN_EST": 0.5}, accuracy)
    return out.select("LEAGUE_ABBR", F.col("MEDIAN_EST").cast("bigint"))


# Reference SQL (DuckDB dialect).

_TITLE = "list_aggr(list_transform(regexp_extract_all(lower(name), '[a-z0-9]+|[^a-z0-9]+'), lambda x: upper(x[1]) || x[2:]), 'string_agg', '')"

ATHLETE_CLEAN_SQL = f"""
SELECT {_TITLE} AS NAME, string_split({_TITLE}, ' ')[-1] AS FAMILY_NAME,
       count(*) OVER (PARTITION BY name) AS NAME_COUNT, year AS YEAR, count(*) OVER (PARTITION BY name) AS YEARS_TOT,
       year_index + 1 AS CAREER_YEAR, peak_year_index AS PEAK_CAREER_YEAR, team AS TEAM, played_val AS PLAYED_VAL,
       rank AS RANK, median(rank) OVER (PARTITION BY name, league) AS RANK_MED, avg(rank) OVER (PARTITION BY name) AS RANK_MEAN,
       min(year) OVER (PARTITION BY name) AS FIRST_YEAR, upper(league) AS LEAGUE_ABBR,
       upper(league) || ': ' || {_TITLE} AS NAME_ORG
FROM athlete_seasons WHERE NOT dnp
"""

TOP5_PER_LEAGUE_SQL = f"""
WITH c AS (SELECT LEAGUE_ABBR, NAME_ORG, min(RANK_MED) AS RANK_MED, arg_min(RANK_MEAN, RANK_MED) AS RANK_MEAN
           FROM ({ATHLETE_CLEAN_SQL}) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY LEAGUE_ABBR ORDER BY RANK_MED NULLS LAST, RANK_MEAN NULLS LAST, NAME_ORG) AS RANK_LEAGUE FROM c)
SELECT LEAGUE_ABBR, RANK_LEAGUE::INT AS RANK_LEAGUE, NAME_ORG, RANK_MED, RANK_MEAN FROM r WHERE RANK_LEAGUE <= 5
"""

TOP5_SEASON_SERIES_SQL = f"""
SELECT NAME_ORG, FAMILY_NAME, LEAGUE_ABBR, YEAR, CAREER_YEAR, RANK FROM ({ATHLETE_CLEAN_SQL})
WHERE NAME_ORG IN (SELECT NAME_ORG FROM ({TOP5_PER_LEAGUE_SQL}))
"""

REPEAT_TOP10_SQL = f"""
SELECT NAME, LEAGUE_ABBR, count(*) FILTER (WHERE RANK BETWEEN 1 AND 10) AS TOP10_SEASONS
FROM ({ATHLETE_CLEAN_SQL}) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE RANK BETWEEN 1 AND 10) >= 10
"""

MEDIAN_RANK_BY_DECADE_SQL = """
SELECT CAST(year // 10 * 10 AS VARCHAR) || 's' AS DECADE,
""" + ",\n".join(f"       median(rank) FILTER (WHERE upper(league) = '{lg}') AS {lg}" for lg in LEAGUES) + """
FROM athlete_seasons WHERE NOT dnp GROUP BY 1
"""
