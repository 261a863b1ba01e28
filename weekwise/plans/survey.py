"""Developer survey: cleaning to long rows, weighted question statistics, masks.

The export is wide: one row per respondent, one column per answer option
(``qNN_<option>``).  Column groups are found from the schema when the plan is
built (no data is read for that), and every statistic is one aggregate over
the respondents: per-option figures of a question are computed side by side
in a single pass and then turned into rows, instead of one job per option.

Question types follow the column layout: one column is a single-choice
question, several columns holding at most one distinct label each form a
multi-choice question, anything else is a rating matrix (one item per
column).  Telling multi from matrix needs one small distinct-count probe.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.numbers import mean_horizontal, non_null_array, pct, share_weight
from weekwise.functions.text import recode, recode_by_prefix, remove_first_literal
from weekwise.operators.frames import attach_totals
from weekwise.operators.ranking import rank_all, sort_cols, top_k
from weekwise.operators.reshape import labelled_unpivot
from weekwise.sources.cache import count_rows, materialize
from weekwise.sources.tables import read_table, spread_small_input, table_path

# Education answers recoded by their leading words (first match wins).
EDUCATION_PREFIXES = [
    ("Primary", "Elementary"),
    ("Secondary", "High School"),
    ("Some college", "Some College"),
    ("Bachelor's", "Bachelors"),
    ("Master's", "Masters"),
    ("Professional", "Professional"),
    ("Doctoral", "Doctorate"),
    ("I never completed", "None"),
]
NO_EXPERIENCE = "I don't have any professional coding experience"
# Default order of the satisfaction scale.
SATISFACTION = ["Very dissatisfied", "Dissatisfied", "Neutral", "Satisfied", "Very satisfied"]
# Multi-choice questions of the long table and the column each becomes.
LONG_QUESTIONS = {"q44_": "CS_LANG", "q62_": "AI_ASST", "q63_": "AI_FEATURE"}

LONG_COLUMNS = [
    "RESP_ID", "COUNTRY", "GENDER", "AGE_RANGE", "EDUCATION", "JOB_LEVEL", "YEARS_EXPERIENCE",
    "CS_LANG", "CS_LANG_COUNT", "CS_LANG_WT", "AI_ASST", "AI_ASST_COUNT", "AI_ASST_WT",
    "AI_FEATURE", "AI_FEATURE_COUNT", "AI_FEATURE_WT", "WEIGHT",
]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def _education(col: str = "q12_education") -> Column:
    c = F.col(col)
    return F.coalesce(recode_by_prefix(c, EDUCATION_PREFIXES), c)


def _experience(col: str = "q25_years_experience") -> Column:
    c = F.col(col)
    trimmed = remove_first_literal(remove_first_literal(c, " years"), " year")
    return F.when(c == NO_EXPERIENCE, F.lit("0")).otherwise(recode(trimmed, {"Less than 1": "<1"}))


def kept_respondents(raw: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One cleaned row per kept respondent (gender present, education known and not 'Other').

    ``extra`` adds more columns computed from the raw row in the same pass.
    """
    out = raw.select(
        F.col("resp_id").alias("RESP_ID"),
        F.col("q01_country").alias("COUNTRY"),
        F.col("q02_gender").alias("GENDER"),
        recode("q03_age_range", {"60 or older": "60+"}).alias("AGE_RANGE"),
        _education().alias("EDUCATION"),
        F.col("q24_job_level").alias("JOB_LEVEL"),
        _experience().alias("YEARS_EXPERIENCE"),
        F.col("weight").alias("WEIGHT"),
        *[non_null_array(*columns_with_prefix(raw, p)).alias(f"_{name}") for p, name in LONG_QUESTIONS.items()],
        *[c.alias(n) for n, c in (extra or {}).items()],
    )
    return out.where(F.col("GENDER").isNotNull() & F.col("EDUCATION").isNotNull() & (F.col("EDUCATION") != "Other"))


def to_long(kept: DataFrame) -> DataFrame:
    """One row per respondent and (language, assistant, feature) combination.

    An empty choice contributes one null, so a respondent yields the product
    of max(count, 1) rows.  The fan-out is per respondent only.  Each *_WT
    column is 1/count of its own question, so summing one weight over this
    table counts every answer once per combination of the other two
    questions; per-question shares (:func:`option_pareto`) therefore weight
    the respondent's options directly instead of summing this table.
    """
    out = kept
    for name in LONG_QUESTIONS.values():
        arr = F.col(f"_{name}")
        out = out.withColumns({f"{name}_COUNT": F.size(arr).cast("int"), f"{name}_WT": share_weight(arr)})
    for name in LONG_QUESTIONS.values():
        out = out.select("*", F.explode_outer(f"_{name}").alias(name)).drop(f"_{name}")
    return out.select(*LONG_COLUMNS)


def survey_clean_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long survey rows with fractional weights, stored once as Parquet and reused."""
    seen = count_rows("survey_responses")

    def build() -> DataFrame:
        raw = spread_small_input(responses(spark, data_dir)).observe(seen, F.count(F.lit(1)).alias("rows"))
        return to_long(kept_respondents(raw))

    return materialize(
        spark, "survey_long", build, inputs=[table_path(data_dir, "survey_responses")], read_observation=seen
    ).select(*LONG_COLUMNS)


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept respondents per country (null included), ranked."""
    kept = kept_respondents(responses(spark, data_dir))
    counts = kept.groupBy("COUNTRY").agg(F.count("RESP_ID").alias("RESPONDENTS"))
    return rank_all(counts, [("RESPONDENTS", False), ("COUNTRY", True)]).withColumn("RANK", F.col("RANK").cast("bigint"))


def experience_histogram(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Kept respondents per cleaned years-of-experience label."""
    kept = kept_respondents(responses(spark, data_dir))
    if country is not None:
        kept = kept.where(F.col("COUNTRY") == country)
    return kept.groupBy("YEARS_EXPERIENCE").agg(F.count("RESP_ID").alias("RESPONDENTS"))


def _option_weights(spark: SparkSession, data_dir: str, question: str, country: str | None) -> DataFrame:
    """(respondent, gender, option label, 1/k) for every chosen option of kept respondents."""
    raw = responses(spark, data_dir)
    cols = columns_with_prefix(raw, question)
    if not cols:
        raise ValueError(f"no column starts with {question!r}")
    rows = kept_respondents(raw, {"_opts": non_null_array(*cols)})
    if country is not None:
        rows = rows.where(F.col("COUNTRY") == country)
    return rows.select("RESP_ID", "GENDER", share_weight("_opts").alias("W"), F.explode("_opts").alias("OPTION"))


def _pareto(scores: DataFrame, n: int) -> DataFrame:
    """Top n of (OPTION, SCORE) with shares of the total score and their running sum."""
    total = scores.agg(F.sum("SCORE").alias("_total"))
    top = top_k(scores.select("OPTION", "SCORE"), sort_cols([("SCORE", False), ("OPTION", True)]), n)
    out = attach_totals(top, total).withColumn("PCT", pct("SCORE", "_total"))
    cum = F.sum("PCT").over(Window.orderBy("RANK").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return out.select(F.col("RANK").cast("int"), "OPTION", "SCORE", "PCT", cum.alias("CUM_PCT"))


def option_pareto(spark: SparkSession, data_dir: str, question: str = "q62_", country: str | None = None, n: int = 10) -> DataFrame:
    """Top options of a multi-choice question by fractional respondent weight, with cumulative share."""
    scores = _option_weights(spark, data_dir, question, country).groupBy("OPTION").agg(F.sum("W").alias("SCORE"))
    return _pareto(scores, n)


def gender_barbell(spark: SparkSession, data_dir: str, question: str = "q62_", country: str | None = None, n: int = 10) -> DataFrame:
    """Share of men and of women choosing each of the question's top options.

    One aggregate per option gives the overall score (which picks the top
    options, as in :func:`option_pareto`) and the two gender sums.
    """
    per_option = _option_weights(spark, data_dir, question, country).groupBy("OPTION").agg(
        F.sum("W").alias("SCORE"),
        F.sum(F.when(F.col("GENDER") == "Man", F.col("W"))).alias("_man"),
        F.sum(F.when(F.col("GENDER") == "Woman", F.col("W"))).alias("_woman"),
    )
    totals = per_option.agg(F.sum("_man").alias("_tm"), F.sum("_woman").alias("_tw"))
    top = _pareto(per_option, n).select("RANK", "OPTION")
    out = attach_totals(top.join(per_option, "OPTION", "left"), totals)
    return out.select(
        "RANK", "OPTION",
        pct(F.coalesce("_man", F.lit(0.0)), "_tm").alias("MAN_PCT"),
        pct(F.coalesce("_woman", F.lit(0.0)), "_tw").alias("WOMAN_PCT"),
    )


def single_choice_stats(spark: SparkSession, data_dir: str, column: str = "q03_age_range", precision: int = 1) -> DataFrame:
    """Counts, weighted counts and both percentages per answer of one column."""
    raw = responses(spark, data_dir)
    if column not in raw.columns:
        raise ValueError(f"unknown column {column!r}")
    answered = raw.where(F.col(column).isNotNull())
    per = answered.groupBy(F.col(column).alias("ANSWER")).agg(
        F.count(F.lit(1)).alias("COUNT"), F.sum("weight").alias("WEIGHTED")
    )
    totals = answered.agg(F.count(F.lit(1)).alias("_n"), F.sum("weight").alias("_w"))
    return attach_totals(per, totals).select(
        "ANSWER", "COUNT", "WEIGHTED",
        pct("COUNT", "_n", precision).alias("PCT"),
        pct("WEIGHTED", "_w", precision).alias("WEIGHTED_PCT"),
    )


def multi_choice_stats(spark: SparkSession, data_dir: str, prefix: str = "q62_", precision: int = 1) -> DataFrame:
    """Per-option counts and percentages relative to respondents who answered the question at all."""
    raw = responses(spark, data_dir)
    cols = columns_with_prefix(raw, prefix)
    if not cols:
        raise ValueError(f"no column starts with {prefix!r}")
    any_answer = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    row = raw.agg(
        F.count_if(any_answer).alias("_base_n"),
        F.sum(F.when(any_answer, F.col("weight"))).alias("_base_w"),
        *[F.struct(F.count(c).alias("n"), F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("weight"))), F.lit(0.0)).alias("w")).alias(f"_o{i}") for i, c in enumerate(cols)],
    )
    long = labelled_unpivot(row, ["_base_n", "_base_w"], [(c[len(prefix):], f"_o{i}") for i, c in enumerate(cols)], "OPTION", "_s")
    return long.select(
        "OPTION",
        F.col("_s.n").alias("COUNT"),
        F.col("_s.w").alias("WEIGHTED"),
        pct("_s.n", "_base_n", precision).alias("PCT"),
        pct("_s.w", "_base_w", precision).alias("WEIGHTED_PCT"),
    )


def matrix_stats(
    spark: SparkSession, data_dir: str, prefix: str = "q70_", value_order: list[str] = SATISFACTION, precision: int = 1
) -> DataFrame:
    """Answer distribution of each rating item, counted and weighted, with the scale position."""
    raw = responses(spark, data_dir)
    cols = columns_with_prefix(raw, prefix)
    if not cols:
        raise ValueError(f"no column starts with {prefix!r}")
    cells = labelled_unpivot(raw, ["weight"], [(c[len(prefix):], c) for c in cols], "ITEM", "VALUE").where(F.col("VALUE").isNotNull())
    per = cells.groupBy("ITEM", "VALUE").agg(F.count(F.lit(1)).alias("COUNT"), F.sum("weight").alias("WEIGHTED"))
    item = Window.partitionBy("ITEM")
    order = F.array_position(F.array(*[F.lit(v) for v in value_order]), F.col("VALUE")).cast("int")
    return per.select(
        "ITEM", "VALUE",
        F.when(order > 0, order).alias("VALUE_ORDER"),
        "COUNT", "WEIGHTED",
        pct("COUNT", F.sum("COUNT").over(item), precision).alias("PCT"),
        pct("WEIGHTED", F.sum("WEIGHTED").over(item), precision).alias("WEIGHTED_PCT"),
    )


def weighted_crosstab(
    spark: SparkSession, data_dir: str, row: str = "YEARS_EXPERIENCE", column: str = "JOB_LEVEL", precision: int = 1
) -> DataFrame:
    """Weighted share of each ``column`` answer within each ``row`` answer, for kept respondents.

    Rows and columns are cleaned single-choice labels; respondents missing
    either answer are left out.  Shares sum to 100 within each row answer.
    """
    kept = kept_respondents(responses(spark, data_dir)).where(F.col(row).isNotNull() & F.col(column).isNotNull())
    cells = kept.groupBy(F.col(row).alias("ROW_ANSWER"), F.col(column).alias("COLUMN_ANSWER")).agg(
        F.count(F.lit(1)).alias("RESPONDENTS"), F.sum("WEIGHT").alias("WEIGHTED")
    )
    share = pct("WEIGHTED", F.sum("WEIGHTED").over(Window.partitionBy("ROW_ANSWER")), precision)
    return cells.withColumn("WEIGHTED_PCT", share)


def question_types(raw: DataFrame, prefixes: list[str]) -> dict[str, str]:
    """'single', 'multi', 'matrix' or 'unanswered' per question, from its columns (one probe for all with several).

    Options of a multi-choice question hold their own label only, items of a
    matrix different answers; columns without any answer can be either.
    """
    columns = {prefix: columns_with_prefix(raw, prefix) for prefix in prefixes}
    if unknown := [prefix for prefix, found in columns.items() if not found]:
        raise ValueError(f"no column starts with {unknown[0]!r}")
    several = [prefix for prefix, found in columns.items() if len(found) > 1]
    kinds = dict.fromkeys(prefixes, "single")
    if several:
        differ = {p: F.array(*[F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in columns[p]]) for p in several}
        answered = {p: F.count(F.coalesce(*[F.col(c).cast("string") for c in columns[p]])) > 0 for p in several}
        kind = [F.when(F.array_contains(differ[p], True), "matrix").when(answered[p], "multi").otherwise("unanswered") for p in several]
        kinds |= zip(several, raw.agg(*kind).first(), strict=True)
    return kinds


def question_type(raw: DataFrame, prefix: str) -> str:
    """Type of one question; one without any answer counts as multi-choice."""
    kind = question_types(raw, [prefix])[prefix]
    return "multi" if kind == "unanswered" else kind


QUESTION_COLUMNS = ["QTYPE", "ITEM", "OPTION", "COUNT", "WEIGHTED", "PCT", "WEIGHTED_PCT"]


def question_stats(spark: SparkSession, data_dir: str, prefix: str = "q62_", precision: int = 1) -> DataFrame:
    """Statistics of any question, with the treatment chosen from its columns."""
    raw = responses(spark, data_dir)
    kind = question_type(raw, prefix)
    null = F.lit(None).cast("string")
    if kind == "single":
        out = single_choice_stats(spark, data_dir, columns_with_prefix(raw, prefix)[0], precision)
        out = out.select(null.alias("ITEM"), F.col("ANSWER").alias("OPTION"), "COUNT", "WEIGHTED", "PCT", "WEIGHTED_PCT")
    elif kind == "multi":
        out = multi_choice_stats(spark, data_dir, prefix, precision).select(null.alias("ITEM"), "OPTION", "COUNT", "WEIGHTED", "PCT", "WEIGHTED_PCT")
    else:
        out = matrix_stats(spark, data_dir, prefix, precision=precision).select(
            "ITEM", F.col("VALUE").alias("OPTION"), "COUNT", "WEIGHTED", "PCT", "WEIGHTED_PCT"
        )
    return out.select(F.lit(kind).alias("QTYPE"), *QUESTION_COLUMNS[1:])


@dataclass(frozen=True)
class Mask:
    """A boolean condition over survey answers, combined with &, | and ~."""

    kind: str
    question: str | None = None
    value: str | None = None
    option: str | None = None
    item: str | None = None
    parts: tuple = ()

    def __and__(self, other: "Mask") -> "Mask":
        return Mask("and", parts=(self, other))

    def __or__(self, other: "Mask") -> "Mask":
        return Mask("or", parts=(self, other))

    def __invert__(self) -> "Mask":
        return Mask("not", parts=(self,))

    def questions(self) -> set[str]:
        return {self.question or ""} if self.kind == "leaf" else set().union(*[part.questions() for part in self.parts])


def answer(question: str, value: str | None = None, option: str | None = None, item: str | None = None) -> Mask:
    """Condition on one question: value (single/matrix) or option (multi)."""
    return Mask("leaf", question=question, value=value, option=option, item=item)


def mask_column(raw: DataFrame, mask: Mask) -> Column:
    """Boolean column for a mask; wrong arguments raise an error at once.

    The types of all its questions are looked up together.  A question that
    nobody answered takes the arguments of either type and is false for all.
    """
    columns = {}
    for q in sorted(mask.questions()):
        columns[q] = columns_with_prefix(raw, q if q.endswith("_") else f"{q}_") or [c for c in raw.columns if c == q]
        if not q or not columns[q]:
            raise ValueError(f"unknown question {q!r}")
    prefixes = {q: q if q.endswith("_") else f"{q}_" for q, found in columns.items() if len(found) > 1}
    kinds = question_types(raw, list(prefixes.values())) if prefixes else {}
    return _condition(mask, columns, {q: kinds[prefix] for q, prefix in prefixes.items()})


def _condition(mask: Mask, columns: dict[str, list[str]], kinds: dict[str, str]) -> Column:
    parts = [_condition(part, columns, kinds) for part in mask.parts]
    if mask.kind != "leaf":
        return {"and": lambda: parts[0] & parts[1], "or": lambda: parts[0] | parts[1], "not": lambda: ~parts[0]}[mask.kind]()
    q = mask.question
    cols, kind = columns[q], kinds.get(q, "single")
    given = tuple(a for a in ("option", "item", "value") if getattr(mask, a) is not None)
    if kind == "unanswered":
        kind = "multi" if given == ("option",) else "matrix"
    wanted = {"single": ("value",), "multi": ("option",), "matrix": ("item", "value")}[kind]
    if given != wanted:
        raise ValueError(f"{kind} question {q!r} needs {' and '.join(wanted)}, not {' and '.join(given) or 'nothing'}")
    if kind == "single":
        cond = F.col(cols[0]) == F.lit(mask.value)
    else:
        named = mask.option or mask.item
        col = next((c for c in cols if c in (named, f"{q.rstrip('_')}_{named}")), None)
        if col is None:
            raise ValueError(f"{q!r} has no {wanted[0]} {named!r}")
        cond = F.col(col).isNotNull() if kind == "multi" else F.col(col) == F.lit(mask.value)
    return F.coalesce(cond, F.lit(False))


DEFAULT_MASK = (answer("q02", value="Woman") & answer("q62", option="helix")) | ~answer("q70", item="accuracy", value="Very satisfied")


def mask_subset(spark: SparkSession, data_dir: str, mask: Mask = DEFAULT_MASK) -> DataFrame:
    """Respondents for whom the mask is true."""
    raw = responses(spark, data_dir)
    return raw.where(mask_column(raw, mask)).select(F.col("resp_id").alias("RESP_ID"))


def satisfaction_by_assistant(spark: SparkSession, data_dir: str, scale: list[str] = SATISFACTION) -> DataFrame:
    """Weighted mean satisfaction of each coding assistant's users, next to that of all respondents.

    A respondent's score is the mean place on the scale over the rated items;
    those who rated none are left out everywhere.
    """
    raw = responses(spark, data_dir)
    places = F.create_map(*[F.lit(x) for place, answer in enumerate(scale, 1) for x in (answer, place)])
    rated = mean_horizontal(*[places[F.col(c)] for c in columns_with_prefix(raw, "q70_")])
    chosen = F.array_distinct(non_null_array(*columns_with_prefix(raw, "q62_")))
    scored = raw.select("weight", rated.alias("_score"), chosen.alias("_chosen")).where(F.col("_score").isNotNull())
    weighted = F.try_divide(F.sum(F.col("weight") * F.col("_score")), F.sum("weight"))
    per = scored.select("weight", "_score", F.explode("_chosen").alias("ASSISTANT")).groupBy("ASSISTANT")
    per = per.agg(F.count(F.lit(1)).alias("RESPONDENTS"), weighted.alias("SCORE"))
    return attach_totals(per, scored.agg(weighted.alias("OVERALL_SCORE")))


# Reference SQL (DuckDB dialect).

_KEPT = """
SELECT resp_id AS RESP_ID, q01_country AS COUNTRY, q02_gender AS GENDER,
       CASE WHEN q03_age_range = '60 or older' THEN '60+' ELSE q03_age_range END AS AGE_RANGE,
       CASE WHEN starts_with(q12_education, 'Primary') THEN 'Elementary' WHEN starts_with(q12_education, 'Secondary') THEN 'High School'
            WHEN starts_with(q12_education, 'Some college') THEN 'Some College' WHEN starts_with(q12_education, 'Bachelor''s') THEN 'Bachelors'
            WHEN starts_with(q12_education, 'Master''s') THEN 'Masters' WHEN starts_with(q12_education, 'Professional') THEN 'Professional'
            WHEN starts_with(q12_education, 'Doctoral') THEN 'Doctorate' WHEN starts_with(q12_education, 'I never completed') THEN 'None'
            ELSE q12_education END AS EDUCATION,
       q24_job_level AS JOB_LEVEL,
       CASE WHEN q25_years_experience = 'I don''t have any professional coding experience' THEN '0'
            WHEN regexp_replace(regexp_replace(q25_years_experience, ' years', ''), ' year', '') = 'Less than 1' THEN '<1'
            ELSE regexp_replace(regexp_replace(q25_years_experience, ' years', ''), ' year', '') END AS YEARS_EXPERIENCE,
       weight AS WEIGHT, *
FROM survey_responses
"""

KEPT_RESPONDENTS_SQL = f"SELECT * FROM ({_KEPT}) WHERE GENDER IS NOT NULL AND EDUCATION IS NOT NULL AND EDUCATION <> 'Other'"

COUNTRY_COUNTS_SQL = f"""
SELECT COUNTRY, count(DISTINCT RESP_ID) AS RESPONDENTS,
       row_number() OVER (ORDER BY count(DISTINCT RESP_ID) DESC, COUNTRY NULLS LAST) AS RANK
FROM ({KEPT_RESPONDENTS_SQL}) GROUP BY 1
"""

EXPERIENCE_HISTOGRAM_SQL = f"SELECT YEARS_EXPERIENCE, count(DISTINCT RESP_ID) AS RESPONDENTS FROM ({KEPT_RESPONDENTS_SQL}) GROUP BY 1"

SINGLE_CHOICE_STATS_SQL = """
SELECT q03_age_range AS ANSWER, count(*) AS COUNT, sum(weight) AS WEIGHTED,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS PCT, round(100.0 * sum(weight) / sum(sum(weight)) OVER (), 1) AS WEIGHTED_PCT
FROM survey_responses WHERE q03_age_range IS NOT NULL GROUP BY 1
"""

MATRIX_STATS_SQL = """
WITH c AS (SELECT weight, substr(name, 5) AS ITEM, VALUE
           FROM (UNPIVOT (SELECT weight, q70_accuracy, q70_speed, q70_privacy, q70_cost FROM survey_responses)
                 ON q70_accuracy, q70_speed, q70_privacy, q70_cost INTO NAME name VALUE VALUE))
SELECT ITEM, VALUE,
       CAST(CASE VALUE WHEN 'Very dissatisfied' THEN 1 WHEN 'Dissatisfied' THEN 2 WHEN 'Neutral' THEN 3
                       WHEN 'Satisfied' THEN 4 WHEN 'Very satisfied' THEN 5 END AS INT) AS VALUE_ORDER,
       count(*) AS COUNT, sum(weight) AS WEIGHTED,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY ITEM), 1) AS PCT,
       round(100.0 * sum(weight) / sum(sum(weight)) OVER (PARTITION BY ITEM), 1) AS WEIGHTED_PCT
FROM c WHERE VALUE IS NOT NULL GROUP BY 1, 2
"""

MASK_SUBSET_SQL = """
SELECT resp_id AS RESP_ID FROM survey_responses
WHERE (coalesce(q02_gender = 'Woman', false) AND q62_helix IS NOT NULL) OR NOT coalesce(q70_accuracy = 'Very satisfied', false)
"""

# Option columns of the three multi-choice questions of the export, in table order.
_OPTIONS = {
    "q44_": ["q44_python", "q44_javascript", "q44_typescript", "q44_java", "q44_c_cpp", "q44_csharp", "q44_go",
             "q44_rust", "q44_sql", "q44_r", "q44_other"],
    "q62_": ["q62_helix", "q62_orbit", "q62_nimbus", "q62_lumen", "q62_tessel", "q62_brightline", "q62_none"],
    "q63_": ["q63_completion", "q63_explain", "q63_debug", "q63_tests", "q63_docs", "q63_refactor", "q63_review",
             "q63_learn"],
}


def _opts_sql(prefix: str) -> str:
    return "list_filter([" + ", ".join(_OPTIONS[prefix]) + "], lambda x: x IS NOT NULL)"


def _one_or_null(col: str) -> str:
    return f"CASE WHEN len({col}) = 0 THEN [NULL::VARCHAR] ELSE {col} END"


def _wt(col: str) -> str:
    return f"CASE WHEN len({col}) > 0 THEN 1.0 / len({col}) ELSE 0.0 END"


SURVEY_LONG_SQL = f"""
WITH k AS (SELECT *, {_opts_sql("q44_")} AS langs, {_opts_sql("q62_")} AS assts, {_opts_sql("q63_")} AS feats
           FROM ({KEPT_RESPONDENTS_SQL}))
SELECT RESP_ID, COUNTRY, GENDER, AGE_RANGE, EDUCATION, JOB_LEVEL, YEARS_EXPERIENCE,
       a.CS_LANG, len(langs)::INT AS CS_LANG_COUNT, {_wt("langs")} AS CS_LANG_WT,
       b.AI_ASST, len(assts)::INT AS AI_ASST_COUNT, {_wt("assts")} AS AI_ASST_WT,
       c.AI_FEATURE, len(feats)::INT AS AI_FEATURE_COUNT, {_wt("feats")} AS AI_FEATURE_WT, WEIGHT
FROM k
CROSS JOIN LATERAL (SELECT unnest({_one_or_null("k.langs")}) AS CS_LANG) a
CROSS JOIN LATERAL (SELECT unnest({_one_or_null("k.assts")}) AS AI_ASST) b
CROSS JOIN LATERAL (SELECT unnest({_one_or_null("k.feats")}) AS AI_FEATURE) c
"""

_WEIGHTS_Q62 = f"""
SELECT GENDER, unnest(opts) AS OPTION, 1.0 / len(opts) AS W
FROM (SELECT *, {_opts_sql("q62_")} AS opts FROM ({KEPT_RESPONDENTS_SQL})) WHERE len(opts) > 0
"""

OPTION_PARETO_SQL = f"""
WITH s AS (SELECT OPTION, sum(W) AS SCORE FROM ({_WEIGHTS_Q62}) GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY SCORE DESC, OPTION) AS RANK, 100 * SCORE / sum(SCORE) OVER () AS PCT FROM s)
SELECT RANK::INT AS RANK, OPTION, SCORE, PCT, sum(PCT) OVER (ORDER BY RANK) AS CUM_PCT FROM r WHERE RANK <= 10
"""

GENDER_BARBELL_SQL = f"""
WITH w AS ({_WEIGHTS_Q62}),
     g AS (SELECT OPTION, sum(W) FILTER (WHERE GENDER = 'Man') AS m, sum(W) FILTER (WHERE GENDER = 'Woman') AS f FROM w GROUP BY 1),
     p AS (SELECT RANK, OPTION FROM ({OPTION_PARETO_SQL}))
SELECT p.RANK, p.OPTION, 100 * coalesce(g.m, 0) / (SELECT sum(m) FROM g) AS MAN_PCT,
       100 * coalesce(g.f, 0) / (SELECT sum(f) FROM g) AS WOMAN_PCT
FROM p LEFT JOIN g USING (OPTION)
"""

_BASE_Q62 = "(" + " OR ".join(f"{c} IS NOT NULL" for c in _OPTIONS["q62_"]) + ")"

MULTI_CHOICE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c[4:]}' AS OPTION, count({c}) AS COUNT, coalesce(sum(weight) FILTER (WHERE {c} IS NOT NULL), 0) AS WEIGHTED, "
    f"round(100.0 * count({c}) / count(*) FILTER (WHERE {_BASE_Q62}), 1) AS PCT, "
    f"round(100.0 * coalesce(sum(weight) FILTER (WHERE {c} IS NOT NULL), 0) / sum(weight) FILTER (WHERE {_BASE_Q62}), 1) AS WEIGHTED_PCT "
    "FROM survey_responses"
    for c in _OPTIONS["q62_"]
)

QUESTION_STATS_SQL = f"SELECT 'multi' AS QTYPE, NULL::VARCHAR AS ITEM, * FROM ({MULTI_CHOICE_STATS_SQL})"

WEIGHTED_CROSSTAB_SQL = f"""
SELECT YEARS_EXPERIENCE AS ROW_ANSWER, JOB_LEVEL AS COLUMN_ANSWER, count(*) AS RESPONDENTS, sum(WEIGHT) AS WEIGHTED,
       round(100.0 * sum(WEIGHT) / sum(sum(WEIGHT)) OVER (PARTITION BY YEARS_EXPERIENCE), 1) AS WEIGHTED_PCT
FROM ({KEPT_RESPONDENTS_SQL}) WHERE YEARS_EXPERIENCE IS NOT NULL AND JOB_LEVEL IS NOT NULL GROUP BY 1, 2
"""

_PLACES = ", ".join(f"list_position(['Very dissatisfied', 'Dissatisfied', 'Neutral', 'Satisfied', 'Very satisfied'], q70_{item})"
                    for item in ("accuracy", "speed", "privacy", "cost"))
SATISFACTION_BY_ASSISTANT_SQL = f"""
WITH s AS (SELECT *, list_avg(list_filter([{_PLACES}], lambda x: x > 0)) AS score FROM survey_responses),
     r AS (SELECT * FROM s WHERE score IS NOT NULL),
     a AS (SELECT DISTINCT resp_id, weight, score, option FROM (UNPIVOT r ON COLUMNS('q62_.*') INTO NAME question VALUE option))
SELECT option AS ASSISTANT, count(*) AS RESPONDENTS, sum(weight * score) / sum(weight) AS SCORE,
       (SELECT sum(weight * score) / sum(weight) FROM r) AS OVERALL_SCORE
FROM a GROUP BY 1
"""
