"""Recurring lines found by a fixed-depth tree of line templates.

Lines are parsed as log messages are: tokens with a digit are variable fields
and are masked, then lines are filed by their number of tokens and their leading
tokens.  In each leaf the most frequent line and those like it share a template,
then the most frequent one of the rest, and so on.  Templates that recur across
unrelated documents are boilerplate and are dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.llm.near_duplicates import near_duplicates
from weekwise.operators.joins import checked_broadcast

# A whole token with a digit in it.
VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"

# Lines to drop, over all documents, that every executor can hold (about 40 MB).
SMALL_LINES = 2_000_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _form(line: Column) -> Column:
    """A line with its variable fields masked; one that has no word besides them stays as it is, or all numbers would be alike."""
    line = F.trim(line)
    masked = F.regexp_replace(line, VARIABLE, "<*>")
    return F.when(F.regexp_like(line, F.lit("[0-9]")) & F.regexp_like(masked, F.lit(r"\p{L}")), masked).otherwise(line)


def _key(doc_id: Column, text: Column) -> Column:
    """What tells documents apart; those without an id are told apart by their texts."""
    return F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))


def _leaf(form: Column, depth: int) -> Column:
    """Hash of a line's number of tokens and of its first ``depth`` tokens."""
    return F.xxhash64(_spaces(form), F.substring_index(form, " ", depth))


def _spaces(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))


def templates_of_leaf(lines: pd.DataFrame, similarity: float, min_docs: int) -> pd.DataFrame:
    """Columns ``line`` and ``template`` (hash of its most frequent line) for lines of equally many tokens.

    Lines are alike if they share ``similarity`` of their tokens and half of
    their words.  Lines that are in too few documents together to be
    boilerplate stay templates of their own.
    """
    lines = lines.sort_values(["docs", "line"], ascending=[False, True])
    codes, names = pd.factorize(np.array([t for form in lines["form"] for t in form.split(" ")], object))
    codes = codes.reshape(len(lines), -1)
    is_word = np.array([any(map(str.isalpha, name)) for name in names])
    line, docs = lines["line"].to_numpy(), lines["docs"].to_numpy()
    template, left = line.copy(), np.arange(len(lines))

    def alike(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        same, words = rows == centre, is_word[rows]
        shared = (same & words).sum(axis=1)
        return (same.sum(axis=1) >= similarity * rows.shape[1]) & (shared > 0) & (2 * shared >= words.sum(axis=1))

    while len(left) and docs[left].sum() >= min_docs:
        rows = codes[left]
        like = alike(rows, rows[0])
        like[0] = True
        if like.sum() > 2:
            usual = [np.unique(column, return_counts=True) for column in rows[like].T]
            like |= alike(rows, np.array([values[counts.argmax()] for values, counts in usual]))
        template[left[like]] = line[left[0]]
        left = left[~like]
    return pd.DataFrame({"line": line, "template": template})


def _filed_lines(texts: DataFrame, depth: int, min_docs: int) -> DataFrame:
    """Columns ``doc_id``, ``raw`` (hash as found), ``leaf``, ``line`` (hash of the form) and ``form`` of the lines that can be boilerplate.

    Lines of one template have equally many tokens and the same first ones, once
    variable fields are masked.  Less than ``min_docs`` such lines make no
    boilerplate; they are nearly all of a usual corpus and are not looked at further.
    """
    lines = texts.select("doc_id", F.explode(_lines(F.col("text"))).alias("text")).where(F.regexp_like("text", F.lit(r"[^\s\p{Z}]")))
    line = F.trim("text")
    start = F.regexp_replace(F.substring_index(line, " ", depth), VARIABLE, "<*>")
    lines = lines.select("doc_id", "text", F.xxhash64(_spaces(line), start).alias("start"))
    frequent = lines.groupBy("start").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("start").checkpoint()
    filed = lines.join(checked_broadcast(frequent), "start", "left_semi").select("doc_id", F.xxhash64("text").alias("raw"), _form(F.col("text")).alias("form")).checkpoint()
    return filed.select("doc_id", "raw", _leaf(F.col("form"), depth).alias("leaf"), F.xxhash64("form").alias("line"), "form")


def _boilerplate(docs: DataFrame, *, depth: int = 4, similarity: float = 0.7, min_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """The result of :func:`common_templates`, and the :func:`_filed_lines` of all documents."""
    texts = docs.where("text is not null").select(_key(F.col("id"), F.col("text")).alias("doc_id"), "text")
    filed = _filed_lines(texts, depth, min_docs)
    seen = filed.select("doc_id", "leaf", "line").distinct()

    counts = seen.groupBy("leaf", "line").agg(F.count("*").alias("docs")).checkpoint()
    several = counts.groupBy("leaf").agg(F.count("*").alias("lines"), F.sum("docs").alias("docs")).where((F.col("lines") > 1) & (F.col("docs") >= min_docs))
    varied = filed.select("leaf", "line", "form").distinct().join(several.select("leaf"), "leaf", "left_semi").join(counts, ["leaf", "line"])
    found = varied.groupBy("leaf").applyInPandas(lambda leaf: templates_of_leaf(leaf, similarity, min_docs), "line long, template long").checkpoint()

    # only documents with a template that recurs at all need to be told from their copies
    template = F.coalesce("template", "line").alias("template")
    frequent = counts.join(found, "line", "left").select("line", "docs", template)
    frequent = frequent.join(frequent.groupBy("template").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs), "template", "left_semi").select("line", "template").checkpoint()
    placed = filed.join(frequent, "line").select("doc_id", "template").distinct().checkpoint()
    holders = texts.join(checked_broadcast(placed.select("doc_id").distinct().checkpoint()), "doc_id", "left_semi")
    copies = near_duplicates(holders, words=5, similarity=0.8, chunk_symbols=5).where("doc_id != component_id").select("doc_id", "component_id").distinct()
    groups = placed.join(copies, "doc_id", "left").select("template", F.coalesce("component_id", "doc_id").alias("group"))
    common = groups.distinct().groupBy("template").count().where(F.col("count") >= min_docs)
    return frequent.join(common, "template", "left_semi").select("line", "template"), filed


def common_templates(docs: DataFrame, **options) -> DataFrame:
    """From ``id`` and ``text``: columns ``line`` (hash of a line with its variable fields masked) and ``template`` of all lines whose template is boilerplate.

    Options are ``depth`` (leading tokens by which lines are filed, 4),
    ``similarity`` (share of tokens that lines of a template have in common, 0.7)
    and ``min_docs`` (10).  A template has to occur in ``min_docs`` unrelated
    documents: near-duplicates count as one, so the lines of a text that was
    copied as a whole are not boilerplate.
    """
    return _boilerplate(docs, **options)[0]


def drop_common_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text_col``; other columns as given.

    An ``n_chars`` column follows the new text.  A null text stays null, a text
    of nothing but boilerplate becomes empty, and lines of white space stay.
    Options as for :func:`common_templates`.
    """
    common, lines = _boilerplate(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), **options)
    found = lines.join(common.select("line"), "line", "left_semi").groupBy("doc_id").agg(F.collect_set("raw").alias("_common")).checkpoint()
    if (found.agg(F.sum(F.size("_common") + 1)).first()[0] or 0) <= SMALL_LINES:
        found = F.broadcast(found)  # texts need not move
    doc = docs.select(F.struct("*").alias("doc"), _key(F.col(id_col), F.col(text_col)).alias("doc_id")).join(found, "doc_id", "left")
    old = F.col("doc")[text_col]
    kept = F.array_join(F.filter(_lines(old), lambda x: ~F.array_contains("_common", F.xxhash64(x))), "\n")
    doc = doc.select("doc", F.when(F.col("_common").isNull() | old.isNull(), old).otherwise(kept).alias("text"))
    new = {text_col: F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return doc.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
