"""Licences of files: notices matched to templates, and licence files that hold for their folders.

A notice may fill a file, a comment, a paragraph or a line, so each of these is
compared with the texts of common licences by the cosine of TF-IDF vectors.
Words that no licence uses count as rare, so a notice has to make up most of
what it is found in.  All of that happens within the row of a file.  A file
without a notice of its own inherits that of the nearest folder above it that
has a licence file.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.llm.licence_texts import TEMPLATES

LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([.-][a-z0-9.-]+)?$"
# Every notice has one of these words; texts without them are not looked at.
NOTICE = r"(?i)licen[cs]e|permission|permitted|redistribut"
COPYRIGHT_LINE = r"(?i)^[^\p{L}\p{N}]*copyright\b"
COMMENT_LINE = r"^\s*($|#|//|/?\*|--|;|%)"
BLOCK_COMMENT = r"(?s)^\s*/\*(.*?)\*/"


def words(text: Column) -> Column:
    """Distinct words in lower case; dots and hyphens within a word, as in version numbers, belong to it."""
    tokens = F.split(F.lower(text), r"[^\p{L}\p{N}.-]+")
    return F.array_remove(F.array_distinct(F.transform(tokens, lambda t: F.btrim(t, F.lit(".-")))), "")


def passages(text: Column) -> Column:
    """The parts of a text that may be a notice: the whole, the comment at its top, its paragraphs and its lines, without copyright lines."""

    def parts(lines: Column) -> Column:
        joined = F.array_join(lines, "\n")
        code = F.array_position(F.transform(lines, lambda x: ~F.regexp_like(x, F.lit(COMMENT_LINE))), True)
        top = F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0)).cast("int")), "\n")
        spaced = F.transform(lines, lambda x: F.when(F.regexp_like(x, F.lit(r"[\p{L}\p{N}]")), x).otherwise(""))
        paragraphs = F.split(F.array_join(spaced, "\n"), "\n\n+")
        return F.array_distinct(F.concat(F.array(joined, top, F.regexp_extract(joined, BLOCK_COMMENT, 1)), paragraphs, lines))

    found = _with(F.filter(F.split(text, "\n"), lambda x: ~F.regexp_like(x, F.lit(COPYRIGHT_LINE))), parts)
    return F.filter(found, lambda x: F.regexp_like(x, F.lit(NOTICE)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def notice(files: DataFrame, templates: dict[str, list[str]], least: float) -> Column:
    """The notice in column ``text`` as ``matched``, ``score`` and ``licence``; null without one.

    Of several notices the one that shares most with its template counts, then
    the closer one, then the last by name.
    """
    texts = [(k, name, f) for k, (name, f) in enumerate((n, f) for n, forms in templates.items() for f in [*forms, f"SPDX-License-Identifier: {n}"])]
    terms = files.sparkSession.createDataFrame(texts, "k int, licence string, text string").select("k", words(F.col("text")).alias("words")).collect()
    holders: dict[str, list[int]] = {}
    for row in terms:
        for term in row["words"]:
            holders.setdefault(term, []).append(row["k"])
    vocabulary = F.split(F.lit(" ".join(holders)), " ")
    seen = files.select(F.explode(F.array_intersect(words(F.col("text")), vocabulary)).alias("term")).groupBy("term").count()
    counts, total = {r["term"]: r["count"] for r in seen.collect()}, files.count()
    weight = {term: (math.log((total + 1) / (counts.get(term, 0) + 1)) + 0.01) ** 2 for term in holders}
    rarest = (math.log(total + 1) + 0.01) ** 2
    known = F.from_json(F.lit(json.dumps({t: {"w": weight[t], "held": held} for t, held in holders.items()})), "map<string, struct<w: double, held: array<int>>>")
    norms = {row["k"]: sum(weight[t] for t in row["words"]) for row in terms}
    forms = F.from_json(F.lit(json.dumps([{"k": k, "licence": name, "norm": norms[k]} for k, name, _ in texts])), "array<struct<k: int, licence: string, norm: double>>")

    def total_weight(infos: Column, start: Column) -> Column:
        return F.aggregate(infos, start, lambda a, i: a + i["w"])

    def best_form(infos: Column, length: Column) -> Column:
        def compare(form: Column) -> Column:
            shared = total_weight(F.filter(infos, lambda i: F.array_contains(i["held"], form["k"])), F.lit(0.0))
            return _with(shared, lambda w: F.struct(w.alias("matched"), (w / F.sqrt(length * form["norm"])).alias("score"), form["licence"].alias("licence")))

        return F.array_max(F.filter(F.transform(forms, compare), lambda m: m["score"] >= least))

    def match(passage: Column) -> Column:
        def weigh(found: Column) -> Column:
            infos = F.transform(F.array_intersect(found, vocabulary), lambda t: known[t])
            return _with(infos, lambda i: _with(total_weight(i, (F.size(found) - F.size(i)) * F.lit(rarest)), lambda length: best_form(i, length)))

        return _with(words(passage), weigh)

    return F.when(F.regexp_like("text", F.lit(NOTICE)), F.array_max(F.transform(passages(F.col("text")), match)))


def licences(files: DataFrame, *, id_col: str, path_col: str, text_col: str = "text", templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence of every file: ``file_id``, ``licence``, ``score``, ``inherited_from``.

    ``inherited_from`` is the folder whose licence file applies, null for a
    file with a notice of its own; without either, ``licence`` is null.  Of
    several licence files in a folder the best match holds.  Null texts and
    paths have no notice and no folder.  Every row is a file of its own, also
    where ids are null or repeated.
    """
    files = files.select(F.col(id_col).alias("file_id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")
    places = files.select("file_id", folder.alias("folder"), F.element_at(parts, -1).alias("name"), notice(files, templates, least).alias("own")).checkpoint()
    declared = places.where(F.regexp_like("name", F.lit(LICENCE_FILE)) & F.col("own").isNotNull())
    declared = declared.groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("from_folder"))

    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    folders = places.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(declared, "above").groupBy("folder").agg(F.max_by(F.struct("above", "from_folder"), F.length("above")).alias("near"))
    mine = F.col("own").isNotNull()
    return places.join(nearest, "folder", "left").select(
        "file_id",
        F.coalesce("own.licence", "near.from_folder.licence").alias("licence"),
        F.coalesce("own.score", "near.from_folder.score").alias("score"),
        F.when(~mine, F.col("near.above")).alias("inherited_from"),
    )
