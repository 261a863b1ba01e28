"""Secrets in documents, found through a trigram index.

From each rule's pattern follow the strings that a match must contain, and
from these a Boolean query: one of several sets of trigrams has to be present.
Postings are kept for the trigrams that some rule asks for, intersected per
rule, and only the documents left are searched with the pattern itself.  A
rule without such strings is run over every document.
"""

from __future__ import annotations

import re._constants as node
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``group`` of a match has to have at least ``least`` characters."""

    name: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^/\s:@]{1,100}:[^/\s:@]{1,100}@"),
)


def required_strings(pattern: str) -> set[str]:
    """Strings of which every match has one in it; empty if none of three characters can be named."""
    best: set[str] = set()

    def strings(items) -> list[set[str] | None]:
        """The strings that each item can stand for, None where they can't be listed."""
        found: list[set[str] | None] = []
        for kind, value in items:
            if kind is node.LITERAL:
                found.append({chr(value)})
            elif kind is node.SUBPATTERN:
                found.append(whole(value[3]))
            elif kind is node.BRANCH:
                options = [whole(branch) for branch in value[1]]
                found.append(None if None in options else set().union(*options))
            elif kind is node.MAX_REPEAT and value[:2] == (0, 1):
                option = whole(value[2])
                found.append(option and option | {""})
            else:
                found.append(None)
        return found

    def whole(items) -> set[str] | None:
        parts = strings(items)
        return None if None in parts else {"".join(p) for p in product(*parts)}

    run: list[set[str]] = []
    for part in [*strings(parser.parse(pattern)), None]:
        if part is not None:
            run.append(part)
            continue
        joined = {"".join(p) for p in product(*run)}
        if min(map(len, joined)) >= 3 and (not best or min(map(len, joined)) > min(map(len, best))):
            best = joined
        run = []
    return best


def trigram_query(rule: Rule) -> list[set[str]]:
    """Sets of lower-case trigrams; a document that the rule can match has all of one set."""
    return [{s[k : k + 3].lower() for k in range(len(s) - 2)} for s in sorted(required_strings(rule.pattern))]


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per ``doc_id`` the names of the rules whose trigram query it meets (documents without any are missing)."""
    asked = [(r.name, k, gram, len(grams)) for r in rules for k, grams in enumerate(trigram_query(r)) for gram in sorted(grams)]
    if not asked:
        return docs.select("doc_id", F.array().cast("array<string>").alias("rules")).limit(0)
    wanted = docs.sparkSession.createDataFrame(asked, "rule string, option int, gram string, needed int")
    lower = docs.select("doc_id", F.lower("text").alias("text"))
    grams = F.array(*[F.lit(g) for g in sorted({a[2] for a in asked})])
    postings = lower.select("doc_id", F.explode(F.filter(grams, lambda g: F.contains("text", g))).alias("gram"))
    met = postings.join(F.broadcast(wanted), "gram").groupBy("doc_id", "rule", "option", "needed").agg(F.count_distinct("gram").alias("n"))
    return met.where("n = needed").groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule, leftmost first and without overlap, as structs of start, order, kind and end.

    Positions follow from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(("(?i)" if rule.ignore_case else "") + rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(checked, F.length).alias("checked"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.name).alias("kind"), end.alias("end"))
        found = F.when(part["checked"] >= max(1, rule.least), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``secrets``: start, kind and end of all matches in code points, in order.

    A null or empty text has none.  Rows with equal or null ids are searched
    one by one.  Returns ``doc_id`` and ``secrets`` only.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.join(candidates(docs, rules), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    found = [
        F.when(F.array_contains("rules", r.name) | F.col("doc_id").isNull(), spans(F.col("text"), r, k)).otherwise(none)
        if required_strings(r.pattern)
        else spans(F.col("text"), r, k)
        for k, r in enumerate(rules)
    ]
    return docs.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Number of secrets of the three basic kinds in every document, and the places of all secrets."""
    base = [r.name for r in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_secrets(docs).withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(base)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
