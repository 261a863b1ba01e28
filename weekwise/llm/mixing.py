"""Mixing documents to target weights of domains that are known only softly.

A naive Bayes classifier learns the domains from a labelled table and gives
every document a probability for each.  Then every document gets a rate, the
number of times it is to be drawn on average.  The rates are those nonnegative
ones nearest to 1 whose expected tokens by domain match the targets; they are
found by projected gradient steps, each one aggregate over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_terms(docs: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept``, ``n_tokens`` and ``terms`` of every text.

    Tokens are the lower-case words, repeated ones included.  Terms are the
    distinct ones and the two-character endings of those that end in a symbol.
    Every step is a column of its own, so a text is cut into words only once.
    """
    words = F.split(F.translate(F.lower(F.coalesce("text", F.lit(""))), "\n\t", "  "), " ")
    ends = F.transform(F.filter("words", lambda w: F.right(w, F.lit(1)).isin(*"*$%&#|!")), lambda w: F.right(w, F.lit(2)))
    cut = docs.select(*kept, words.alias("tokens")).select(*kept, F.size("tokens").alias("n_tokens"), F.array_distinct("tokens").alias("words"))
    terms = F.when(F.size("ends") == 0, F.col("words")).otherwise(F.array_union("words", "ends"))
    return cut.select(*kept, "n_tokens", "words", ends.alias("ends")).select(*kept, "n_tokens", terms.alias("terms"))


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], *, docs_per_domain: int, terms_per_domain: int, evidence: float = 15.0, effect: float = 2.0) -> DataFrame:
    """Weights of the most telling terms: columns ``term`` and ``w_<k>`` for domain k.

    About ``docs_per_domain`` labelled documents of each domain are used,
    picked by a hash of the id, so the join with the texts broadcasts a bounded
    list; the model has at most ``terms_per_domain`` terms a domain.  A term whose
    log odds do not lead those of the other domains by ``effect``, or by no more
    than chance (``evidence``, about standard deviations), is left out: many
    common words that lean a little would outweigh the few that tell.  ``b_<k>``
    is what the absence of the term says.
    """
    labelled = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    shares = {r["domain"]: docs_per_domain / r["count"] for r in labelled.groupBy("domain").count().collect()}
    wanted = F.coalesce(*[F.when(F.col("domain") == d, F.lit(share)) for d, share in shares.items()], F.lit(0.0))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < wanted * (1 << 30))
    sampled = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "domain")), "doc_id")
    terms = with_terms(sampled, "domain").select("domain", F.explode_outer("terms").alias("term"))
    sizes = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    seen = [F.count(F.when(F.col("domain") == d, 1)) for d in domains]
    shares = terms.groupBy("term").agg(F.count("*").alias("n"), *[((c + 0.5) / (sizes.get(d, 0) + 1)).alias(f"s_{k}") for k, (d, c) in enumerate(zip(domains, seen, strict=True))]).where("n >= 5")
    odds = [F.ln(F.col(f"s_{k}") / (1 - F.col(f"s_{k}"))) for k in range(len(domains))]
    weighed = shares.select("term", "n", *[o.alias(f"w_{k}") for k, o in enumerate(odds)], *[F.ln(1 - F.col(f"s_{k}")).alias(f"b_{k}") for k in range(len(domains))])
    ordered = F.array_sort(F.array(*[F.col(f"w_{k}") for k in range(len(domains))]))
    lead = F.element_at(ordered, -1) - F.element_at(ordered, -2) if len(domains) > 1 else F.lit(0.0)
    return weighed.where((lead >= effect) & (lead * F.sqrt("n") >= evidence)).orderBy(F.desc(lead * F.sqrt("n")), "term").limit(terms_per_domain * len(domains)).drop("n")


def domain_posteriors(docs: DataFrame, model: DataFrame, priors: list[float]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and probabilities ``p_<k>``; a text without a known term keeps the prior ones."""
    n_domains = len(priors)
    # a line break is no term of any text: every document has it besides its own, so none is lost in the join
    mark = docs.sparkSession.range(1).select(F.lit("\n").alias("term"), *[F.lit(0.0).alias(c) for c in model.columns if c != "term"])
    terms = F.array_append("terms", F.lit("\n"))
    # no list is empty; a plain explode would test that first, by making every list twice
    rows = with_terms(docs, "doc_id").select("doc_id", "n_tokens", F.explode_outer(terms).alias("term"))
    known = rows.join(F.broadcast(model.unionByName(mark)), "term")
    scored = known.groupBy("doc_id", "n_tokens").agg(*[(F.sum(f"w_{k}") + math.log(p)).alias(f"w_{k}") for k, p in enumerate(priors)])
    best = F.greatest(*[F.col(f"w_{k}") for k in range(n_domains)])
    weights = [F.exp(F.col(f"w_{k}") - best) for k in range(n_domains)]
    return scored.select("doc_id", "n_tokens", *[(w / sum(weights[1:], weights[0])).alias(f"p_{k}") for k, w in enumerate(weights)])


def fit_rates(posteriors: DataFrame, targets: list[float], *, steps: int = 12, tolerance: float = 1e-4) -> tuple[Column, list[float]]:
    """The rate of a document as a column, and the expected share of tokens of each domain.

    The total is such that the domain with the largest target stays whole;
    scarcer ones get rates above 1 where they fall short.  A step moves every rate against the gradient
    of the squared error, scaled by the inverse of its curvature, and back to
    zero where it became negative; one that makes matters worse is halved.
    """
    n = len(targets)
    rate, p = F.lit(1.0), [F.col(f"p_{k}") for k in range(n)]
    wanted: list[float] = []
    shares = [0.0] * n
    before, held, size = rate, math.inf, [0.0] * n
    for _ in range(steps + 1):
        live = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        now = posteriors.agg(
            *[F.sum(rate * F.col("n_tokens") * p[k]).alias(f"t{k}") for k in range(n)],
            *[F.sum(live * p[i] * p[j]).alias(f"h{i}_{j}") for i in range(n) for j in range(i, n)],
        ).first()
        totals = [now[f"t{k}"] or 0.0 for k in range(n)]
        total = sum(totals)
        if not total:
            return F.lit(1.0), shares
        shares = [t / total for t in totals]
        if not wanted:
            main = max(range(n), key=targets.__getitem__)
            budget = totals[main] / targets[main]
            wanted = [w * budget for w in targets]
        error = [t - w for t, w in zip(totals, wanted, strict=True)]
        if max(map(abs, error)) <= tolerance * sum(wanted):
            break
        if (off := sum(e * e for e in error)) > held:
            size = [x / 2 for x in size]
            rate = F.greatest(F.lit(0.0), before - sum((p[k] * size[k] for k in range(1, n)), p[0] * size[0]))
            continue
        before, held = rate, off
        size = _solve([[now[f"h{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)], error)
        rate = F.greatest(F.lit(0.0), rate - sum((p[k] * size[k] for k in range(1, n)), p[0] * size[0]))
    return rate, shares


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solution of a small linear system; directions without curvature stay where they are."""
    n, scale = len(right), max(matrix[k][k] for k in range(len(right))) or 1.0
    rows = [[v + (scale * 1e-9 if i == j else 0.0) for j, v in enumerate(row)] + [right[i]] for i, row in enumerate(matrix)]
    for k in range(n):
        pivot = max(range(k, n), key=lambda r: math.fabs(rows[r][k]))
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for r in range(n):
            if r != k:
                rows[r] = [a - rows[r][k] * b for a, b in zip(rows[r], rows[k], strict=True)]
    return [row[n] for row in rows]


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, docs_per_domain: int = 2000, terms_per_domain: int = 2000) -> DataFrame:
    """Rate of every document: ``doc_id``, ``n_tokens``, ``rate`` and a probability ``p_<domain>`` for each domain.

    ``labelled`` has ``doc_id`` and ``domain``, ``targets`` the wanted share of
    tokens of each domain.  Null ids form one document, as do rows that repeat
    an id and length.  Without labelled rows nothing is known of the domains:
    they are equally likely, and every document has the rate 1.
    """
    domains = sorted(targets)
    weights = [targets[d] / sum(targets.values()) for d in domains]
    model = learn_domains(docs, labelled, domains, docs_per_domain=docs_per_domain, terms_per_domain=terms_per_domain).checkpoint()
    counts = {r["domain"]: r["count"] for r in labelled.where(F.col("domain").isin(domains)).groupBy("domain").count().collect()}
    priors = [(counts.get(d, 0) + 1) / (sum(counts.values()) + len(domains)) for d in domains]
    absent = model.agg(*[F.coalesce(F.sum(f"b_{k}"), F.lit(0.0)) for k in range(len(domains))]).first()
    priors = [p * math.exp(max(-600.0, b - max(absent))) for p, b in zip(priors, absent, strict=True)]
    found = domain_posteriors(docs, model, priors).checkpoint()
    rate = fit_rates(found, weights)[0] if counts else F.lit(1.0)
    return found.select("doc_id", "n_tokens", rate.alias("rate"), *[F.col(f"p_{k}").alias(f"p_{d}") for k, d in enumerate(domains)])


def domains_of_labels(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: ``toxic``, ``poor`` or ``good``."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good").alias("domain"))


def draw(docs: DataFrame, rates: DataFrame, whole: float = 0.95) -> DataFrame:
    """Every document as often as its rate says: its whole part, and once more by a hash of the id for the rest.

    Rates that differ from 1 by no more than ``1 - whole`` count as 1, so that
    small corrections do not cost or repeat text of the main domain.
    """
    rate = F.when(F.col("rate").between(whole, 2 - whole), 1.0).otherwise(F.col("rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
    changed = rates.select("doc_id", copies.alias("copies")).groupBy("doc_id").agg(F.min("copies").alias("copies")).where("copies != 1")
    doc = docs.select("doc_id", F.struct("*").alias("doc")).join(changed, "doc_id", "left")
    return doc.select("doc", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))).select("doc.*")
