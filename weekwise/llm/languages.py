"""Language identification by known words first, then by ever shorter character n-grams.

Words are runs of letters in lower case.  A word seen in training scores its
log frequency in each language.  An unseen word scores the mean log frequency
of its longest known character n-grams.  A text gets the language of the
highest sum.  Whether it is in that language at all shows in the share of its
words that are known there, against the share to be expected of such texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# Unseen words that a task remembers before it starts anew.
REMEMBERED = 200_000
# Words of a text that are looked up together.
WORDS_AT_ONCE = 20_000


def words_of(text: str | None) -> Iterator[str]:
    """Words in lower case; signs such as fractions and circled digits are no letters and make no word."""
    found = (match.group() for match in LETTERS.finditer((text or "").lower()))
    return (w for w in found if w.isalpha() or any(map(str.isalpha, w)))


def grams_of(word: str, n: int) -> list[str]:
    marked = f" {word} " if n > 1 else word
    return [marked[k : k + n] for k in range(len(marked) - n + 1)]


class WordScores(dict):
    """Row of each word in a table of scores per language; an unseen word gets its row, from its n-grams, when first asked for."""

    def __init__(self, languages: list[str], words: dict[str, int], word_scores: np.ndarray, grams: dict[str, int], gram_scores: np.ndarray, known: np.ndarray, coverage: np.ndarray):
        super().__init__(words)
        self.languages, self.words, self.grams, self.gram_scores = languages, words, grams, gram_scores
        self.longest = max(map(len, grams), default=0)
        self.scores = np.concatenate([word_scores, np.zeros((REMEMBERED, len(languages)))])
        self.known, self.coverage = np.concatenate([known, np.zeros((1, len(languages)), bool)]), coverage

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.clear()
            self.update(self.words)
            row = len(self)
        self.scores[row] = 0
        for n in range(self.longest, 0, -1):
            if found := [self.grams[g] for g in grams_of(word, n) if g in self.grams]:
                self.scores[row] = self.gram_scores[found].mean(axis=0)
                break
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of the likelihood, and its share of known words relative to the expected one."""
        n_words, total, known = 0, np.zeros(len(self.languages)), np.zeros(len(self.languages))
        words = words_of(text)
        while self.languages and (part := list(islice(words, WORDS_AT_ONCE))):
            if len(self) + len(part) > len(self.scores):
                self.clear()
                self.update(self.words)
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.scores[rows].sum(axis=0)
            known += self.known[np.minimum(rows, len(self.known) - 1)].sum(axis=0)
            n_words += len(part)
        if not n_words:
            return UNKNOWN, 0.0, 0.0
        best = int(total.argmax())
        expected = self.coverage[best] * n_words
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(known[best] / expected) if expected else 1.0


def log_frequencies(counts: pd.DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    if not len(counts):
        return {}, np.zeros((0, len(languages)))
    wide = counts.pivot(index="part", columns="lang", values="n").reindex(columns=languages).fillna(0) + 0.5
    return {part: row for row, part in enumerate(wide.index)}, np.log(wide / wide.sum()).to_numpy()


def known_words(counts: pd.DataFrame, totals: dict[str, int], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which words (in the order of :func:`log_frequencies`) each language has, and the share of a new text's words they should cover.

    The chance that a word was seen before is one less the share of words seen
    once (Good-Turing); words left out of ``counts`` cover nothing.
    """
    if not len(counts):
        return np.zeros((0, len(languages)), bool), np.zeros(len(languages))
    wide = counts.pivot(index="part", columns="lang", values="n").reindex(columns=languages).fillna(0).to_numpy()
    return wide > 0, np.where(wide > 1, wide, 0).sum(axis=0) / np.array([max(1, totals.get(lang, 0)) for lang in languages])


def train(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
    words_per_language: int = 40_000,
    grams_per_language: int = 40_000,
    longest_gram: int = 4,
) -> tuple:
    """Word and n-gram frequencies of each language from labelled texts.

    About ``docs_per_language`` documents of every language are used, picked
    by a hash of the text; the model keeps the most frequent words and n-grams,
    so its size does not depend on the corpus.  Returns what
    :class:`WordScores` is made from.  Rows without text or label
    teach nothing; without any usable row every text is ``und``.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share"))
    shares = {r["lang"]: r["share"] for r in share.collect()}
    if not shares:
        return [], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)), np.zeros((0, 0), bool), np.zeros(0)
    wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < wanted * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = Counter(w for t in texts for w in words_of(t))
                yield pd.DataFrame({"lang": lang, "part": list(seen), "n": list(seen.values())})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for lang, word, n in batch[["lang", "part", "n"]].itertuples(index=False):
                for length in range(1, longest_gram + 1):
                    for gram in grams_of(word, length):
                        seen[lang, gram] += n
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "part", "n"])

    def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
        order = Window.partitionBy("lang").orderBy(F.desc("n"), "part")
        return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank").toPandas()

    schema = "lang string, part string, n long"
    words = sample.mapInPandas(count, schema).groupBy("lang", "part").agg(F.sum("n").alias("n")).checkpoint()
    grams = words.mapInPandas(cut, schema).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    languages = sorted(shares)
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    kept = most_frequent(words, words_per_language)
    gram_table = log_frequencies(most_frequent(grams, grams_per_language), languages)
    return languages, *log_frequencies(kept, languages), *gram_table, *known_words(kept, totals, languages)


def _predictions(docs: DataFrame, model: tuple, text_col: str) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with ``lang_pred``, ``score`` and ``known`` in ``new``."""
    packed = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(*packed.value)  # gone with the task, as workers live on
        kind = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "known": pa.float64()})
        for texts in batches:
            yield pa.array([dict(zip(kind.names, scores.predict(text.as_py()), strict=True)) for text in texts], kind)

    # a filter on the result would otherwise be moved below it and predict every text a second time
    once = predicted.asNondeterministic()
    return docs.select(F.struct("*").alias("doc"), once(F.col(text_col)).alias("new"))


def identify(docs: DataFrame, model: tuple, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (share of the likelihood, 0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Columns of
    these names in ``docs`` are replaced; nothing but the text is looked at.
    """
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return _predictions(docs, model, text_col).select(*kept, "new.lang_pred", "new.score")


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document; one in five (by a hash of the id) is kept out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), train(docs.where("not held_out"))).drop("text")


def drop_unidentified(docs: DataFrame, min_score: float = 0.5, min_known: float = 0.5) -> DataFrame:
    """The documents whose language is clear, with ``lang`` filled in where it is missing.

    Texts without letters go, as do those whose best language holds less than
    ``min_score`` of the likelihood, and those that know less than ``min_known``
    of the words that a text in that language should: they are in another one.
    """
    clear = (F.col("new.lang_pred") != UNKNOWN) & (F.col("new.score") >= min_score) & (F.col("new.known") >= min_known)
    found = _predictions(docs, train(docs), "text").where(clear)
    new = {"lang": F.coalesce("doc.lang", "new.lang_pred")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
