"""Importance resampling: draws the documents that look most like a target text collection.

Features are runs of a few words, hashed into buckets.  A bucket's gain tells
how much more often the target has it than the corpus; a document's weight is
the sum over its features.  Random noise on top of the weights (Gumbel) turns
the highest scores into a sample without replacement.

A feature's bucket is the CRC-32 of its bytes.  Most features are frequent
words and pairs, so these are broadcast with their CRC state and their bucket;
rarer ones are computed on the spot.  Both give the same buckets, so which
words count as frequent never changes a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import words_of
from weekwise.operators.ranking import rank_by_position


class States(dict):
    """CRC-32 of words: stored for the frequent ones, computed for the rest."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of word pairs: stored for the frequent ones, else continued from the state of the first word."""

    def __init__(self, known: dict, states: States, buckets: int):
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Features:
    """Buckets of all features of a text: its runs of 1 to ``longest`` words."""

    def __init__(self, words: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int], longest: int, buckets: int):
        self.states, self.longest, self.buckets = States(words), longest, buckets
        self.pairs = PairBuckets(pairs, self.states, buckets)

    def of(self, words: list[bytes]) -> np.ndarray:
        states = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words))
        found = [states % self.buckets]
        if self.longest > 1 and len(words) > 1:
            found.append(np.fromiter(map(self.pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1))
        if self.longest > 2:
            states = [crc32(b" " + b, s) for s, b in zip(states.tolist(), words[1:], strict=False)]
            for length in range(3, self.longest + 1):
                states = [crc32(b" " + b, s) for s, b in zip(states, words[length - 1 :], strict=False)]
                found.append(np.array(states, np.int64) % self.buckets)
        return np.concatenate(found)


def frequent(docs: DataFrame, *, longest: int, head: int, buckets: int) -> tuple[dict, dict]:
    """CRC states of the most frequent words and buckets of the most frequent pairs, ``head`` of each at most.

    Every task counts all its words and names its most frequent ones; their
    sums are what the choice is made from, so neither tasks nor the result
    grow with the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_seen, pairs_seen = Counter(), Counter()
        for batch in batches:
            for words in words_of(batch.column("text")):
                words_seen.update(words)
                if longest > 1:
                    pairs_seen.update(pairwise(words))
            for seen in (words_seen, pairs_seen):
                if len(seen) > 10 * head:
                    kept = dict(seen.most_common(5 * head))
                    seen.clear()
                    seen.update(kept)
        rows = [(word, None, n) for word, n in words_seen.most_common(head)]
        rows += [(*pair, n) for pair, n in pairs_seen.most_common(head)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema({"word": pa.binary(), "next": pa.binary(), "n": pa.int64()})
    counts = docs.select("text").mapInArrow(count, "word binary, next binary, n long")
    counts = counts.groupBy("word", "next").agg(F.sum("n").alias("n")).checkpoint()
    top = [counts.where(kind).orderBy(F.desc("n"), "word", "next").limit(head).collect() for kind in ("next is null", "next is not null")]
    words = {bytes(r["word"]): crc32(r["word"]) for r in top[0]}
    pairs = {(bytes(r["word"]), bytes(r["next"])): crc32(r["word"] + b" " + r["next"]) % buckets for r in top[1]}
    return words, pairs


def bucket_totals(docs: DataFrame, head: Broadcast, *, longest: int, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(*head.value, longest, buckets)
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in words_of(batch.column("text")):
                if words:
                    sums += np.bincount(features.of(words), minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often the target has a bucket, each bucket counted once more."""
    source, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * source / ((s + 1) * wanted))) for s, t in pairs], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    head: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and ``rank``, its place in the sample.

    Of the documents with at least ``min_words`` words, ``percent`` percent
    (rounded down) are drawn: those with the highest scores, ties to the
    smaller id; the others have no rank.  The noise depends on ``seed`` and the
    id only, so the same documents give the same sample.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z in lower case.  A null text has no words and weight 0.  Rows without an id have
    no score and are never drawn; rows that repeat an id share its noise and
    are drawn one by one.  Without a target all documents are alike to it.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = docs.sparkSession.sparkContext.broadcast(frequent(docs, longest=longest, head=head, buckets=buckets))
    sizes = {"longest": longest, "buckets": buckets}
    gains = bucket_gains(bucket_totals(docs, packed, **sizes), bucket_totals(target.select(F.col(text_col).alias("text")), packed, **sizes))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(*packed.value, longest, buckets)
        for batch in batches:
            rows = []
            for words in words_of(batch.column("text")):
                found = features.of(words)
                rows.append((len(words), len(found), int(gains[found].sum())))
            columns = [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([], [], []))]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()

    eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    ranked = rank_by_position(scored.where(eligible), [("score", False), ("doc_id", True)], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
