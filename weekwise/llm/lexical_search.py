"""Ranked lexical search: the best documents for each of a set of query texts.

All documents are read once for the statistics of the query terms and once for
the search.  A task takes its documents in blocks, holds the postings of the
query terms of one block, and answers every query on it in two steps:

* term at a time: the short posting lists, those of rare terms, are summed
  into accumulators;
* document at a time: the accumulators act as one more posting list with a
  known highest score beside the long lists.  Documents are taken in order, a
  run at a time.  Lists whose highest scores together cannot reach the current
  k-th best are not walked, only looked up for documents that still compete.

Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwise.llm.words import words_of

# Rows of the statistics that count documents and their terms rather than one term.
DOCUMENTS, LENGTH = -1, -2

BLOCK_DOCS = 4096
RUN_DOCS = 1024
# Longest posting list of a block that is summed into the accumulators.
SHORT_LIST = 128
# Size of the query texts that are answered in one pass over the documents.
QUERY_BYTES = 32_000_000


class Postings:
    """Posting lists of one block: for each term the places of its documents, ascending, and its score in each."""

    def __init__(self, docs: list[tuple[int, int, dict[int, int]]], weights: np.ndarray, n_docs: int, length: int):
        self.ids = np.array([d for d, _, _ in docs], np.int64)
        # how much a term counts in a document falls with the document's length relative to the mean
        norm = np.array([25 + 75 * n * n_docs // length for _, n, _ in docs], np.int64)
        sizes = [len(found) for _, _, found in docs]
        terms = np.fromiter(chain.from_iterable(found for _, _, found in docs), np.int64, sum(sizes))
        counts = np.fromiter(chain.from_iterable(found.values() for _, _, found in docs), np.int64, sum(sizes))
        at = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(terms, kind="stable")
        terms, counts, self.at = terms[order], counts[order], at[order]
        self.scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[self.at]))
        self.ends = np.searchsorted(terms, np.arange(len(weights) + 1))

    def lists(self, query: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of every query term that the block has; repeated terms count as often."""
        spans = [(self.ends[t], self.ends[t + 1], times) for t, times in query.items()]
        return [(self.at[a:b], self.scores[a:b] * times) for a, b, times in spans if a < b]


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Term at a time: one list with the summed scores of the short ones, followed by the long ones."""
    short = [entry for entry in lists if len(entry[0]) <= SHORT_LIST]
    if len(short) < 2:
        return lists
    at, place = np.unique(np.concatenate([a for a, _ in short]), return_inverse=True)
    total = np.zeros(len(at), np.int64)
    np.add.at(total, place, np.concatenate([s for _, s in short]))
    return [(at, total), *[entry for entry in lists if len(entry[0]) > SHORT_LIST]]


class Best:
    """The ``k`` best documents of one query so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """Score that a document needs to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Document at a time over ``lists``: offers every document of a block that can be among the best."""
    lists = sorted(lists, key=lambda entry: -entry[1].max())
    # the most that this list and those after it can add
    reach = np.append(np.cumsum([s.max() for _, s in lists][::-1])[::-1], 0).tolist()
    for start in range(0, len(ids), RUN_DOCS):
        floor = best.floor
        walked = sum(r >= floor for r in reach)
        if not walked:
            return
        total = np.zeros(RUN_DOCS, np.int64)
        for at, scores in lists[:walked]:
            a, b = at.searchsorted((start, start + RUN_DOCS))
            total[at[a:b] - start] += scores[a:b]
        alive = np.flatnonzero(total)
        for (at, scores), rest in zip(lists[walked:], reach[walked:], strict=False):
            alive = alive[total[alive] + rest >= floor]
            if not len(alive):
                break
            place = np.minimum(at.searchsorted(alive + start), len(at) - 1)
            found = at[place] == alive + start
            total[alive[found]] += scores[place[found]]
        alive = alive[total[alive] >= floor]
        if len(alive):
            best.offer(ids[alive + start], total[alive])


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, dict[bytes, int]]]]:
    """Queries as ids and term counts, in lists of bounded size."""
    block, size = [], 0
    for item_id, text in queries.toLocalIterator(prefetchPartitions=True):
        terms = Counter(next(words_of(pa.array([text], pa.string()))))
        block.append((item_id, terms))
        size += len(text or "")
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _statistics(docs: DataFrame, terms: list[bytes]) -> dict[int, int]:
    """Documents that hold each term, by its place in ``terms``, with :data:`DOCUMENTS` and :data:`LENGTH`."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(wanted.value)}
        seen: Counter = Counter()
        for batch in batches:
            for words in words_of(batch.column("text")):
                seen.update(number.keys() & set(words))
                seen[DOCUMENTS] += bool(words)
                seen[LENGTH] += len(words)
        rows = {number.get(term, term): n for term, n in seen.items()}
        yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.int64())], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row["term"]: row["n"] for row in counts.collect()}


def _search(docs: DataFrame, queries: list[tuple[int, dict[bytes, int]]], k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of ``queries``."""
    terms = sorted({term for _, found in queries for term in found})
    counts = _statistics(docs, terms)
    n_docs, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))]
    packed = docs.sparkSession.sparkContext.broadcast((terms, weights, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, queries = packed.value
        number = {term: i for i, term in enumerate(terms)}
        weights = np.array(weights, np.int64)
        asked = [(item, {number[t]: times for t, times in found.items()}, Best(k)) for item, found in queries]

        def answer(block: list) -> None:
            postings = Postings(block, weights, n_docs, length)
            for _, query, best in asked:
                if lists := postings.lists(query):
                    search_block(accumulate(lists), postings.ids, best)

        block = []
        for batch in batches:
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), words_of(batch.column("text")), strict=True):
                found = Counter(map(number.get, words))
                found.pop(None, None)
                if found:
                    block.append((doc_id, len(words), found))
                if len(block) == BLOCK_DOCS:
                    answer(block)
                    block = []
        if block:
            answer(block)
        for item, _, best in asked:
            columns = [pa.array(np.full(len(best.ids), item)), pa.array(best.ids), pa.array(best.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z in lower case.  Rare terms weigh more, repeats in a document and long
    documents less and less; a term that the query repeats counts as often.
    Only scores above 0 are returned, equal ones by ascending id.

    A null text has no terms.  Queries without an id take no part, and of
    queries that repeat an id the smallest text counts; documents without an
    id count in the statistics but are not returned, and rows that repeat an id
    are ranked one by one.  Empty tables give no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_col).alias("text"))
    queries = queries.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(queries):
        found = found.unionByName(_search(docs, block, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
