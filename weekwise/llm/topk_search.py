"""Exact top-k inner-product search over integer vectors by MaxScore.

Every dimension is a term and its column of a block of vectors a posting list.
Values are counted from the smallest one of the block (largest, for a negative
query weight), so that each term adds between nothing and a known bound.
Sorted by bound, the terms that together cannot lift a vector over the current
k-th score are non-essential: the essential postings are added up first, the
others only for vectors that can still compete, term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


def block_top_k(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, own: int, k: int, floor: int) -> np.ndarray:
    """Positions of the vectors of a block that may be among the ``k`` best (ties included) and reach ``floor``.

    ``postings`` has a row for each term, ``low`` and ``high`` its extremes;
    position ``own`` (or -1) is left out.
    """
    base = np.where(query >= 0, low, high)
    bounds = query * (np.where(query >= 0, high, low) - base)
    terms = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
    start = int(query @ base)
    essential = int(np.searchsorted(-(start + rest), -floor, side="right")) if floor > start else len(terms)
    essential = max(1, min(essential, len(terms)))
    first = terms[:essential]
    alive = np.arange(postings.shape[1])
    score = start + query[first] @ (postings[first] - base[first, None])
    if own >= 0:
        alive, score = np.delete(alive, own), np.delete(score, own)
    for at in range(essential, len(terms) + 1):
        if len(score) > k:
            floor = max(floor, int(np.partition(score, len(score) - k)[-k]))
        competing = score + rest[at] >= floor
        alive, score = alive[competing], score[competing]
        if at < len(terms):
            term = terms[at]
            score = score + query[term] * (postings[term, alive] - base[term])
    return np.stack([alive, score])


def top_k(
    vectors: DataFrame, queries: DataFrame, *, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components are turned into ``floor(scale * x)``; the score is the integer
    inner product, ties go to the smaller id, and a query never finds its own
    id.  Vectors that are null, empty or hold a null or non-finite component
    take no part, nor do rows without an id; of rows that repeat an id the
    smallest vector counts.  Vectors of unequal length are compared over the
    components that both have.
    """

    def clean(df: DataFrame) -> DataFrame:
        value = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
        finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        df = df.select(F.col(id_col).cast("long").alias("id"), F.when(finite, value).alias("v"))
        return df.where("id is not null and size(v) > 0").groupBy("id").agg(F.min("v").alias("v"))

    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, same in batch.groupby(batch["v"].map(len)):
                    for at in range(0, len(same), rows):
                        part = same.iloc[at : at + rows]
                        ids, values = part["id"].to_numpy(np.int64), np.stack(part["v"].to_list()).astype(np.int64)
                        yield pd.DataFrame({f"{name}_ids": [ids.tobytes()], name: [values.tobytes()]})

        return clean(df).mapInPandas(pack, f"{name}_ids binary, {name} binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, int] = {}
        for batch in batches:
            for vector_ids, values, query_ids, wanted in batch[["vectors_ids", "vectors", "queries_ids", "queries"]].itertuples(index=False):
                ids, asked = np.frombuffer(vector_ids, np.int64), np.frombuffer(query_ids, np.int64)
                postings = np.frombuffer(values, np.int64).reshape(len(ids), -1).T
                wanted = np.frombuffer(wanted, np.int64).reshape(len(asked), -1)
                shared = min(len(postings), wanted.shape[1])
                postings = np.ascontiguousarray(postings[:shared])
                low, high = postings.min(axis=1), postings.max(axis=1)
                place = {int(v): p for p, v in enumerate(ids)}
                found = []
                for query_id, query in zip(asked.tolist(), wanted[:, :shared], strict=True):
                    floor = best.get(query_id, np.iinfo(np.int64).min)
                    at, score = block_top_k(query, postings, low, high, place.get(query_id, -1), k, floor)
                    order = np.lexsort((ids[at], -score))[:k]
                    if len(order) == k:
                        best[query_id] = max(floor, int(score[order[-1]]))
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][order], "score": score[order]}))
                yield pd.concat(found)

    blocks = packed(vectors, BLOCK_VECTORS, "vectors")
    asked = packed(queries, BLOCK_QUERIES, "queries")
    found = blocks.crossJoin(asked).mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(vectors: DataFrame) -> DataFrame:
    """The ten best matches among all vectors for those whose id is divisible by 100."""
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
