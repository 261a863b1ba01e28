"""Near-duplicate documents: b-bit MinHash signatures joined by a multi-index.

A document is the set of its distinct word shingles.  Its signature holds, for
each of many random orders of all shingles, the lowest bits of the smallest
one, so two signatures differ in a position about as often as the sets differ.

Signatures are cut into chunks.  By the pigeonhole principle two signatures
with at most ``chunks * (errors + 1) - 1`` differing positions have a chunk
with at most ``errors`` of them; every choice of ``errors`` positions of a
chunk is left out in turn and the rest is a join key, so all pairs within that
distance meet under a key.  Pairs that meet are confirmed on the full sets.

Equal sets are one node from the start.  Under each key every node is first
compared with the smallest one only, which joins nearly all copies.  What is
left are families with a common key but several groups; their nodes are
compared block by block inside tasks, which return single links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.graph import connected_components
from weekwise.operators.joins import checked_broadcast
from weekwise.operators.ranking import rank_by_position

SYMBOL_BITS = 12
# Chance that a pair exactly at the threshold meets under no key.
MISS = 3e-5
SHINGLES_PER_STEP = 1 << 14
# Nodes of a family that are compared with as many others in one task.
BLOCK_NODES = 128
# Full shingle sets that a task holds before it hands them on.
SETS_AT_ONCE = 500


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text with fewer words is one shingle, one without words has none.
    """
    split = (text or "").encode("utf-8", "replace").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    if len(split) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(split))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    n = len(split) - words + 1
    mixed = np.zeros(n, np.uint64)
    for k, odd in enumerate(_random_odd(words, 1)):
        mixed += hashes[k : k + n] * odd
    return np.unique(_mix(mixed))


class Layout:
    """How a signature is cut into chunks and which keys each chunk gives."""

    def __init__(self, similarity: float, chunk_symbols: int = 6, errors: int = 1):
        apart = 1 - similarity
        meet = sum(comb(chunk_symbols, e) * apart**e * similarity ** (chunk_symbols - e) for e in range(errors + 1))
        self.chunks = max(1, int(np.ceil(np.log(MISS) / np.log(1 - meet)))) if meet < 1 else 1
        self.symbols = self.chunks * chunk_symbols
        self.distance = self.chunks * (errors + 1) - 1
        self.orders = _random_odd(2 * self.symbols, 2)
        kept = [
            [c * chunk_symbols + k for k in range(chunk_symbols) if k not in left_out]
            for c in range(self.chunks)
            for left_out in combinations(range(chunk_symbols), errors)
        ]
        self.weights = np.zeros((self.symbols, len(kept)), np.uint64)
        for key, (positions, odd) in enumerate(zip(kept, _random_odd(len(kept) * chunk_symbols, 3).reshape(len(kept), -1), strict=True)):
            self.weights[positions, key] = odd[: len(positions)]
        self.salts = _random_odd(len(kept), 4)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        flips, factors = self.orders[: self.symbols, None], self.orders[self.symbols :, None]
        lowest = np.full(self.symbols, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), SHINGLES_PER_STEP):
            np.minimum(lowest, ((shingles[at : at + SHINGLES_PER_STEP] ^ flips) * factors).min(axis=1), out=lowest)
        return (lowest & np.uint64((1 << SYMBOL_BITS) - 1)).astype(np.int16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        return _mix(signatures.astype(np.uint64) @ self.weights + self.salts).view(np.int64)


def near_duplicates(
    docs: DataFrame, *, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", chunk_symbols: int = 6
) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``similarity`` (kept to whole percents).
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (whether that is its own id).

    Texts that are null, empty or blank have no shingles and no links.  Rows
    that repeat an id count as one document and come back as often as given;
    a null id has a null group and is kept.  An empty table gives no rows.
    """
    layout = Layout(similarity, chunk_symbols)
    percent = round(100 * similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(text, words)
                content = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                rows.append((doc_id, len(found), content, layout.signature(found).tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "signature"]).astype({"doc_id": "Int64"})

    described = docs.mapInPandas(describe, "doc_id long, n_shingles long, content binary, signature binary").checkpoint()
    nodes = (
        described.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("content", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.signature")
    ).checkpoint()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = layout.keys(np.frombuffer(b"".join(batch["signature"]), np.int16).reshape(len(batch), -1))
                yield pd.DataFrame({"key": keys.ravel(), "node": np.repeat(batch["node"].to_numpy(), keys.shape[1])})

    keys = nodes.select("node", "signature").mapInPandas(index, "key long, node long")
    smallest = keys.groupBy("key").agg(F.min("node").alias("other"), F.max("node").alias("last")).where("other < last")
    met = keys.join(smallest.select("key", "other"), "key").where("node > other").select("node", "other").distinct().checkpoint()

    links = _similar_pairs(docs, met, nodes, words, percent)
    groups = connected_components(links).checkpoint()
    between = _links_between_groups(docs, met, groups, words, percent)
    if not between.isEmpty():
        # the groups found so far stand for their links, which leaves few passes to do
        groups = connected_components(groups.union(between.select("node", "other")))
    member = nodes.join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    return described.join(member, "content", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Columns ``node``, ``shingles`` for the ids in ``nodes``, from the whole texts."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.iloc[at : at + SETS_AT_ONCE]
                yield pd.DataFrame({"node": part["doc_id"], "shingles": [shingle_set(t, words).view(np.int64) for t in part["text"]]})

    ids = nodes.select(F.col("node").alias("doc_id")).distinct().checkpoint()
    wanted = docs.join(checked_broadcast(ids), "doc_id", "left_semi")  # texts need not move
    return wanted.mapInPandas(sets, "node long, shingles array<long>")


def _similar_pairs(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) whose full shingle sets are similar enough."""
    sizes = nodes.select("node", "n_shingles")
    pairs = (
        pairs.join(sizes, "node")
        .join(sizes.select(F.col("node").alias("other"), F.col("n_shingles").alias("its")), "other")
        .where(F.least("n_shingles", "its") * 100 >= percent * F.greatest("n_shingles", "its"))
        .select("node", "other")
        .checkpoint()
    )
    full = _full_sets(docs, pairs.select("node").union(pairs.select("other")), words).checkpoint()
    both = pairs.join(full, "node").join(full.select(F.col("node").alias("other"), F.col("shingles").alias("theirs")), "other")
    shared = F.size(F.array_intersect("shingles", "theirs"))
    similar = shared * 100 >= percent * (F.size("shingles") + F.size("theirs") - shared)
    return both.where(similar).select("node", "other").checkpoint()


def _links_between_groups(docs: DataFrame, met: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that the comparison with the smallest node of each key left out.

    Nodes that met the same smallest node form a family.  A family that lies in
    one group is done.  The others are dealt into blocks of bounded size, every
    two blocks are compared in a task of their own, and each task returns at
    most one link a node: the one that joins it to its smallest relative.
    """
    members = met.select(F.col("other").alias("family"), "node").union(met.select("other", "other")).distinct()
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_families = (
        members.groupBy("family")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("n > 2 and low < high")
        .select("family", F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (
        members.join(open_families, "family")
        .select("family", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("family", "node", "component", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))
        .checkpoint()
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        node, component = block["node"].to_numpy(), block["component"].to_numpy()
        sizes = block["shingles"].map(len).to_numpy()
        row = np.repeat(np.arange(len(block)), sizes)
        _, column, seen = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True, return_counts=True)
        row, column = row[seen[column] > 1], (np.cumsum(seen > 1) - 1)[column[seen[column] > 1]]
        shared = np.zeros((len(block), len(block)), np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for at in range(0, int(seen.size and (seen > 1).sum()), 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            present = np.zeros((len(block), 4096), np.float32)
            present[row[a:b], column[a:b] - at] = 1
            shared += present @ present.T
        linked = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) | (component[:, None] == component)
        label, before = node.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        return pd.DataFrame({"node": node, "other": label})[node != label]

    full = _full_sets(docs, dealt, words)
    found = dealt.join(full, "node").groupBy("family", "i", "j").applyInPandas(compare, "node long, other long")
    return found.distinct().checkpoint()


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that have a near-duplicate of smaller id (columns as given).

    Where ids are missing or repeated, rows are told apart by their place in
    the order of ids, so each text stays once.
    """
    options["text_col"] = text_col
    if docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        groups = near_duplicates(docs, id_col=id_col, **options)
        copies = groups.where("not kept").select(F.col("doc_id").alias(id_col)).checkpoint()
        return docs.join(checked_broadcast(copies), id_col, "left_anti").select(*docs.columns)
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc"))
    rows = rank_by_position(rows, [("id", True)], "row").select("row", "doc", F.col("doc")[text_col].alias("text"))
    groups = near_duplicates(rows, id_col="row", **options | {"text_col": "text"})
    return rows.join(groups.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
