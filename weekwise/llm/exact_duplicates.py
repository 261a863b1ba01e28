"""Exact duplicates by a cuckoo-filter index of live digests.

The index is a table with one row per shard of the digests: a cuckoo table
whose slots hold a short mark, which is what lookups test, and beside it the
stored 64-bit digest.  Digests can be added and removed; a shard that overflows
is built anew, twice as large, from its stored digests.

A digest that is added while the index has it is a hit, and only texts with a
hit are gathered and compared: they are bucketed by digest, equal ones collapse
before they travel, and whole texts decide.  Texts that stand alone never leave
their place.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.operators.joins import checked_broadcast

SLOTS = 4
KICKS = 200
DIGESTS_PER_SHARD = 100_000
INDEX_SCHEMA = "shard int, marks binary, digests binary, hits array<long>"


class CuckooTable:
    """Distinct 64-bit digests, each in one of the two buckets that its mark and low bits name.

    A digest is found by its 16-bit mark first; the digest stored in the same
    slot tells a hit from a chance match.
    """

    def __init__(self, buckets: int = 64):
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * SLOTS * buckets))
        self.digests = array("q", bytes(8 * SLOTS * buckets))

    @classmethod
    def stored(cls, marks: bytes, digests: bytes) -> CuckooTable:
        table = cls(1)
        table.marks, table.digests = array("H", marks), array("q", digests)
        table.mask = len(table.marks) // SLOTS - 1
        return table

    def _mark(self, digest: int) -> int:
        return (digest >> 48 & 0xFFFF) or 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def slot(self, digest: int) -> int:
        """Where the digest is, or -1."""
        mark, bucket = self._mark(digest), digest & self.mask
        for at in (bucket * SLOTS, self._other(bucket, mark) * SLOTS):
            if mark in self.marks[at : at + SLOTS]:
                for slot in range(at, at + SLOTS):
                    if self.marks[slot] == mark and self.digests[slot] == digest:
                        return slot
        return -1

    def add(self, digest: int) -> bool:
        """Whether the digest is new; an overfull table doubles."""
        if self.slot(digest) >= 0:
            return False
        if (left := self._place(digest)) is not None:
            self._grow([*self.live(), left])
        return True

    def remove(self, digest: int) -> bool:
        slot = self.slot(digest)
        if slot >= 0:
            self.marks[slot] = 0
        return slot >= 0

    def live(self) -> list[int]:
        return [d for m, d in zip(self.marks, self.digests, strict=True) if m]

    def _place(self, digest: int) -> int | None:
        """Puts a digest in, moving others to their second bucket; returns the one left over, if any."""
        mark, bucket = self._mark(digest), digest & self.mask
        for kick in range(KICKS):
            for at in (bucket, self._other(bucket, mark)):
                for slot in range(at * SLOTS, at * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.digests[slot] = mark, digest
                        return None
            bucket = self._other(bucket, mark)
            slot = bucket * SLOTS + kick % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            digest, self.digests[slot] = self.digests[slot], digest
        return digest

    def _grow(self, stored: list[int]) -> None:
        placed = False
        while not placed:
            self.__init__(2 * (self.mask + 1))
            placed = all(self._place(digest) is None for digest in stored)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def digests_of(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, 64-bit ``digest`` and ``text_sha256`` of every text, with A-Z in lower case."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), lower_ascii(F.col(text_col)).alias("content"))
    return texts.select("doc_id", F.xxhash64("content").alias("digest"), F.sha2("content", 256).alias("text_sha256"))


def empty_index(digests: DataFrame) -> DataFrame:
    return digests.sparkSession.createDataFrame([], INDEX_SCHEMA)


def update_index(index: DataFrame, digests: DataFrame, *, shards: int, remove: bool = False) -> DataFrame:
    """The index with the ``digest`` column of ``digests`` added, or removed.

    ``hits`` lists the digests of this call that a shard already had, or that
    were given more than once; removing lists those that it had.  ``shards``
    must be the same for the life of an index.  Null digests are ignored.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # one row per digest and batch, so a digest of very many documents is a short list in its shard
        for batch in batches:
            found, n = np.unique(batch["digest"].to_numpy(np.int64), return_counts=True)
            yield pd.DataFrame({"digest": found, "repeated": n > 1})

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        table = CuckooTable.stored(old["marks"].iloc[0], old["digests"].iloc[0]) if len(old) else CuckooTable()
        hits = set()
        for digest, repeated in zip(new["digest"].tolist(), new["repeated"].tolist(), strict=True):
            if remove:
                hit = table.remove(digest)
            else:
                hit = not table.add(digest) or repeated
            if hit:
                hits.add(digest)
        shard = old["shard"].iloc[0] if len(old) else new["shard"].iloc[0]
        row = (shard, table.marks.tobytes(), table.digests.tobytes(), sorted(hits))
        return pd.DataFrame([row], columns=["shard", "marks", "digests", "hits"])

    new = digests.select("digest").where("digest is not null").mapInPandas(collapse, "digest long, repeated boolean")
    new = new.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(change, INDEX_SCHEMA)


def shards_for(rows: int) -> int:
    """Shards of an index for about as many documents: each fits into one small task."""
    return max(64, rows // DIGESTS_PER_SHARD)


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are after lower-casing A-Z only; null counts as
    empty, and empty texts equal each other.  ``keep_id`` is the largest id of
    the documents with that text, ``group_size`` their number.  Rows that
    repeat an id count one by one and all have the same ``kept``; a null id is
    kept only if no equal text has an id.  An empty table gives no rows.
    """
    digests = digests_of(docs, id_col=id_col, text_col=text_col).checkpoint()
    total = digests.count()
    index = update_index(empty_index(digests), digests, shards=shards_for(total)).checkpoint()
    groups = _equal_texts(docs, index.select(F.explode("hits").alias("digest")), id_col, text_col).checkpoint()

    # fewer than 1,000 groups can hold more than a thousandth of all documents each: these go to every executor
    large = F.broadcast(groups.where(F.col("group_size") * 1000 > total))
    usual = groups.where(F.col("group_size") * 1000 <= total)
    found = digests.join(large, "text_sha256").unionByName(
        digests.join(large, "text_sha256", "left_anti").join(usual, "text_sha256", "left")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _equal_texts(docs: DataFrame, hits: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``text_sha256``, ``keep_id`` and ``group_size`` of whole texts with a hit that several documents have."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), lower_ascii(F.col(text_col)).alias("content"))
    texts = texts.withColumn("digest", F.xxhash64("content")).join(checked_broadcast(hits), "digest", "left_semi")
    groups = texts.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1").select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")


def drop_exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have an equal text of larger id (columns as given)."""
    groups = exact_duplicates(docs, id_col=id_col, text_col=text_col)
    copies = groups.where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti")
