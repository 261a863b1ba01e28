"""Byte spans of documents that occurred before, anywhere in the corpus.

A span is removed if it is covered by strings of ``length`` bytes that also
start earlier.  Every such window has an anchor, the short string in it with
the smallest hash; equal windows have equal anchors in equal places, and
neighbours mostly share one.  A run of neighbouring windows with one anchor is
handled as one string, filed under the bytes that all its windows share: runs
whose shared bytes occur once are done, and equal runs are compared by a second
hash that is independent of the first.  Only where runs with the same shared bytes differ are they cut into
shorter runs, and those at last into single windows.  All comparisons are
aggregates, so a passage that occurs in a third of the documents is counted
where it is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.session import shared_dir

ANCHOR_BYTES = 20
SHORT_RUN = 27
BYTES_AT_ONCE = 1 << 20
# Two independent hash functions: an odd base and a value for every byte each.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


class Rolling:
    """Hashes of any substring of a byte string, from prefix sums; ``function`` is 0 or 1."""

    def __init__(self, data: bytes, function: int = 0):
        codes = BYTE_VALUES[function][np.frombuffer(data, np.uint8)]
        base = BASES[function]
        self.inverse = powers(pow(base, -1, 1 << 64), len(codes))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers(base, len(codes))[:-1], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def runs_of_windows(rolling: Rolling, sizes: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window start, number of windows and hash of the shared bytes of every run of up to ``width`` windows.

    ``rolling`` covers strings of the given ``sizes`` one after another; no
    window crosses their borders.  Runs are cut by the distance from a window
    to its anchor, so equal windows fall into runs with the same shared bytes.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    at = np.flatnonzero(np.arange(len(ends)) + length <= ends)
    if not len(at):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    places = np.arange(len(ends) - ANCHOR_BYTES + 1)
    lowest = (rolling.hashes(places, places + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    wanted, have = length - ANCHOR_BYTES + 1, 1
    while have < wanted:
        step = min(have, wanted - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    anchor = (lowest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = anchor - (anchor - at) // width * width
    first = np.flatnonzero((np.diff(last, prepend=-1) != 0) | (np.diff(anchor, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
    shared = rolling.hashes(last[first], last[first] - width + 1 + length)
    return at[first], np.diff(np.append(first, len(at))), shared


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` with ``start`` and number (``windows``) of neighbouring windows that also start earlier."""

    def cut_into_runs(width: int) -> Callable:
        def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                sizes = batch["data"].map(len).to_numpy(np.int64)
                for _, part in batch.groupby(np.cumsum(sizes) // BYTES_AT_ONCE):
                    sizes = part["data"].map(len).to_numpy(np.int64)
                    data = b"".join(part["data"])
                    start, windows, shared = runs_of_windows(Rolling(data), sizes, length, width)
                    content = Rolling(data, 1).hashes(start, start + windows + length - 1)
                    ends = np.cumsum(sizes)
                    row = np.searchsorted(ends, start, "right")
                    doc_id, at = (part[c].to_numpy(np.int64)[row] for c in ("doc_id", "at"))
                    yield shared.view(np.int64), content.view(np.int64), doc_id, at, start - (ends - sizes)[row] + at, windows

        return framed(runs, "shared content doc_id at start windows")

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, r["start"], data[r["start"] - at : r["start"] - at + r["windows"] + length - 1])
                for doc_id, at, data, unlike in zip(batch["doc_id"], batch["at"], batch["data"], batch["unlike"], strict=True)
                for r in unlike
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "data"])

    parts, repeats = docs.select("doc_id", F.lit(0).alias("at"), "data"), []
    for width in (length - ANCHOR_BYTES + 1, SHORT_RUN, 1):
        found = parts.mapInPandas(cut_into_runs(width), "shared long, content long, doc_id long, at int, start int, windows int")
        again = found.groupBy("shared").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b")).where("n > 1")
        # stored first: a join of two plain shuffles can split a passage that very many documents share
        again = stored(again.select("shared", (F.col("a") != F.col("b")).alias("varied")))
        found = stored(found.join(again, "shared"))
        firsts = found.groupBy("shared", "content", "varied").agg(F.min(F.struct("doc_id", "start", "at", "windows")).alias("first"))
        later = found.join(firsts.select("shared", "content", "first"), ["shared", "content"])
        repeats.append(later.where(F.struct("doc_id", "start") != F.struct("first.doc_id", "first.start")).select("doc_id", "start", "windows"))
        if width > 1:
            unlike = firsts.where("varied").groupBy("first.doc_id", "first.at").agg(F.collect_list(F.struct("first.start", "first.windows")).alias("unlike"))
            parts = stored(parts.join(unlike, ["doc_id", "at"]).mapInPandas(cut_out, "doc_id long, at int, data binary"))
    return reduce(DataFrame.unionByName, repeats)


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder: a lost executor costs no earlier step, and Parquet is smaller than a checkpoint."""
    path = shared_dir(table.sparkSession, "repeated_spans", uuid.uuid4().hex)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def framed(columns: Callable, names: str, rows: int = 200_000) -> Callable:
    """Gathers the short columns that a function yields into frames of a useful size."""

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for part in columns(batches):
            held.append(part)
            size += len(part[0])
            if size >= rows:
                yield pd.DataFrame(dict(zip(names.split(), map(np.concatenate, zip(*held, strict=True)), strict=True)))
                held, size = [], 0
        if size:
            yield pd.DataFrame(dict(zip(names.split(), map(np.concatenate, zip(*held, strict=True)), strict=True)))

    return frames


def remove_repeated_spans(docs: DataFrame, *, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes with an earlier start covers.

    Earlier means a smaller id or, in one document, an earlier position; what
    repeats is judged on the texts as given.  Returns ``doc_id``, ``n_bytes``,
    ``spans`` (start and end of the removed runs) and ``kept`` (the bytes left,
    which may cut a character).  A null text counts as empty.  Rows that
    repeat an id are compared as one document that starts anew in each row;
    those with a null id are compared with nothing and stay whole.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    places = repeated_windows(docs.where("doc_id is not null"), length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, found in zip(batch["doc_id"], batch["data"], batch["places"], strict=True):
                if found is None:
                    rows.append((doc_id, len(data), [], data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                start, windows = (np.minimum([r[k] for r in found], len(data)) for k in ("start", "windows"))
                np.add.at(change, start, 1)
                np.add.at(change, np.minimum(start + windows + length - 1, len(data)), -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                spans = [{"start": int(a), "end": int(b)} for a, b in edges]
                rows.append((doc_id, len(data), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    joined = docs.join(places, "doc_id", "left")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def digests_without_repeats(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes and removed runs of every document with a SHA-256 digest of what is left."""
    found = remove_repeated_spans(docs)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
