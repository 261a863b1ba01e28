"""Byte-level BPE: texts to token ids with character offsets, and back to bytes.

The tokenizers library works on characters, so every byte stands for one
printable character (the usual byte-level table); the ranks of a ``.tiktoken``
file become a vocabulary and merges in that alphabet.  Decoding looks up the
bytes of every id and joins them before anything is read as UTF-8, since a
character may be split between tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts whose tokens a task holds before it hands them on.
TEXTS_AT_ONCE = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (base64, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges whichever neighbours give the token of lowest rank."""
    table = byte_characters()
    named = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [
        (named[token[:k]], named[token[k:]])
        for token in sorted(ranks, key=ranks.get)
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({named[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class PieceIds(dict):
    """Token ids by piece of text, as packed 32-bit numbers; each piece is encoded when it first occurs.

    The split pattern always starts a new match at a space before a word and
    after a run of letters, so a text may be cut there and each piece encoded
    once, however often it occurs.  Plain words, most of the pieces, are one
    match of the pattern and go straight to the merges.
    """

    CUT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\0-@\[-`{-~]|\Z)| ?\S+(?:\s+(?!\S))?|\s+(?!\S)|\s")
    WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
    # Python counts these among white space, the split pattern does not.
    SEPARATORS = re.compile("[\x1c-\x1f]")
    REMEMBERED = 250_000

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.characters = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        if self.WORD.fullmatch(piece):
            ids = [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = packed = pack(f"{len(ids)}i", *ids)
        return packed

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        for text in texts:
            pieces = [text] if self.SEPARATORS.search(text) else self.CUT.findall(text)
            if len(self) > self.REMEMBERED:
                self.clear()
            yield np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)


def piece_ids(tokenizer: str) -> PieceIds:
    """Made anew for every task, as workers live on and would keep it beside what later tasks need."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(Tokenizer.from_str(tokenizer))


def _with_offsets(tokenizer: Tokenizer, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, ...]]:
    for text in texts:
        found = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int32).reshape(-1, 2)
        yield np.array(found.ids, np.int32), spans[:, 0], spans[:, 1]


def _lists(rows: Sequence[np.ndarray]) -> pa.Array:
    """A column of lists from one array a row."""
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))


def encode(docs: DataFrame, ranks_path: str, *, text_col: str = "text", pattern: str = SPLIT_PATTERN, offsets: bool = True) -> DataFrame:
    """``docs`` with ``ids`` and, if wanted, ``starts`` and ``ends`` of every token in code points.

    Whole texts are encoded, strings that look like special tokens included.
    A null text counts as empty and has no tokens.  Columns of these names in
    ``docs`` are replaced.  A token that holds part of a character has the
    offsets of the whole character.
    """
    packed = docs.sparkSession.sparkContext.broadcast(build_tokenizer(read_ranks(ranks_path), pattern).to_str())
    fields = ["ids", "starts", "ends"] if offsets else ["ids"]

    @F.arrow_udf(", ".join(f"{f} array<int>" for f in fields))
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_ids(packed.value)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                whole = (text.as_py() or "" for text in texts.slice(at, TEXTS_AT_ONCE))
                rows = _with_offsets(pieces.tokenizer, whole) if offsets else ((ids,) for ids in pieces.encode(whole))
                yield pa.StructArray.from_arrays([_lists(column) for column in zip(*rows, strict=True)], fields)

    kept = [c for c in docs.columns if c.lower() not in fields]
    added = docs.select(F.struct(*kept).alias("doc"), tokens(F.col(text_col)).alias("new"))
    return added.select("doc.*", "new.*")


def decode(tokens: DataFrame, ranks_path: str, *, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for; null ids give null, an unknown id fails."""
    packed = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        of = packed.value.__getitem__
        return ids.map(lambda row: None if row is None else b"".join(map(of, row.tolist())))

    return tokens.withColumn(out_col, joined(ids_col))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens of every document with SHA-256 digests of its ids and of the text decoded from them.

    Encoded and decoded in one pass, one text after the other, so a task holds
    the tokens of a single document only.
    """
    ranks = read_ranks(ranks_path)
    packed = docs.sparkSession.sparkContext.broadcast((build_tokenizer(ranks).to_str(), {rank: token for token, rank in ranks.items()}))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, token_of = packed.value
        pieces = piece_ids(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = next(pieces.encode([text.as_py() or ""])).tolist()
                decoded = b"".join(map(token_of.__getitem__, ids))
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(decoded).hexdigest()))
            if rows:
                kinds = pa.int64(), pa.string(), pa.string()
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
