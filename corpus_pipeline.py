"""From raw documents to training tokens: language, boilerplate, copies, mix, encoding.

Every stage takes (spark, docs, data_dir) and returns a table that is written
as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weekwise.llm import byte_bpe, languages, line_templates, mixing, near_duplicates, queries
from weekwise.session import shared_dir
from weekwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without letters or with an unclear language go."""
    return languages.drop_unidentified(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that recur across unrelated documents go, the documents stay."""
    return line_templates.drop_common_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicates (80% of five-word shingles) the one with the smallest id stays."""
    return near_duplicates.drop_near_duplicates(docs, words=5, similarity=0.8, chunk_symbols=5)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are drawn so that good, poor and toxic text have their target shares of tokens."""
    labelled = mixing.domains_of_labels(read_table(spark, data_dir, "labels"))
    return mixing.draw(docs, mixing.mixing_rates(docs, labelled, queries.TARGET_SHARES))


def encode_bytes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.default_ranks_path(), offsets=False).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("common lines", drop_common_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("byte-level BPE", encode_bytes),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; their tables stay in a new folder of the shared one."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
