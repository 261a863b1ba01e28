"""The corpus operators applied to the tables of a data folder; every function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekwise.llm import (
    byte_bpe,
    exact_duplicates,
    fingerprints,
    importance_sampling,
    languages,
    lexical_search,
    line_templates,
    mixing,
    near_duplicates,
    repeated_spans,
    secret_scan,
    topk_search,
)
from weekwise.sources.tables import read_table

# Wanted shares of tokens: mostly good text, with a trace of abuse to learn its meaning.
TARGET_SHARES = {"good": 0.9, "poor": 0.09, "toxic": 0.01}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=3, similarity=0.85)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return fingerprints.fingerprints_of_edits(read_table(spark, data_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents after encoding and decoding."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), byte_bpe.default_ranks_path())


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across unrelated ones."""
    return line_templates.drop_common_lines(read_table(spark, data_dir, "documents"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be drawn for the target shares of good, poor and toxic text."""
    labelled = mixing.domains_of_labels(read_table(spark, data_dir, "labels"))
    return mixing.mixing_rates(read_table(spark, data_dir, "documents"), labelled, TARGET_SHARES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return topk_search.neighbours_of_every_hundredth(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages that occurred before."""
    return repeated_spans.digests_without_repeats(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, access keys, tokens and other secrets in all documents."""
    return secret_scan.secret_spans(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, a fifth of them unseen in training."""
    return languages.held_out_languages(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts; the last one of each group stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and the tenth that is drawn by them."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return importance_sampling.resample(docs, target)
