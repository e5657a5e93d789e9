"""The text operators applied to whole tables: each takes a session and a folder of `<table>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelspark.llm import (
    decontaminate, embedding_dedup, frequent_lines, importance, jaccard_join, language_id, quality, repeated_spans, source_mix, surrogates, text_likelihood, token_lengths,
)
from parcelspark.llm.lattice import Pieces, read_pieces
from parcelspark.llm.tables import read

#: Key of the surrogates, unless the session setting parcelspark.surrogates.key names another.
DEFAULT_KEY = "surrogates"


def _pieces() -> Pieces:
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get("parcelspark.surrogates.key", DEFAULT_KEY).encode()


def source_mix_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return source_mix.mix_report(read(spark, root, "documents"))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by encoded length, with what every context limit keeps."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_lengths.length_histogram(token_lengths.count_tokens(read(spark, root, "documents").select("text"), ranks))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_report(read(spark, root, "documents"), read(spark, root, "labels"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    return decontaminate.contamination_report(read(spark, root, "documents"), read(spark, root, "benchmark"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal labels."""
    return embedding_dedup.similar_vectors(read(spark, root, "embeddings"))


def text_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document."""
    return text_likelihood.likelihood_report(read(spark, root, "documents"), _pieces())


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return repeated_spans.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    return surrogates.with_surrogates(read(spark, root, "documents").select("doc_id", "text"), surrogate_key(spark))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.language_report(read(spark, root, "documents"), _pieces())


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read(spark, root, "documents"))


def line_frequency_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it is kept once lines repeated over its source are removed."""
    return frequent_lines.line_report(read(spark, root, "documents"))


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document for its likeness to the benchmark's words, and the rank of those drawn."""
    ranks = importance.importance_ranks(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
