"""From raw documents to a training mix: low quality, copies, benchmark passages and personal data go, sources are balanced.

Every stage takes documents (doc_id, text, source) with any further columns, whatever their names, and keeps all
columns. Null and empty texts count as texts without words: they pass every stage that does not reject them for their
quality, and the mix takes none of them from a source that has no words at all. Repeated rows are treated alike. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.decontaminate import without_benchmark
from parcelspark.llm.jaccard_join import similar_groups
from parcelspark.llm.quality import good_documents, learn_quality
from parcelspark.llm.queries import surrogate_key
from parcelspark.llm.source_mix import mix_sources
from parcelspark.llm.surrogates import replace_in_text
from parcelspark.llm.tables import read, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, learn_quality(docs, read(spark, sf_dir, "labels")))


def keep_one_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    groups = similar_groups(docs, length=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets."""
    clean = replace_in_text(docs, surrogate_key(spark))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source to its target size; a row for every time that a document is taken."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_group),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", replace_private_data),
    ("source mix", balance_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs
