"""Exact histogram of encoded document lengths, and what every context limit keeps of the corpus."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelspark.llm.tables import extend_arrow, written

#: How a byte-level vocabulary of rank files splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths that are summed up together before the totals of longer ones are added.
BLOCK = 1024

_encodings: dict[str, object] = {}


def _encoding(ranks: bytes):
    import tiktoken

    key = str(hash(ranks))
    if key not in _encodings:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        _encodings[key] = tiktoken.Encoding(key, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[key]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All rows and columns of `docs` (text), with `n_tokens` under the rank file at `ranks_path`; a null text has none."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        encoding = _encoding(ranks.value)
        return [pa.array(np.array([len(encoding.encode_ordinary(t or "")) for t in batch.column("text").to_pylist()], np.int64))]

    return extend_arrow(docs, "n_tokens long", count)


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row per document length that occurs in `counted` (n_tokens), with answers for a context limit of that length.

    n_docs and tokens are of documents of exactly this length. docs_longer and tokens_longer sum the
    longer ones. kept_tokens is what remains of the corpus if every document is cut at this length,
    cut_tokens the rest, and quantile the share of documents that are no longer. An empty table has no rows.
    """
    lengths = counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("tokens"))
    # Used twice below, so written: texts are encoded once.
    lengths = written(lengths, "token-lengths").withColumn("block", F.expr(f"n_tokens div {BLOCK}"))
    longer = W.orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)
    every = W.partitionBy()
    blocks = lengths.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        F.col("block").alias("_block"), F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_beyond"),
        F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("all_tokens"),
    )
    inside = W.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    summed = lengths.join(blocks, F.col("block") == F.col("_block")).select(
        "n_tokens", "n_docs", "tokens", "all_docs", "all_tokens",
        (F.col("docs_beyond") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_beyond") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("tokens_longer"),
    )
    cut = F.col("tokens_longer") - F.col("docs_longer") * F.col("n_tokens")
    return summed.select(
        "n_tokens", "n_docs", "tokens", "docs_longer", "tokens_longer", (F.col("all_tokens") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"), (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
    )
