"""Documents whose word-shingle sets overlap, found by T-occurrence search over inverted lists.

A document of n shingles can only link to one that holds at least T = ceil(threshold * n) of them. So
among any n - T + k of its shingles, at least k are shared. This is used twice:

1. Every distinct set lists its n - T + k smallest shingle hashes. A set of which fewer than k are
   listed by another set has no partner and is done. Most documents end here.
2. The rest order their inverted lists by length. The n - T + 1 shortest lists name every possible
   partner; sets connected through short lists form a group, and each group is searched by itself
   as DivideSkip does: merge the short lists, then look the candidates up in the long ones by binary
   search, dropping those that cannot reach T any more.

Equal sets are joined first and searched once. A large group is cut into blocks and every pair of
blocks is a task of its own, so no task holds a whole group; only a spanning forest leaves a task,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import map_arrow, written
from parcelspark.llm.words import mix, run_hash, split_words, text_slices
from parcelspark.operators.components import components

#: Further shared shingles asked of a set in step 1, as a part of its size.
SLACK = 0.1
#: Sets of a group that meet in one task are at most about twice as many.
BLOCK_SETS = 1000


def shingle_sets(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after another, and where each text's begin."""
    words = split_words(batch.column("text"))
    hashes = words.hashes()
    runs, at = words.runs(hashes, length)
    text = np.searchsorted(words.first, at, side="right") - 1
    for short in range(1, length):
        few = np.flatnonzero(words.counts == short)
        runs = np.concatenate([runs, run_hash(hashes, words.first[few], short)])
        text = np.concatenate([text, few])
    order = np.lexsort((runs, text))
    runs, text = runs[order].view(np.int64), text[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[new], text[new]
    return runs, np.searchsorted(text, np.arange(batch.num_rows + 1))


def shingle_profiles(docs: DataFrame, length: int = 3, percent: int = 90, slack: float = SLACK) -> DataFrame:
    """Per document: size of its shingle set, a hash of the whole set, and its first shingles in hash order.

    `first` holds as many shingles as are needed to share 1 + slack * size of them with any partner.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, start = shingle_sets(batch, length)
            size = np.diff(start)
            place = np.arange(len(runs)) - np.repeat(start[:-1], size)
            asked = size + (-percent * size // 100) + 1 + (slack * size).astype(np.int64)
            listed = place < np.repeat(asked, size)
            kept = np.concatenate([[0], np.cumsum(listed)])[start]
            whole = np.concatenate([[np.uint64(0)], np.cumsum(mix(runs.view(np.uint64)), dtype=np.uint64)])[start]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size.astype(np.int64)),
                    pa.array(mix(np.diff(whole) ^ size.astype(np.uint64)).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), pa.array(runs[listed])),
                ],
                names=["doc_id", "n_shingles", "same", "first"],
            )

    return map_arrow(
        docs.select(F.col("doc_id").cast("long"), "text"), profile,
        "doc_id long, n_shingles long, same long, first array<long>",
    )


def _whole_sets(docs: DataFrame, length: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            runs, start = shingle_sets(batch, length)
            lists = pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(runs))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["node", "shingles"])

    return map_arrow(docs, sets, "node long, shingles array<long>")


def _least_shared(size: Column, percent: int) -> Column:
    """Shingles that a set of `size` shares with any partner."""
    return F.ceil(size * percent / F.lit(100))


def _search_group(key: tuple, group: pa.Table, percent: int) -> pa.Table:
    """DivideSkip over the sets of two blocks: (node, via) for every set that is linked, via naming its component."""
    node = group.column("node").to_numpy()
    size = group.column("size").to_numpy()
    lists = group.column("listed").combine_chunks()
    block = group.column("block").to_numpy()
    held = np.diff(lists.offsets.to_numpy())
    shingle = lists.values.field("shingle").to_numpy()
    shingle = shingle[lists.offsets[0].as_py() : lists.offsets[-1].as_py()]
    owner = np.repeat(np.arange(len(node)), held)
    _, number = np.unique(shingle, return_inverse=True)
    order = np.lexsort((owner, number))
    posting, bounds = owner[order], np.searchsorted(number[order], np.arange(number.max() + 2 if len(number) else 1))
    first = np.concatenate([[0], np.cumsum(held)])
    root = np.arange(len(node))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    across = key[1].as_py() != key[2].as_py()
    for i in range(len(node)):
        least = -(-percent * size[i] // 100)
        own = number[first[i] : first[i + 1]]
        own = own[np.argsort(bounds[own + 1] - bounds[own], kind="stable")]
        n_short = max(0, len(own) - least + 1)
        if not n_short:
            continue
        met, shared = np.unique(np.concatenate([posting[bounds[k] : bounds[k + 1]] for k in own[:n_short]]), return_counts=True)
        possible = (met != i) & (100 * np.minimum(size[met], size[i]) >= percent * np.maximum(size[met], size[i]))
        if across:
            possible &= block[met] != block[i]
        mine = find(i)
        possible &= np.fromiter((find(j) != mine for j in met), bool, len(met))
        met, shared = met[possible], shared[possible]
        for done, k in enumerate(own[n_short:], n_short):
            if not len(met):
                break
            long = posting[bounds[k] : bounds[k + 1]]
            at = np.minimum(np.searchsorted(long, met), len(long) - 1)
            shared = shared + (long[at] == met)
            alive = shared + (len(own) - done - 1) >= least
            met, shared = met[alive], shared[alive]
        for j in met[100 * shared >= percent * (size[met] + size[i] - shared)]:
            root[find(j)] = find(i)
    top = np.array([find(i) for i in range(len(node))], dtype=np.int64)
    linked = np.bincount(top, minlength=len(node))[top] > 1
    return pa.table({"node": node[linked], "via": node[top[linked]]})


def similar_groups(docs: DataFrame, length: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text; other columns are ignored).

    Two documents link when their sets of distinct `length`-word shingles (words end at white space,
    A-Z lower-cased) have a Jaccard similarity of at least `percent` / 100. component_id is the
    smallest doc_id reachable by links, the document itself included. A text of fewer words is one
    shingle; a null, empty or blank text has none, links with nothing and is its own component. A
    null doc_id keeps its row; it gets the component of equal texts or null. Sets are compared
    through 64-bit hashes.
    """
    profiles = written(shingle_profiles(docs, length, percent), "shingle-profiles")
    sets = written(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("first").alias("first")),
        "shingle-sets",
    )
    listed = sets.select("node", "size", F.explode("first").alias("shingle"))
    met = listed.groupBy("shingle").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    asked = 1 + F.floor(SLACK * _least_shared(F.col("size"), percent))
    open_sets = written(
        listed.join(met.select("shingle"), "shingle").groupBy("node", "size")
        .agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= asked).select("node", "size"),
        "open-sets",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        open_sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    whole = written(_whole_sets(texts, length).dropDuplicates(["node"]).join(open_sets, "node"), "open-shingles")
    single = whole.select("node", "size", F.explode("shingles").alias("shingle"))
    lengths = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = written(
        single.join(lengths, "shingle").groupBy("node", "size")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("listed")),
        "ordered-lists",
    )
    n_short = F.size("listed") - _least_shared(F.col("size"), percent) + 1
    short = ordered.where(n_short > 0).select(
        "node", F.explode(F.slice("listed", F.lit(1), n_short.cast("int"))).alias("entry")
    )
    groups = components(short.select("node", F.col("entry.shingle").alias("shingle")), "node", "shingle")
    n_blocks = F.ceil(F.col("members") / F.lit(BLOCK_SETS))
    blocks = (
        groups.where("size > 1").select("node", F.col("component").alias("group"), F.col("size").alias("members"))
        .join(ordered, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        .select(
            "node", "size", "listed", "block", "group",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    links = blocks.groupBy("group", "low", "high").applyInArrow(
        lambda key, table: _search_group(key, table, percent), "node long, via long"
    )
    found = components(links, "node", "via").select("node", "component")
    names = sets.join(found, "node", "left").select(
        F.col("same").alias("_same"), F.coalesce("component", "node").alias("component")
    )
    return profiles.join(names, (F.col("same") == F.col("_same")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
