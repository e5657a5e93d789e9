"""Benchmark passages inside documents, found by Wu-Manber search over words.

The windows of all benchmark items are the patterns, words are the symbols. A table gives for each
block of two words how far a window's end can move on before such a block could end it, so most
positions are never looked at. Where the shift is zero, the hashes of the window's last and first
block select the patterns to test, and their words are compared one by one. Many places of many
texts move on together, as arrays. Documents are read once, without a shuffle, for every
`MAX_WORDS` words of benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import extend_arrow, map_arrow, written
from parcelspark.llm.words import ALPHANUMERIC, run_hash, split_words, text_slices

#: Words of benchmark text that one search holds in memory; more are searched for in further passes.
MAX_WORDS = 4_000_000
#: Positions of a text that one moving place covers.
SPAN = 256
RESULT = "n_words long, hits array<int>, items array<string>"


@dataclass
class Patterns:
    """Windows of one length: their word hashes, shift table, keys of last and first block, and items by window."""

    words: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    items: list[tuple[str, ...]]

    @property
    def length(self) -> int:
        return self.words.shape[1]


def _ends(hashes: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the block that ends at each position, and of it with the first block of that window."""
    size = min(2, length)
    block = run_hash(hashes, last - size + 1, size)
    return block, block ^ (run_hash(hashes, last - length + 1, size) >> np.uint64(1))


def make_patterns(items: list[tuple[str | None, np.ndarray]], window: int) -> list[Patterns]:
    """Search tables for the items' windows, one for each window length that occurs."""
    found: dict[int, dict[bytes, set[str]]] = {}
    for item, words in items:
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            names = found.setdefault(length, {}).setdefault(words[at : at + length].tobytes(), set())
            if item is not None:
                names.add(item)
    tables = []
    for length, windows in sorted(found.items()):
        words = np.frombuffer(b"".join(windows), dtype=np.uint64).reshape(-1, length)
        flat, size = words.ravel(), min(2, length)
        shifts = np.full(1 << max(12, int(len(flat)).bit_length() + 2), length - size + 1, dtype=np.int16)
        starts = np.arange(len(words)) * length
        for place in range(length - size + 1):
            blocks = run_hash(flat, starts + place, size) & np.uint64(len(shifts) - 1)
            np.minimum.at(shifts, blocks.astype(np.int64), length - size - place)
        keys = _ends(flat, starts + length - 1, length)[1]
        order, names = np.argsort(keys, kind="stable"), [tuple(sorted(x)) for x in windows.values()]
        tables.append(Patterns(words[order], shifts, keys[order], [names[i] for i in order]))
    return tables


def find_windows(patterns: Patterns, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window found in the texts that begin at `first`, and the number of its pattern."""
    length, mask = patterns.length, np.uint64(len(patterns.shifts) - 1)
    places = np.maximum(0, np.diff(first) - length + 1)
    parts = -(-places // SPAN)
    part = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    at = np.repeat(first[:-1] + length - 1, parts) + part * SPAN
    stop = np.minimum(at + SPAN, np.repeat(first[1:], parts))
    ends, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while len(at):
        block, key = _ends(hashes, at, length)
        shift = patterns.shifts[(block & mask).astype(np.int64)]
        ends.append(at[shift == 0])
        keys.append(key[shift == 0])
        at = at + np.maximum(shift, 1)
        at, stop = at[at < stop], stop[at < stop]
    end, key = np.concatenate(ends), np.concatenate(keys)
    low, high = np.searchsorted(patterns.keys, key, "left"), np.searchsorted(patterns.keys, key, "right")
    tests = high - low
    start = np.repeat(end - length + 1, tests)
    number = np.arange(int(tests.sum())) - np.repeat(np.cumsum(tests) - tests, tests) + np.repeat(low, tests)
    equal = np.ones(len(start), dtype=bool)
    for k in range(length):
        equal &= hashes[start + k] == patterns.words[number, k]
    return start[equal], number[equal]


def _search(batch: pa.RecordBatch, tables: list[Patterns]) -> list[pa.Array]:
    words = split_words(batch.column("text"), ALPHANUMERIC)
    hashes = words.hashes()
    hits: dict[int, set[int]] = {}
    items: dict[int, set[str]] = {}
    for patterns in tables:
        start, number = find_windows(patterns, hashes, words.first)
        text = np.searchsorted(words.first, start, side="right") - 1
        for t, s, n in zip(text.tolist(), (start - words.first[text]).tolist(), number.tolist(), strict=True):
            hits.setdefault(t, set()).update(range(s, s + patterns.length))
            items.setdefault(t, set()).update(patterns.items[n])
    rows = range(batch.num_rows)
    return [
        pa.array(words.counts.astype(np.int64)),
        pa.array([sorted(hits.get(i, ())) for i in rows], pa.list_(pa.int32())),
        pa.array([sorted(items.get(i, ())) for i in rows], pa.list_(pa.string())),
    ]


def _item_words(benchmark: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item"), lists], names=["item", "words"])

    return map_arrow(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), hashed, "item string, words array<long>")


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All rows and columns of `docs` (text), with the passages of `benchmark` (item_id, text) found in them.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased. A
    passage is `window` consecutive words of an item, or a shorter item as a whole. Added columns, which replace
    columns of the same name: n_words, `hits` (places of the words inside any found passage, in order) and
    `items` (item_ids with a found passage, as sorted strings). A null or empty text has no words; a
    null or empty item finds nothing, and one without item_id marks words only.
    """
    items = written(_item_words(benchmark), "benchmark-words")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = max(1, -(-total // MAX_WORDS))
    found = docs
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k).toArrow()
        rows = zip(part.column("item").to_pylist(), part.column("words").to_pylist(), strict=True)
        tables = docs.sparkSession.sparkContext.broadcast(
            make_patterns([(i, np.array(w, dtype=np.int64).view(np.uint64)) for i, w in rows], window)
        )
        if not k:
            found = extend_arrow(found, RESULT, lambda batch, t=tables: _search(batch, t.value))
            continue
        more = RESULT.replace("hits", "_hits").replace("items", "_items")
        found = extend_arrow(written(found, "searched"), more, lambda batch, t=tables: _search(batch, t.value))
        found = found.withColumns({c: F.array_sort(F.array_union(c, f"_{c}")) for c in ("hits", "items")}).drop("_hits", "_items")
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs` that hold no passage of `benchmark`; columns as they are."""
    marked = find_benchmark(docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("_row", "text"), benchmark, window)
    return marked.where(F.size("hits") == 0).select("_row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, window)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
