"""Passages that repeat across a corpus, found by hashing every run of consecutive sentences.

Each run of `RUN` sentences is hashed and met with the same run anywhere else. All but the first
occurrence (smallest doc_id, then place) are marked, and the sentences they cover are removed where
they make up a long enough passage. Long sentences are cut where their own words decide, so that a
passage is cut alike wherever it begins in a sentence. Only hashes travel; texts meet the marks by
doc_id at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import extend_arrow, map_arrow, written
from parcelspark.llm.words import Words, mix, split_words, text_slices

#: Sentences in a run; one of more than `LONG_SENTENCE` words counts as several.
RUN, LONG_SENTENCE = 3, 20
#: Most words from one cut of a long sentence to the next. Any 50 words that repeat within long
#: sentences share cuts around at least 25 of them, whatever stands before and after.
CUT_WORDS = 7
#: Words that a repeated passage has at least; shorter ones, such as a licence line, stay.
PASSAGE_WORDS = 25


def sentence_starts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """First word of every sentence: after . ! ? or a line break, and at the cuts within a long one.

    A cut is before each word whose hash is the smallest of some `CUT_WORDS` consecutive words of the sentence.
    """
    count = len(words.starts)
    if not count:
        return np.empty(0, np.int64)
    ended = np.isin(words.data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    new = np.ones(count, dtype=bool)
    new[1:] = ended[:-1] | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    new[words.first[:-1][words.counts > 0]] = True
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, count))
    long = size > LONG_SENTENCE
    at = np.flatnonzero(np.repeat(long, size))
    begin, end = np.repeat(start[long], size[long]), np.repeat((start + size)[long], size[long])
    smallest = np.ones(len(at), dtype=np.int64)
    for side in (-1, 1):
        holds = np.ones(len(at), dtype=bool)
        for k in range(1, CUT_WORDS):
            other = at + side * k
            holds &= (other >= begin) & (other < end)
            holds &= hashes[np.clip(other, 0, count - 1)] >= hashes[at]
            smallest += holds
    new[at[smallest >= CUT_WORDS]] = True
    return np.flatnonzero(new)


def _sentences(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, the first word of every sentence, and each text's first sentence."""
    words = split_words(batch.column("text"))
    hashes = words.hashes()
    starts = sentence_starts(words, hashes)
    return words, hashes, starts, np.searchsorted(starts, words.first)


def _spans(docs: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, hashes, starts, first = _sentences(batch)
            if not len(starts):
                continue
            size = np.diff(np.append(starts, len(words.starts)))
            place = np.arange(len(words.starts)) - np.repeat(starts, size)
            hashes = mix(np.add.reduceat(hashes * (mix(place) | np.uint64(1)), starts))
            runs, at = Words(words.data, starts, starts, first).runs(hashes, RUN)
            text = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array((at - first[text]).astype(np.int32))],
                names=["span", "doc_id", "place"],
            )

    return map_arrow(docs, hashed, "span long, doc_id long, place int")


def _cut(batch: pa.RecordBatch) -> list[pa.Array]:
    """Texts without the marked sentences, and how many of them were removed."""
    words, _, starts, first = _sentences(batch)
    texts, removed = [], []
    for i, marks in enumerate(batch.column("places").to_pylist()):
        text = batch.column("text")[i].as_py()
        gone = np.zeros(first[i + 1] - first[i] + 1, dtype=np.int64)
        for place in marks or ():
            gone[place : place + RUN] = 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone]))).reshape(-1, 2) if gone.any() else []
        sentence = np.append(starts[first[i] : first[i + 1]], words.first[i + 1])
        edges = [(a, b) for a, b in edges if sentence[b] - sentence[a] >= PASSAGE_WORDS]
        if edges:
            raw, own = text.encode(), int(words.offsets[i])
            kept, at = [], 0
            for a, b in edges:
                kept.append(raw[at : words.starts[sentence[a]] - own])
                at = words.starts[sentence[b]] - own if sentence[b] < words.first[i + 1] else len(raw)
            text = b"".join([*kept, raw[at:]]).decode()
        texts.append(text)
        removed.append(sum(int(b - a) for a, b in edges))
    return [pa.array(texts, pa.string()), pa.array(removed, pa.int64())]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs` (doc_id, text) with repeated passages cut out of `text`, and `n_removed` sentences.

    The first occurrence of a passage stays, also when a text repeats itself. Texts of fewer than
    `RUN` sentences, null and empty texts stay as they are. Rows of one doc_id are taken as one
    document whose marks hold for each of them. A column n_removed is replaced.
    """
    spans = written(_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")), "spans")
    at = F.struct("doc_id", "place")
    several = spans.groupBy("span").agg(F.count("*").alias("times")).where("times > 1").select("span")
    repeated = written(spans.join(several, "span"), "repeated-spans")
    marks = repeated.join(repeated.groupBy("span").agg(F.min(at).alias("kept")), "span").where(at > F.col("kept"))
    marks = marks.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.sort_array(F.collect_set("place")).alias("places"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_removed"]).alias("_row"), "text", F.col("doc_id").cast("long").alias("_id"))
    joined = rows.join(marks, F.col("_id") == F.col("_doc_id"), "left").select("_row", "text", "places")
    cut = extend_arrow(joined.select(F.col("_row").dropFields("text").alias("_row"), "text", "places"), "clean string, n_removed long", _cut)
    columns = [F.col("clean").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c.lower() != "n_removed"]
    return cut.select(*columns, "n_removed")
