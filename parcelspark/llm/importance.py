"""Importance resampling: draw the documents whose words look most like those of a target collection.

Words are looked up in an Aho-Corasick dictionary. Its patterns are distinct words between delimiters,
each carrying its CRC and its length in bytes, so one scan over a text emits the payload of every known
word; words outside the dictionary get theirs directly, so the dictionary only saves time. The CRC of a
run of words follows from the payloads of its neighbours, without touching the text again, and gives the
run's bucket. Each text is scanned once; its buckets are written, counted, and scored by how much more
often they occur in the target. Documents are drawn without replacement by adding Gumbel noise to the
scores and taking the highest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import bounded_sample, extend_arrow, written
from parcelspark.llm.words import ALPHANUMERIC, Words, split_words
from parcelspark.operators.merge import assign_keys

#: The dictionary holds at most so many words, the most frequent ones of so many documents and target texts.
DICTIONARY_WORDS = 50_000
SAMPLE_DOCS = 5_000
BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = "2024"

_DELIMITER = 32
#: Bits of a payload that hold the word's length; longer words stay out of the dictionary.
_LENGTH_BITS = 20


def _zero_bytes_table(count: int) -> np.ndarray:
    """Table that appends `count` zero bytes to a CRC: four blocks of 256 values, one for each byte of the CRC."""
    single = np.array([1 << i for i in range(32)], dtype=np.uint32)
    for _ in range(count):
        for _ in range(8):
            single = (single >> np.uint32(1)) ^ np.where(single & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    values = np.arange(256, dtype=np.uint32)
    table = np.zeros((4, 256), dtype=np.uint32)
    for byte in range(4):
        for bit in range(8):
            table[byte] ^= np.where(values >> np.uint32(bit) & np.uint32(1), single[8 * byte + bit], np.uint32(0))
    return table


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for byte in range(4):
        out ^= table[byte][crc >> np.uint32(8 * byte) & np.uint32(255)]
    return out


def append_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each first text followed by the second one, from the two CRCs and the second one's bytes."""
    out, table, left = first.astype(np.uint32), _zero_bytes_table(1), length.copy()
    while left.any():
        out = np.where(left & 1, _apply(table, out), out)
        left >>= 1
        table = np.stack([_apply(table, row) for row in table])
    return out ^ second.astype(np.uint32)


def make_dictionary(words: list[bytes]) -> ahocorasick.Automaton:
    """Automaton of the words between delimiters; a word's payload is its CRC, followed by _LENGTH_BITS of length."""
    found = ahocorasick.Automaton()
    for word in words:
        found.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << _LENGTH_BITS | len(word))
    if words:
        found.make_automaton()
    return found


def word_payloads(words: Words, dictionary: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray]:
    """CRC and length of every word."""
    lengths = words.ends - words.starts
    crcs = np.zeros(len(lengths), dtype=np.uint32)
    known = np.zeros(len(lengths), dtype=bool)
    if len(dictionary) and len(lengths):
        inside = np.zeros(len(words.data) + 1, dtype=np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        plain = np.where(np.cumsum(inside[:-1]) > 0, words.data, _DELIMITER).astype(np.uint8)
        scanned = " " + plain.tobytes().decode("latin-1") + " "
        hits = np.array(list(dictionary.iter(scanned)), dtype=np.int64).reshape(-1, 2)
        # The match ends on the delimiter behind the word; texts that touch have none and are looked up below.
        at = np.searchsorted(words.ends, hits[:, 0] - 1)
        fits = (at < len(lengths)) & (lengths[np.minimum(at, len(lengths) - 1)] == hits[:, 1] & (1 << _LENGTH_BITS) - 1)
        crcs[at[fits]] = (hits[fits, 1] >> _LENGTH_BITS).astype(np.uint32)
        known[at[fits]] = True
    rest = np.flatnonzero(~known)
    raw = words.data.tobytes()
    spans = zip(words.starts[rest].tolist(), words.ends[rest].tolist(), strict=True)
    crcs[rest] = np.fromiter((zlib.crc32(raw[a:b]) for a, b in spans), dtype=np.uint32, count=len(rest))
    return crcs, lengths


def run_buckets(words: Words, dictionary: ahocorasick.Automaton, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to `longest` words of each text, and where each text's buckets begin."""
    crcs, lengths = word_payloads(words, dictionary)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    found, of_text, run = [crcs % np.uint32(buckets)], [text], crcs
    space = np.uint32(zlib.crc32(b" "))
    for more in range(1, longest):
        at = np.arange(max(0, len(crcs) - more))
        spaced = append_crc(run[: len(at)], np.full(len(at), space), np.ones(len(at), np.int64))
        run = append_crc(spaced, crcs[more:], lengths[more:])
        same = text[at] == text[at + more]
        found.append((run % np.uint32(buckets))[same])
        of_text.append(text[at][same])
    values, owner = np.concatenate(found), np.concatenate(of_text)
    if longest > 1:
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    return values.astype(np.int32), np.searchsorted(owner, np.arange(len(words.counts) + 1))


def _sampled_words(docs: DataFrame, target: DataFrame) -> list[bytes]:
    """The most frequent words in the first 10,000 characters of some documents and target texts.

    They only fill the dictionary: every word of every text is counted and scored all the same.
    """
    counts: dict[bytes, int] = {}
    for rows in (docs.select("doc_id", "text"), target.select(F.xxhash64("text").alias("doc_id"), "text")):
        texts = bounded_sample(rows.withColumn("text", F.substring("text", 1, 10_000)), SAMPLE_DOCS).column("text")
        for chunk in texts.chunks:
            words = split_words(chunk, ALPHANUMERIC)
            raw = words.data.tobytes()
            for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True):
                counts[raw[a:b]] = counts.get(raw[a:b], 0) + 1
    short = (w for w in counts if len(w) >> _LENGTH_BITS == 0)
    return sorted(short, key=lambda w: (-counts[w], w))[:DICTIONARY_WORDS]


def _with_buckets(texts: DataFrame, dictionary, longest: int, buckets: int) -> DataFrame:
    def step(batch: pa.RecordBatch) -> list[pa.Array]:
        words = split_words(batch.column("text"), ALPHANUMERIC)
        values, first = run_buckets(words, dictionary.value, longest, buckets)
        return [pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))]

    return extend_arrow(texts, "_words long, _buckets array<int>", step)


def _counts(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("_buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """For each bucket 1000 times the log of its share in the target over its share in the documents, floored.

    Both collections have `_buckets`; every bucket is counted once more than it occurs.
    """
    both = _counts(docs).withColumn("side", F.lit(0)).unionByName(_counts(target).withColumn("side", F.lit(1))).collect()
    counts = np.zeros((2, buckets))
    for row in both:
        counts[row["side"], row["bucket"]] = row["n"]
    (s, t), (total_s, total_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (total_s + buckets) / ((s + 1) * (total_t + buckets)))).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: str = SEED) -> Column:
    """1000 times Gumbel noise, floored; the same for a document in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def importance_weights(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, `n_words`, `n_features` and `weight` of every row of `docs` (doc_id, text) against `target` (text).

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased; features are
    all runs of 1 to `longest` of them. The weight is the mean gain of a text's features, rounded down; a
    null or empty text has none and weighs 0.
    """
    dictionary = docs.sparkSession.sparkContext.broadcast(make_dictionary(_sampled_words(docs, target)))
    scanned = written(_with_buckets(docs.select("doc_id", "text"), dictionary, longest, buckets).drop("text"), "word-buckets")
    wanted = _with_buckets(target.select("text"), dictionary, longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(scanned, wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_buckets")
            counts = np.diff(lists.offsets.to_numpy())
            sums = np.concatenate([[0], np.cumsum(gains.value[lists.flatten().to_numpy()])])
            ends = np.cumsum(counts)
            weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_words"), pa.array(counts.astype(np.int64)), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    kind = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.select("doc_id", "_words", "_buckets").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least: int = LEAST_WORDS, longest: int = 1, buckets: int = BUCKETS, seed: str = SEED
) -> DataFrame:
    """`importance_weights` with the `score` of each document, and `rank` 1, 2, ... of the drawn ones.

    Of the documents with at least `least` words, `percent` are drawn: the highest scores, equal ones by
    doc_id. Rows of one doc_id share their noise and are drawn one by one.
    """
    weights = importance_weights(docs, target, longest, buckets)
    scored = written(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "importance")
    able = F.col("n_words") >= least
    # Scores are whole numbers in a narrow range, so their histogram is small whatever the number of documents.
    histogram = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect()
    drawn = percent * sum(row["n"] for row in histogram) // 100
    above, cut = 0, None
    for row in histogram:
        if above >= drawn:
            break
        above, cut = above + row["n"], row["score"]
    if cut is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    chosen = able & F.coalesce(F.col("score") >= F.lit(cut), F.lit(False))
    ranked = assign_keys(scored.where(chosen).withColumn("_last", -F.col("score")), ["_last", "doc_id"], 0)
    rank = F.when(F.col("sk") <= drawn, F.col("sk")).cast("long").alias("rank")
    rest = scored.where(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, rank).unionByName(rest)


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws, with all their columns. A doc_id must stand for one row."""
    chosen = importance_ranks(docs, target, **options).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn"))
    return docs.join(chosen, F.col("doc_id") == F.col("_drawn"), "left_semi")
