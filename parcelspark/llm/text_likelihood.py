"""Log probability of texts: corpus word counts, backed by a subword lattice for spelling.

Every word has the probability that its spelling gets from the pieces of a public vocabulary, summed
over all segmentations. Words seen in training share the rest by their counts, each lowered by a
discount whose total goes to the spellings. So rare and new words are judged by their parts.
A text keeps to one language: its frequent words are weighed by how much each language's spelling
favours them, for every language in turn, and the results are added up.

One table holds each word of the corpus once. Frequent words, of which there can only be `FREQUENT`
because each makes up at least that part of all tokens, are looked up in place. Only the rest
travels to meet its counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.language_id import fit_languages
from parcelspark.llm.lattice import Pieces, distinct_words, piece_counts, word_scores
from parcelspark.llm.tables import map_arrow, remainder, written
from parcelspark.llm.words import Words, mix, split_words, text_slices

#: A word is frequent if it makes up at least one part in so many of all tokens.
FREQUENT = 200_000
#: Bytes of text whose words are counted together.
COUNT_BYTES = 8 << 20
#: Rounds of expectation maximisation over all distinct training words that the piece weights come from.
ROUNDS = 5
#: Key of the end of a text, which counts as a token.
END = 0


def _word_counts(docs: DataFrame, languages: list[str]) -> DataFrame:
    """(model, key, word, count): every word of `docs` (text, lang, held_out) with its count in the rows not held out.

    `model` is the number of the text's language in `languages`, or -1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {x: i for i, x in enumerate(languages)}
        for batch in text_slices(batches, limit=COUNT_BYTES):
            words = split_words(batch.column("text"))
            learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            model = np.array([number.get(x, -1) for x in batch.column("lang").to_pylist()], dtype=np.int64)
            model, hashes = np.repeat(model, words.counts), words.hashes()
            _, at, same = np.unique(hashes ^ mix(model), return_index=True, return_inverse=True)
            counts = np.bincount(same, np.repeat(learn, words.counts), minlength=len(at)).astype(np.int64)
            spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(model[at], -1).astype(np.int32)), pa.array(np.append(hashes[at].view(np.int64), END)),
                    pa.array([*spelled, b""], pa.binary()), pa.array(np.append(counts, learn.sum())),
                ],
                names=["model", "key", "word", "count"],
            )

    counts = map_arrow(docs, count, "model int, key long, word binary, count long")
    return counts.groupBy("model", "key").agg(F.min("word").alias("word"), F.sum("count").alias("count"))


def _as_words(column: pa.Array) -> Words:
    text = split_words(column.cast(pa.large_binary()).view(pa.large_string()), np.ones(256, dtype=bool), lower=False)
    return text


def _uses(column: pa.Array, times: np.ndarray, pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    words = _as_words(column)
    units = distinct_words(words)
    times = np.bincount(units.number, np.repeat(times, np.diff(units.first)), minlength=len(units.starts))[:, None]
    return piece_counts(pieces, weights, words.data, units.starts, units.ends, times)


def _all_uses(table: DataFrame, pieces: Pieces, start: np.ndarray) -> np.ndarray:
    """Expected uses of every piece over all rows of `table` (model, word, times), a column per model, from the weights `start`."""
    shared = table.sparkSession.sparkContext.broadcast((pieces, start))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, start = shared.value
        found = np.zeros_like(start)
        for batch in batches:
            model, times = batch.column("model").to_numpy(), batch.column("times").to_numpy()
            for k in np.unique(model):
                own = np.flatnonzero(model == k)
                found[:, [k]] += _uses(batch.column("word").take(pa.array(own)), times[own], pieces, start[:, [k]])
        piece, model = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(model), pa.array(found[piece, model])], names=["piece", "model", "uses"])

    rows = map_arrow(table.select("model", "word", "times"), expect, "piece long, model long, uses double")
    rows = rows.groupBy("piece", "model").agg(F.sum("uses").alias("uses")).toArrow()
    found = np.zeros_like(start)
    found[rows.column("piece").to_numpy(), rows.column("model").to_numpy()] = rows.column("uses").to_numpy()
    return found


def _expected_pieces(table: DataFrame, pieces: Pieces) -> np.ndarray:
    """Expected uses of every piece over all distinct training words, from weights that fit all of them."""
    words = table.where("count > 0").select(F.lit(0).alias("model"), "word", F.lit(1).alias("times"))
    uses = _all_uses(words, pieces, pieces.uniform)
    for _ in range(ROUNDS - 1):
        uses = _all_uses(words, pieces, pieces.weights(uses))
    return uses


def _language_weights(table: DataFrame, labelled: DataFrame, languages: list[str], pieces: Pieces) -> np.ndarray:
    """Piece weights of each language, a column each, from all its training words in `table`; a sample of `labelled` starts them."""
    if not languages:
        return pieces.uniform
    known, fitted = fit_languages(labelled, pieces)
    start = np.repeat(pieces.uniform, len(languages), axis=1)
    start[:, [languages.index(x) for x in known]] = fitted[:, : len(known)]
    words = table.where("model >= 0 and count > 0").select("model", "word", F.col("count").alias("times"))
    return pieces.weights(_all_uses(words, pieces, start))


def _spelled(table: DataFrame, pieces: Pieces, weights: np.ndarray) -> DataFrame:
    """(key, word, count, spelling): natural-log probability of each word's spelling."""
    model = table.sparkSession.sparkContext.broadcast((pieces, weights))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _as_words(batch.column("word"))
            units = distinct_words(words)
            scores = word_scores(*model.value, words.data, units.starts, units.ends)[units.number, 0]
            total = np.concatenate([[0.0], np.cumsum(scores)])[units.first]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "word", "count")), pa.array(np.diff(total))],
                names=["key", "word", "count", "spelling"],
            )

    return map_arrow(table, spell, "key long, word binary, count long, spelling double")


def _leanings(frequent: pa.Table, pieces: Pieces, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier each frequent word is in each language (natural log), and the languages' shares."""
    words = _as_words(frequent.column("word").combine_chunks())
    units = distinct_words(words)
    scores = word_scores(pieces, languages, words.data, units.starts, units.ends)[units.number]
    total = np.concatenate([np.zeros((1, languages.shape[1])), np.cumsum(scores, axis=0)])
    scores = total[units.first[1:]] - total[units.first[:-1]]
    times = frequent.column("count").to_numpy()[:, None] * (frequent.column("key").to_numpy() != END)[:, None]
    share = np.full(languages.shape[1], 1 / languages.shape[1])
    for _ in range(5):
        belongs = share * np.exp(scores - scores.max(axis=1, keepdims=True))
        belongs = np.maximum(belongs / belongs.sum(axis=1, keepdims=True), 1e-6)
        belongs /= belongs.sum(axis=1, keepdims=True)
        share = (belongs * times).sum(axis=0) / max(1, times.sum()) if times.any() else share
    share = share / share.sum()
    return np.where(times > 0, np.log(belongs) - np.log(share), 0.0), share


def _looked_up(docs: DataFrame, frequent: pa.Table, leanings: np.ndarray, share: np.ndarray) -> DataFrame:
    """Per text one row of sums over its frequent words, and a row for each other distinct word."""
    columns = [frequent.column(c).to_numpy() for c in ("key", "base", "model")]
    shared = docs.sparkSession.sparkContext.broadcast((*columns, leanings, share))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, model, leanings, share = shared.value
        known, base, model = np.append(known, np.iinfo(np.int64).max), np.append(base, 0.0), np.append(model, 0.0)
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            text = np.concatenate([np.repeat(np.arange(batch.num_rows), words.counts), np.arange(batch.num_rows)])
            keys = np.concatenate([words.hashes().view(np.int64), np.full(batch.num_rows, END)])
            at = np.searchsorted(known[:-1], keys)
            common = known[at] == keys
            sums = [np.bincount(text[common], x[at[common]], batch.num_rows) for x in (np.ones(len(known)), base, model)]
            leaning = np.stack([np.bincount(text[common], x[at[common]], batch.num_rows) for x in leanings.T], axis=1)
            sums[2] += np.logaddexp.reduce(leaning + np.log(share), axis=1) / np.log(10)
            text, keys = text[~common], keys[~common]
            order = np.lexsort((keys, text))
            text, keys = text[order], keys[order]
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])])[: len(keys)])
            rest, rows = np.diff(np.append(new, len(keys))), batch.num_rows
            ids = batch.column("doc_id")
            own = np.arange(rows, dtype=np.int64) + (hash(ids[0].as_py()) if rows else 0)
            zero = np.zeros(len(new))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([ids, ids.take(pa.array(text[new]))]),
                    pa.array(np.concatenate([own, keys[new]])),
                    pa.array(np.concatenate([np.zeros(rows, np.int64), rest])),
                    pa.array(np.concatenate([sums[0], zero]).astype(np.int64)),
                    pa.array(np.concatenate([sums[1], zero])),
                    pa.array(np.concatenate([sums[2], zero])),
                ],
                names=["doc_id", "key", "times", "common", "base", "model"],
            )

    return map_arrow(docs, look_up, "doc_id long, key long, times long, common long, base double, model double")


def likelihood_report(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Per doc_id: log10 probability of the text by smoothed word counts (base_score) and by the model (score).

    A tenth of the documents is held out of learning (held_out). Tokens are words ending at white
    space, A-Z lower-cased, and one end per text, so a null or empty text has one token. n_known
    counts the tokens seen in training, train_tokens all training tokens. Rows of one doc_id count
    as one text with several ends. Words over 64 bytes are spelled in parts. Languages are learned from
    `lang`; without any, a text is judged by its words alone.
    """
    held_out = remainder("doc_id", 10) == 0
    labelled = docs.where(~held_out).select("doc_id", "text", "lang")
    languages = sorted(r[0] for r in labelled.where("lang is not null and text is not null").select("lang").distinct().collect())
    by_language = _word_counts(docs.select("text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out")), languages)
    by_language = written(by_language, "language-words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = written(by_language.groupBy("key").agg(F.min("word").alias("word"), F.sum("count").alias("count")), "word-counts")
    weights = pieces.weights(_expected_pieces(counted, pieces))
    table = written(_spelled(counted, pieces, weights), "spelled-words")
    total, types, once, twice = table.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    base = F.log10((F.col("count") + 0.1) / F.lit(total + 0.1 * (types + 1)))
    spelled = F.col("spelling") / float(np.log(10))
    if total:
        kept = F.greatest(F.col("count") - discount, F.lit(0.0)) / total
        part = float(np.log10(discount * types / total))
        model = F.when(kept > 0, F.log10(kept + F.pow(F.lit(10.0), spelled + part))).otherwise(spelled + part)
    else:
        model = spelled
    table = table.select("key", "word", "count", base.alias("word_base"), model.alias("word_model"))
    frequent = table.where((F.col("count") > 0) & (F.col("count") * FREQUENT >= total)).orderBy("key")
    frequent = frequent.withColumnsRenamed({"word_base": "base", "word_model": "model"}).toArrow()
    spoken = _language_weights(by_language, labelled, languages, pieces)
    met = _looked_up(docs, frequent, *_leanings(frequent, pieces, spoken)).join(table.drop("word"), "key", "left")
    times = F.col("times")
    return met.groupBy("doc_id").agg(
        F.sum(F.col("common") + times).alias("n_tokens"),
        F.sum(F.col("common") + F.when(F.col("count") > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(times > 0, times * F.col("word_base")).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("model") + F.when(times > 0, times * F.col("word_model")).otherwise(0.0)).alias("score"),
    ).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
