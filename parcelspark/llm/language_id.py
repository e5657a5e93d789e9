"""Language of a text by the probability of its words under per-language subword weights.

The pieces of a public vocabulary are fixed. Each language learns how often it uses every piece, from
expected counts over all ways to cut its words (a few rounds of expectation maximisation on a bounded
sample). A text then gets, per language, the probability summed over all segmentations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.lattice import Pieces, TextScorer, distinct_words, piece_counts
from parcelspark.llm.tables import bounded_sample, extend_arrow, remainder
from parcelspark.llm.words import split_words

#: Labelled documents that the weights are learned from.
SAMPLE_DOCS = 4000
ROUNDS = 3


def fit_languages(labelled: DataFrame, pieces: Pieces, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages of `labelled` (doc_id, text, lang) and their piece weights, a column each."""
    rows = bounded_sample(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang"), sample_docs)
    lang = np.array(rows.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(lang))
    if not languages:
        return [], pieces.uniform
    words = split_words(pa.concat_arrays(rows.column("text").chunks))
    units = distinct_words(words)
    own = np.searchsorted(np.array(languages, dtype=object), lang)[np.repeat(np.arange(len(lang)), np.diff(units.first))]
    counts = np.zeros((len(units.starts), len(languages)))
    np.add.at(counts, (units.number, own), 1)
    weights = np.repeat(pieces.uniform, len(languages), axis=1)
    for _ in range(ROUNDS):
        weights = pieces.weights(piece_counts(pieces, weights, words.data, units.starts, units.ends, counts))
    return languages, weights


def _predict(batch: pa.RecordBatch, languages: list[str], scorer: TextScorer) -> list[pa.Array]:
    words = split_words(batch.column("text"))
    letter = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data <= 122))])
    firsts = np.append(words.starts, len(words.data))[words.first]
    has_letter = letter[firsts[1:]] > letter[firsts[:-1]]
    for i in np.flatnonzero(~has_letter):
        has_letter[i] = any(c.isalpha() for c in batch.column("text")[i].as_py() or "")
    if not languages:
        return [pa.array(["und"] * batch.num_rows), pa.array(np.zeros(batch.num_rows))]
    scores = scorer.texts(words)
    best = scores.argmax(axis=1)
    sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return [
        pa.array(np.where(has_letter, np.array(languages, dtype=object)[best], "und"), pa.string()),
        pa.array(np.where(has_letter, sure, 0.0)),
    ]


def identify_languages(docs: DataFrame, pieces: Pieces, languages: list[str], weights: np.ndarray) -> DataFrame:
    """All rows and columns of `docs` (text), with `lang_pred` and the probability `score` of that language.

    lang_pred is one of `languages`, or `und` with score 0 where the text is null, empty or has no
    letter. Columns of `docs` with these two names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((languages, TextScorer(pieces, weights)))
    return extend_arrow(docs, "lang_pred string, score double", lambda batch: _predict(batch, *model.value))


def language_report(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning (held_out)."""
    held_out = remainder("doc_id", 4) == 2
    languages, weights = fit_languages(docs.where(~held_out), pieces)
    found = identify_languages(docs.select("doc_id", "text"), pieces, languages, weights)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
