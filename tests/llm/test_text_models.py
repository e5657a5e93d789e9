"""Source mix, token lengths, surrogates, quality, languages and likelihood on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelspark.llm import quality, surrogates, text_likelihood
from parcelspark.llm.language_id import fit_languages, language_report
from parcelspark.llm.lattice import read_pieces, word_scores
from parcelspark.llm.source_mix import mix_report, mix_sources
from parcelspark.llm.text_likelihood import likelihood_report
from parcelspark.llm.token_lengths import count_tokens, length_histogram
from tests.llm.rows import SCHEMA, documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).cache()


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_source_mix_reaches_targets(spark, docs):
    size = Counter()
    for _, text, _, source, _ in documents():
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, rest, free = {}, sum(size.values()), set(size)
    while full := {s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 3 * size[s]}:
        target |= {s: 3 * size[s] for s in full}
        rest, free = rest - sum(3 * size[s] for s in full), free - full
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    rows = mix_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken = Counter()
    for r in rows:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == size[r["source"]]
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    largest = max(len(words(t)) for _, t, *_ in documents())
    assert all(abs(taken[s] - target[s]) <= largest for s in size)
    copies = Counter(r["doc_id"] for r in mix_sources(docs).collect())
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in rows)
    assert mix_report(docs.limit(0)).count() == 0


def test_length_histogram_answers_every_limit(docs):
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    lengths = [r["n_tokens"] for r in counted.collect()]
    for r in length_histogram(counted).collect():
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_longer"]) == (lengths.count(n), sum(x > n for x in lengths))
        assert r["kept_tokens"] == sum(min(x, n) for x in lengths) and r["tokens_longer"] == sum(x for x in lengths if x > n)
    assert length_histogram(counted.limit(0)).count() == 0


# Personal data and secrets below are made up for the test.
PRIVATE = "Write und.34@mail7.example.com, call +1 (017) 555-7713, 97.51.17.173, card 4111 1111 1111 1111, token = \"9b0b3c6a43eb78aa99cb\" for Mrs. Anna Miller"


def test_surrogates_keep_format_and_identity(spark):
    text, count = surrogates.replace_private(PRIVATE, b"key")
    assert count == 6 and not any(x in text for x in ("und.34", "555-7713", "97.51.17.173", "4111 1111", "9b0b3c", "Anna", "Miller"))
    assert surrogates.replace_private(PRIVATE, b"key")[0] == text != surrogates.replace_private(PRIVATE, b"other")[0]
    card = re.search(r"card ([\d ]+),", text)[1]
    assert surrogates.has_check_digit(card.replace(" ", "")) and re.search(r'token = "[0-9a-f]{20}" for Mrs\. (\w+)', text)[1] in surrogates.FEMALE
    upper = surrogates.replace_private("UND.34@MAIL7.EXAMPLE.COM", b"key")[0]
    assert upper.lower() in text
    assert surrogates.replace_private("Version 2.0 of 2024, 17 lines, 3.5.", b"key") == ("Version 2.0 of 2024, 17 lines, 3.5.", 0)
    numbers = {surrogates.disguise(f"{i:03}", b"k") for i in range(1000)}
    assert len(numbers) == 1000 and all(surrogates.disguise(f"{i:03}", b"k") != f"{i:03}" for i in range(1000))
    rows = spark.createDataFrame([(1, PRIVATE, 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, n_private int")
    assert [tuple(r) for r in surrogates.with_surrogates(rows, b"key").orderBy("doc_id").collect()] == [(1, text, 6), (2, None, 0), (3, "", 0)]


def test_names_without_title_get_the_same_surrogates():
    """The people are made up for the test."""
    text = "Miller came. Mrs. Anna Miller and Mr. Sean Meyer-Lund left; Anna Miller said: MILLER's miller, Millers, Anna-Lena, Meyer-Lund, Lund."
    got, count = surrogates.replace_private(text, b"key")
    anna, miller, sean, meyer, lund = re.search(r"Mrs\. (\w+) (\w+) and Mr\. (\w+) (\w+)-(\w+) left", got).groups()
    assert not {anna, miller, sean, meyer, lund} & {"Anna", "Miller", "Sean", "Meyer", "Lund"}
    assert got == (
        f"{miller} came. Mrs. {anna} {miller} and Mr. {sean} {meyer}-{lund} left; {anna} {miller} said: "
        f"{miller.upper()}'s miller, Millers, {anna}-Lena, {meyer}-{lund}, {lund}."
    )
    assert count == 9


def test_quality_rules_tell_noise(spark, docs):
    noisy = docs.where("doc_id % 2 = 1 and doc_id < 120").withColumn("text", F.regexp_replace("text", " ", " ### "))
    mixed = noisy.unionByName(docs.where("doc_id % 2 = 0 or doc_id >= 120"))
    labels = mixed.where("doc_id < 120").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    got = quality.quality_report(mixed, labels).collect()
    assert len(got) == mixed.count() and all(0 <= r["score"] <= 1 for r in got)
    held_out = [r for r in got if r["held_out"] and r["doc_id"] < 120]
    assert held_out and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in held_out)
    assert quality.quality_report(mixed, labels.limit(0)).where("score = 0.5").count() == len(got)


def test_languages_of_held_out_texts(docs, pieces):
    lang = {i: x for i, _, x, *_ in documents()}
    got = {r["doc_id"]: r for r in language_report(docs, pieces).collect()}
    assert all(got[i]["lang_pred"] == x for i, x in lang.items() if x and got[i]["held_out"])
    assert {got[i]["lang_pred"] for i in (1000, 1001, 1002, 1006)} == {"und"}


def test_likelihood_counts(docs, pieces):
    tokens = {i: [*words(t), None] for i, t, *_ in documents()}
    learn = {i: zlib.crc32(str(i).encode()) % 10 != 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if learn[i] for w in ws)
    total, types = sum(counts.values()), len(counts)
    for r in likelihood_report(docs, pieces).collect():
        ws = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in ws)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (not learn[r["doc_id"]], len(ws), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in ws) and r["base_score"] == pytest.approx(base)
        assert r["score"] < 0


def test_languages_outside_the_sample_have_weights(docs, pieces, monkeypatch):
    """A sample of one document holds one language; both must be weighed, by all their words."""
    used = []
    leanings = text_likelihood._leanings
    monkeypatch.setattr(text_likelihood, "fit_languages", lambda rows, pieces: fit_languages(rows, pieces, sample_docs=1))
    monkeypatch.setattr(text_likelihood, "_leanings", lambda *given: used.append(given[2]) or leanings(*given))
    assert likelihood_report(docs, pieces).count() == docs.count()
    made = np.frombuffer(b"heitschungtheing", np.uint8)
    assert used[0].shape[1] == 2
    german, english = word_scores(pieces, used[0], made, np.array([0, 10]), np.array([10, 16]))
    assert german[0] > german[1] and english[0] < english[1]


def test_remembered_words_do_not_change_scores():
    """Made-up texts scored in parts, with room for all words, for a few and for none, give the same."""
    from parcelspark.llm.lattice import TextScorer
    from parcelspark.llm.queries import _pieces
    from parcelspark.llm.words import split_words

    parts = [pa.array(x) for x in (["one two two", "", None], ["two three", "éé " * 40 + "one"], ["x" * 200, "four one"])]
    pieces = _pieces()
    found = [
        np.concatenate([scorer.texts(split_words(p)) for p in parts])
        for scorer in (TextScorer(pieces, pieces.uniform, most) for most in (1000, 3, 0))
    ]
    assert np.allclose(found[0], found[1]) and np.allclose(found[0], found[2]) and found[0][1] == 0


def test_every_distinct_word_shapes_the_piece_weights(spark, pieces):
    made = [f"made{i:05x}up" for i in range(60_000)]  # Made up for the test.
    table = spark.createDataFrame(pa.table({"key": range(len(made)), "word": pa.array([x.encode() for x in made]), "count": [1] * len(made)}))
    start, column = pieces.uniform, pa.array([x.encode() for x in made])
    for _ in range(text_likelihood.ROUNDS):
        uses = text_likelihood._uses(column, np.ones(len(made)), pieces, start)
        start = pieces.weights(uses)
    assert np.allclose(text_likelihood._expected_pieces(table, pieces), uses, rtol=1e-6, atol=1e-6)
