"""Jaccard groups, benchmark passages, repeated passages and embedding groups against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from parcelspark.llm import decontaminate as D
from parcelspark.llm import jaccard_join as J
from parcelspark.llm.embedding_dedup import MultiIndex, similar_vectors
from parcelspark.llm.repeated_spans import remove_repeats
from tests.llm.rows import SCHEMA, documents, sentence, words


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize(("length", "percent", "block"), [(3, 90, 1000), (3, 90, 5), (5, 80, 1000)])
def test_jaccard_groups(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(J, "BLOCK_SETS", block)
    rows = documents()
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = smallest_reachable(sets, linked)
    assert len(linked) > 10
    got = J.similar_groups(spark.createDataFrame(rows, SCHEMA), length, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_jaccard_groups_of_long_chains_keep_the_size_estimate_small(spark):
    order = list(range(1, 121))
    np.random.default_rng(4).shuffle(order)
    rows = [(i, " ".join(f"w{k}" for k in range(10 * at, 10 * at + 300))) for at, i in enumerate(order)]  # each text is near to the next
    found = J.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {1}
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 200


def test_jaccard_groups_of_nothing(spark):
    assert J.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("most_words", [4_000_000, 60])
def test_benchmark_passages(spark, monkeypatch, most_words):
    monkeypatch.setattr(D, "MAX_WORDS", most_words)
    rows = documents()
    items = [(1, rows[3][1]), (2, "changed"), (None, rows[4][1]), (4, None), (5, ""), (6, rows[3][1]), (6, "no such words here")]
    alnum = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        w = words(text, alnum)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[k : k + size])].add(item)
    want = {}
    for i, text, *_ in rows:
        w, hit, found = words(text, alnum), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        names = sorted(str(x) for x in found if x is not None)
        want[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit))
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in D.contamination_report(docs, bench).collect()} == want
    clean = D.without_benchmark(docs.withColumnRenamed("score", "hits"), bench)
    assert clean.columns == ["doc_id", "text", "lang", "source", "hits"]
    assert {r["doc_id"] for r in clean.collect()} == {i for i, v in want.items() if not v[-1]}
    assert D.contamination_report(docs, bench.limit(0)).where("contaminated").count() == 0


def test_repeated_passages_keep_their_first_place(spark):
    import random

    pick = random.Random(2)
    passage = " ".join(sentence(pick) for _ in range(7))
    own = [" ".join(sentence(pick, "de") for _ in range(4)) for _ in range(4)]
    rows = [(1, f"{own[0]} {passage}"), (2, f"{own[1]}\n{passage} {own[2]}"), (3, passage), (4, own[3]), (5, None), (6, ""), (7, "Ä. B. C. D."), (8, "Ä. B. C. D.")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{own[1]}\n{own[2]}", 7), 3: ("", 7), 4: (own[3], 0), 5: (None, 0), 6: ("", 0), 7: ("Ä. B. C. D.", 0), 8: ("Ä. B. C. D.", 0)}


@pytest.mark.parametrize("before", [1, 8, 13])
def test_repeats_in_mid_sentence_go(spark, before):
    """Made-up words without any sentence end: 51 of them repeat after another beginning, and with one word dropped."""
    import random

    pick = random.Random(before)
    passage = [f"w{pick.randrange(10**6)}" for _ in range(102)]
    own = [[f"o{i}x{k}" for k in range(before + 5 * i)] for i in range(5)]
    rows = [
        (1, " ".join([*own[0], *passage, *own[1]])), (2, " ".join([*own[2], *passage[:51], *own[3]])),
        (3, " ".join([*own[4], *passage[:50], *passage[51:]])),
    ]
    got = {r["doc_id"]: r["text"].split() for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1].split()
    assert len(set(passage) & set(got[2])) <= 26 and {*own[2], *own[3]} <= set(got[2])
    assert len(set(passage) & set(got[3])) <= 51 and set(own[4]) <= set(got[3])


def test_embedding_groups(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + random.normal(size=(20, 16)) * 0.05, base[:5], base[:5] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i >= 60 else 1) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, vectors[0].tolist(), None), (104, [1.0, None] * 8, 1), (105, [], 1), (106, [1.0, 2.0], 1)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = [(a, b) for a in range(len(unit)) for b in range(a) if unit[a] @ unit[b] >= 0.93 and rows[a][2] == rows[b][2]]
    group = smallest_reachable([r[0] for r in rows], linked)
    count = defaultdict(int)
    for a, b in linked:
        count[a] += 1
        count[b] += 1
    schema = "vec_id long, embedding array<float>, label int"
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in similar_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert got == {i: (count[i], group[i], group[i] == i) for i, *_ in rows}
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("centres", [5, 64])
def test_neighbours_where_the_data_vary_are_met(centres):
    """Vectors near a few directions, with partners at the threshold along these same directions."""
    random = np.random.default_rng(1)
    few = np.linalg.qr(random.normal(size=(64, 12)))[0].T

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def draw(count):
        return unit(random.normal(size=(count, 12)) @ few + 0.02 * random.normal(size=(count, 64)))

    index = MultiIndex(draw(4096), centres, 0.93)
    asked, away = draw(2000), draw(2000)
    away = unit(away - (away * asked).sum(axis=1, keepdims=True) * asked)
    partners = 0.93 * asked + np.sqrt(1 - 0.93**2) * away
    met = (index.nearest(asked) == index.nearest(partners, 1)).any(axis=1).mean()
    assert met >= 0.97 and index.visits < centres**2
