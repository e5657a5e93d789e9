"""Importance resampling against plain Python."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelspark.llm import importance as I
from parcelspark.llm.words import ALPHANUMERIC, split_words
from tests.llm.rows import SCHEMA, documents, words

ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def runs(text, longest):
    w = words(text, ALNUM)
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def test_crc_of_joined_texts():
    pairs = [(b"a", b"b"), (b"", b"xyz"), (b"abc", b""), (b"long " * 50, b"word" * 300), ("é".encode(), b" ")]
    first, second = (np.array([zlib.crc32(p[k]) for p in pairs], dtype=np.uint32) for k in (0, 1))
    got = I.append_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("known", [[], [b"a", b"ab", b"the", "é".encode()]])
def test_buckets_of_runs(known):
    texts = ["A ab,ab the", "", None, "the", "the é ab_b a", "abthe", "x" * 3000 + " a"]
    found = split_words(pa.array(texts), ALPHANUMERIC)
    values, first = I.run_buckets(found, I.make_dictionary(known), 3, 1000)
    for i, text in enumerate(texts):
        expected = sorted(zlib.crc32(r.encode()) % 1000 for r in runs(text, 3))
        assert sorted(values[first[i] : first[i + 1]].tolist()) == expected


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 50)])
def test_draw(spark, longest, percent):
    rows = documents()
    target = [(1, rows[3][1]), (2, rows[9][1]), (3, None), (4, "")]
    features = {r[0]: runs(r[1], longest) for r in rows}

    def bucket(f):
        return zlib.crc32(f.encode()) % 10_000

    s = Counter(bucket(f) for fs in features.values() for f in fs)
    t = Counter(bucket(f) for _, text in target for f in runs(text, longest))
    all_s, all_t = s.total(), t.total()

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))

    expected, able = {}, []
    for i, text, *_ in rows:
        weight = sum(gain(bucket(f)) for f in features[i]) // max(1, len(features[i]))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(features[i]), weight, score, None]
        if len(words(text, ALNUM)) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        expected[i][3] = rank
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS _buckets", "2 AS sk")
    wanted = spark.createDataFrame(target, "item_id long, text string")
    got = I.importance_ranks(docs, wanted, percent=percent, longest=longest).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == expected
    drawn = I.drawn_documents(docs, wanted, percent=percent, longest=longest)
    assert drawn.columns == docs.columns
    assert {r["doc_id"] for r in drawn.collect()} == {i for i, e in expected.items() if e[3]}


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert I.importance_ranks(none, none).count() == 0
    some = spark.createDataFrame(documents()[:5], SCHEMA)
    assert I.importance_ranks(some, none).count() == 5
