"""The whole pipeline on made-up documents with odd rows and columns."""

import random

import corpus_pipeline
from parcelspark.llm import source_mix, surrogates
from tests.llm.rows import documents, sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, clean_text string, n_private int, `a.b` int"


def write(spark, root, docs, labels, benchmark):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_odd_documents_and_columns(spark, tmp_path):
    pick = random.Random(2)
    docs = [(i, text, lang, source, len(text or ""), "mine", 7, i) for i, text, lang, source, _ in documents()]
    docs += [(5000 + i, text, None, "wordless", 0, "mine", 7, i) for i, text in enumerate([None, "", " "])]
    passage = " ".join(sentence(pick) for _ in range(3))
    docs += [(6000, f"{sentence(pick)} {passage} {sentence(pick)}", "en", "s1", 0, "mine", 7, 0)]
    docs += [(6001, " ".join(sentence(pick) for _ in range(8)) + " Mr 王伟明 and Łukasz wrote.", "en", "s1", 0, "mine", 7, 0)]
    labels = [(d[0], int(len((d[1] or "").split()) > 5), 0) for d in docs]
    out = corpus_pipeline.run(spark, write(spark, tmp_path, docs, labels, [(1, passage)]))
    rows = out.collect()
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "clean_text", "n_private", "a.b"]
    assert rows and {(r["clean_text"], r["n_private"]) for r in rows} == {("mine", 7)}
    assert 6000 not in {r["doc_id"] for r in rows} and not any("王伟明" in (r["text"] or "") for r in rows)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).count() == 0


def test_source_without_words(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, None, "y"), (3, "", "y")], "doc_id long, text string, source string")
    assert {r["doc_id"]: (r["size"], r["target"]) for r in source_mix.mix_report(docs).collect()} == {1: (3, 3.0), 2: (0, 0.0), 3: (0, 0.0)}


def test_names_in_any_script_and_account_numbers():
    """All names and numbers are made up; the account number is the standard's published example."""
    key = b"k"
    for name in ("王伟明", "Łukasz Żółć", "Νίκος", "김민준"):
        text, n = surrogates.replace_private(f"Mr {name} came.", key)
        assert n == 1 and len(text) == len(f"Mr {name} came.")
        assert all(part not in text for part in name.split())
    assert "Miller" not in surrogates.replace_private("Dr. Anna Miller", key)[0]
    text, n = surrogates.replace_private("to GB82 WEST 1234 5698 7654 32 today", key)
    assert n == 1 and "WEST" not in text and surrogates.is_iban(text[3:-6])
    assert surrogates.replace_private("AB12 WORD 1234 5678", key)[1] == 0
