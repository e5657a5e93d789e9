"""Lines shared by many texts of a source, and the measures of one text, against plain Python."""

import re
from collections import Counter, defaultdict

from parcelspark.llm.frequent_lines import line_report, without_frequent_lines
from tests.llm.rows import SCHEMA, documents, sentence

SPACE = " \t\n\x0b\f\r"


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pages():
    """Made-up pages: documents of four hosts, with a menu line on most pages of one host and pages that hold little else."""
    import random

    pick = random.Random(3)
    menu = "Home | News 12 | Contact us today"
    rows = [(i, f"{menu}\n{text}" if s == "s1" and text else text, lang, s, n) for i, text, lang, s, n in documents()]
    rows += [(2000 + i, f"  {menu.upper().replace('12', str(i))}\n{sentence(pick, words=2)}", "en", "s1", 0) for i in range(4)]
    rows += [(3000 + i, "same line\nsame line\nother " + "a b c a b c a b c " * 9, "en", None, 0) for i in range(12)]
    return rows


def measures(text):
    words = spaced(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if spaced(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def normal_lines(text):
    lines = re.sub("[0-9]+", "0", (text or "").lower()).split("\n")
    return [(i, x.strip(SPACE)) for i, x in enumerate(lines) if x.strip(SPACE)]


def expected_losses(rows):
    held, texts = defaultdict(set), defaultdict(set)
    for _, text, _, source, _ in rows:
        texts[source].add(text)
        for _, line in normal_lines(text):
            held[source, line].add(text)
    often = {k for k, v in held.items() if len(v) >= 5 and len(v) > 0.05 * len(texts[k[0]])}
    return {r[0]: [(i, len(x)) for i, x in normal_lines(r[1]) if (r[3], x) in often] for r in rows}


def test_measures_and_verdicts(spark):
    rows = pages()
    lost = expected_losses(rows)
    got = {r["doc_id"]: r for r in line_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        n = measures(text)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        failed = n[0] < 50 or 100 * n[4] > 50 * n[0]
        gone, whole = sum(k for _, k in lost[i]), sum(len(x) for _, x in normal_lines(text))
        assert (r["removed_chars"], r["base_failed"], r["kept"]) == (gone, failed, not failed and 2 * gone <= whole)
    assert any(lost.values()) and any(r["kept"] for r in got.values())


def test_lines_go_and_depleted_pages_with_them(spark):
    rows = pages()
    lost = expected_losses(rows)
    expected = []
    for row in rows:
        if 2 * sum(k for _, k in lost[row[0]]) > sum(len(x) for _, x in normal_lines(row[1])):
            continue
        gone = {i for i, _ in lost[row[0]]}
        text = row[1] and "\n".join(x for i, x in enumerate(row[1].split("\n")) if i not in gone)
        expected.append((row[0], text))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("score", "a.b").selectExpr("*", "1 AS line", "2 AS _lost")
    got = without_frequent_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in got.collect()) == sorted(expected, key=lambda r: r[0])
    assert len(expected) < len(rows)


def test_no_documents(spark):
    assert line_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_frequent_lines(spark.createDataFrame([], SCHEMA)).count() == 0
