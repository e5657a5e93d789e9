"""Lines that stand in many documents of one host, in DataFrame functions only.

Menus, notices and other page furniture repeat over a host's documents. Every line is normalised (lower
case, no white space at its ends, every number as 0) and hashed, and the distinct texts that hold it are
counted for each host (`source`). Copies of one text count once, so a text is not rejected for being
copied. Lines above the limit are removed, and a document that loses more than half of its characters
that way is rejected. The same pass gives each text's own measures: its words, symbols, repeated lines
and repeated runs of three words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import written

#: A line is removed if more than this share of a host's distinct texts hold it, and at least LEAST_TEXTS.
MOST_SHARE = 0.05
LEAST_TEXTS = 5
#: Base rules: a document needs so many words, and at most this percentage of them in repeated runs.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

WHITE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(WHITE))
    return F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def repeated_run_words(words: Column) -> Column:
    """Words that lie in runs of three words found twice or more in the array `words`."""
    def run_hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(runs: Column) -> Column:
        """`runs` in order of hash, so that equal ones are neighbours."""
        again = F.filter(runs, lambda r, i: (F.get(runs, i - 1)["run"] == r["run"]) | (F.get(runs, i + 1)["run"] == r["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))))

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(F.sort_array(placed), covered)).otherwise(0)

    return _let(words, lambda w: F.when(F.size(w) > 3, _let(run_hashes(w), count)).otherwise(0))


def text_measures(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    of_words = _let(_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_run_words(w).cast("long").alias("n_repeat_words"),
    ))
    return [
        of_words.alias("_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ]


def _hashed_lines(text: Column) -> Column:
    """(at, line, size) of each line with a word: its place, the hash of its normal form and its characters."""
    normal = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    rows = F.transform(F.split(normal, "\n"), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(WHITE)).alias("line")))
    return F.transform(
        F.filter(rows, lambda r: r["line"] != ""),
        lambda r: F.struct(r["at"].alias("at"), F.xxhash64(r["line"]).alias("line"), F.length(r["line"]).alias("size")),
    )


def frequent_lines(profiles: DataFrame, share: float = MOST_SHARE, least: int = LEAST_TEXTS) -> DataFrame:
    """(source, line) of the line hashes that too many distinct texts of a source hold.

    `profiles` has source, text_hash and lines.
    """
    of_source = profiles.groupBy("source").agg(F.countDistinct("text_hash").alias("texts"))
    held = profiles.select("source", "text_hash", F.explode(F.array_distinct(F.col("lines.line"))).alias("line")).distinct()
    counts = written(held.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "line-counts")
    of_source = written(of_source, "source-texts").withColumnRenamed("source", "_source")
    above = counts.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("n") > share * F.col("texts"))
    return written(above.select("source", "line"), "frequent-lines")


def _removed(profiles: DataFrame, share: float, least: int) -> DataFrame:
    """(_row, at, size) of every line of `profiles` that is to go."""
    lines = profiles.select("_row", "source", F.explode("lines").alias("_line")).select("_row", "source", "_line.*")
    frequent = frequent_lines(profiles, share, least).select(F.col("source").alias("_source"), F.col("line").alias("_hash"))
    return lines.join(frequent, (F.col("line") == F.col("_hash")) & F.col("source").eqNullSafe(F.col("_source"))).select("_row", "at", "size")


def _characters() -> Column:
    return F.aggregate(F.col("lines.size"), F.lit(0).cast("long"), lambda total, size: total + size)


def without_frequent_lines(docs: DataFrame, share: float = MOST_SHARE, least: int = LEAST_TEXTS) -> DataFrame:
    """`docs` (text, source) without the lines that many texts of their source hold; depleted documents go.

    All columns stay, `text` without the removed lines. Null and empty texts have no lines and stay as they
    are. Rows are judged one by one, so repeated rows and repeated ids do no harm; a null source is a source.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = written(docs.select(F.monotonically_increasing_id().alias("_row"), whole.alias("_doc")), "numbered-documents")
    text = F.col("_doc")["text"]
    profiles = written(rows.select(
        "_row", F.col("_doc")["source"].alias("source"), F.xxhash64(text).alias("text_hash"), _hashed_lines(text).alias("lines")
    ), "document-lines")
    gone = _removed(profiles, share, least).groupBy("_row").agg(F.collect_list("at").alias("_gone"), F.sum("size").alias("_lost"))
    gone = gone.join(profiles.select("_row", _characters().alias("_all")), "_row").select("_row", "_gone", (2 * F.col("_lost") > F.col("_all")).alias("_depleted"))
    left = _let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda i: F.get(lines, i)
    ), "\n"))
    kept = rows.join(gone, "_row", "left").where(~F.coalesce("_depleted", F.lit(False)))
    cleaned = F.when(F.col("_gone").isNull(), text).otherwise(left)
    return kept.select(*[(cleaned if c == "text" else F.col("_doc").getField(c)).alias(c) for c in docs.columns])


def line_report(docs: DataFrame, share: float = MOST_SHARE, least: int = LEAST_TEXTS) -> DataFrame:
    """Per row of `docs` (doc_id, text, source): its measures, whether the base rules reject it, and whether it is kept.

    `removed_chars` counts the characters in lines that many texts of the source hold; a document is
    depleted if that is more than half. Null and empty texts have no words, so the base rules reject them.
    """
    text = F.col("text")
    profiles = docs.select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        *text_measures(text), _hashed_lines(text).alias("lines"),
    )
    profiles = written(profiles.select("*", "_words.*").drop("_words"), "document-lines")
    lost = _removed(profiles, share, least).groupBy("_row").agg(F.sum("size").alias("removed_chars"))
    rows = profiles.withColumn("_all", _characters()).drop("lines").join(lost, "_row", "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    removed = F.coalesce("removed_chars", F.lit(0))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (2 * removed <= F.col("_all"))).alias("kept"), removed.alias("removed_chars"),
    )
