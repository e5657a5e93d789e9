"""Mixing sources to target weights by hash thresholds, in DataFrame functions only.

Every document has a place in its source: a hash of its id. A source is taken as many whole times as
its target holds it, and once more for all documents placed below a threshold. The threshold comes
from a histogram of words by source and place. Only the bucket that holds the rest of the budget is
split further, so nothing is sorted, and a source that holds a third of all rows costs no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelspark.llm.tables import written

#: Buckets of the first histogram, and of the one inside the boundary bucket.
BUCKETS = 4096
#: A source may be repeated so many times at most.
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words of `text`, ended by white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for `sizes` (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share the total of all sizes. No
    target exceeds `most` times its source; what is above is shared among the others by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"), (F.lit(most) * F.col("source_size")).alias("cap"),
    )
    # Sources reach their caps in the order of cap to weight; `level` is the share of a weight of one if all before are capped.
    by_need = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(W.unboundedPreceding, -1)
    rest = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    level = rest / F.sum("weight").over(by_need.rowsBetween(0, W.unboundedFollowing))
    levels = sources.select("source", "source_size", "weight", "cap", level.alias("level"))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    levels = levels.withColumn("fair", open_level.over(W.partitionBy())["level"])
    target = F.least(F.col("cap").cast("double"), F.coalesce(F.col("fair") * F.col("weight"), F.col("cap").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def _with_source(rows: DataFrame, more: DataFrame, how: str = "inner", *also: Column) -> DataFrame:
    """`rows` with the columns of `more` for the same source; null is a source too."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(more.withColumnRenamed("source", "_source"), [same, *also], how).drop("_source")


def _below(histogram: DataFrame, bucket: str, budget: str) -> tuple[DataFrame, Column]:
    """`histogram` with the words before each bucket of a source, as `before`; whether the budget ends in the bucket."""
    earlier = W.partitionBy("source").orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    histogram = histogram.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    return histogram, (F.col("before") < F.col(budget)) & (F.col(budget) <= F.col("before") + F.col("words"))


def mix_plan(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Per source: source_size, target, `whole` times that all is taken, and `cut`, the places below which a document is taken once more.

    `sizes` has source, place (0 to BUCKETS ** 2 - 1) and size.
    """
    targets = source_targets(sizes, most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    coarse = sizes.groupBy("source", F.expr(f"place div {BUCKETS}").alias("high")).agg(F.sum("size").alias("words"))
    coarse, ends_here = _below(_with_source(coarse, plan.select("source", "rest")), "high", "rest")
    edge = coarse.where(ends_here).select("source", "high", (F.col("rest") - F.col("before")).alias("left"))

    fine = _with_source(sizes, edge, "inner", F.expr(f"place div {BUCKETS}") == F.col("high"))
    fine = fine.groupBy("source", "high", "left", (F.col("place") % BUCKETS).alias("low")).agg(F.sum("size").alias("words"))
    fine, ends_here = _below(fine, "low", "left")
    nearer_above = F.col("before") + F.col("words") - F.col("left") < F.col("left") - F.col("before")
    cuts = fine.where(ends_here).select(
        "source", (F.col("high") * BUCKETS + F.col("low") + F.when(nearer_above, 1).otherwise(0)).alias("cut")
    )
    plan = _with_source(plan, cuts, "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")
    )
    # Once written its size is known, so Spark need not shuffle documents to meet a small plan.
    return written(plan, "mix-plan")


def _sizes(docs: DataFrame) -> DataFrame:
    place = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(BUCKETS * BUCKETS))
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")), "source-sizes")


def _times() -> Column:
    return F.col("whole") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)


def mix_sources(docs: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: rows of `docs` (doc_id, source, text), each as often as the mix takes it.

    A source without words is not taken. Rows of one doc_id share their place and are taken together.
    """
    plan = mix_plan(_sizes(docs), most).select("source", "whole", "cut")
    place = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(BUCKETS * BUCKETS))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "source", place.alias("place"))
    taken = _with_source(rows, plan).where(_times() > 0)
    return taken.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), _times()))).select("_row.*")


def mix_report(docs: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes of it."""
    sizes = _sizes(docs)
    plan = mix_plan(sizes, most)
    return _with_source(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).cast("long").alias("taken")
    )
