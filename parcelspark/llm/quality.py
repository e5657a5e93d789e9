"""Quality classifier made of readable rules over text statistics.

Shallow trees over a bounded labelled sample propose rules: every path from a root is a conjunction of
comparisons. A lasso logistic regression keeps the few that matter and weighs them. The result is one
Spark column expression, so whole corpora are scored in a plain scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import remainder, written

#: Labelled documents that the rules are learned from.
SAMPLE_DOCS = 10_000
TREES, DEPTH = 12, 3
LASSO = 0.002
#: A document is kept from this score on.
KEEP_FROM = 0.3

#: What is counted in a text t, as SQL.
COUNTS = {
    "chars": "length(t)",
    "words": r"regexp_count(t, '\\S+')",
    "signs": r"regexp_count(t, '[^\\p{L}\\p{N}\\s.,]')",
    "upper": r"regexp_count(t, '\\p{Lu}')",
    "figures": "length(t) - length(translate(t, '0123456789', ''))",
    "stops": "length(t) - length(translate(t, '.,', ''))",
    "doubled": r"regexp_count(t, '(?<!\\S)(\\S+)\\s+\\1(?!\\S)')",
    "lines": r"size(split(t, '\\n'))",
    "distinct_lines": r"size(array_distinct(split(t, '\\n')))",
}
#: Statistics that rules compare, as SQL over the counts.
STATISTICS = {
    "characters": "chars",
    "word_length": "chars / greatest(words, 1)",
    "symbols": "signs / greatest(chars, 1)",
    "symbols_per_word": "signs / greatest(words, 1)",
    "capitals": "upper / greatest(chars, 1)",
    "digits": "figures / greatest(chars, 1)",
    "stops_per_word": "stops / greatest(words, 1)",
    "lines_per_word": "(lines - 1) / greatest(words, 1)",
    "doubled_words": "doubled / greatest(words, 1)",
    "repeated_lines": "1 - distinct_lines / lines",
}
#: A rule holds where every comparison does: (statistic, whether it is above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


@dataclass
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Score from 0 to 1 of a struct of `STATISTICS`."""
        terms = [F.when(holds(rule, statistics), w).otherwise(0.0) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def holds(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (statistics[name] > at if above else statistics[name] <= at for name, above, at in rule))


def with_statistics(rows: DataFrame) -> DataFrame:
    """`rows` with a struct `stats` of the text in its column t instead of the text."""
    kept = [c for c in rows.columns if c != "t"]
    # A row a document from inline: no optimisation can count again for every rule that reads a count.
    counted = rows.select(*kept, F.inline(F.array(F.struct(*[F.expr(sql).alias(name) for name, sql in COUNTS.items()]))))
    return counted.select(*kept, F.struct(*[F.expr(sql).cast("double").alias(name) for name, sql in STATISTICS.items()]).alias("stats"))


def _paths(node, path: Rule = ()) -> list[Rule]:
    """Rules of all nodes below the root of a Spark ML tree."""
    if node.getClass().getSimpleName() != "InternalNode":
        return [path] if path else []
    split, names = node.split(), list(STATISTICS)
    name, at = names[split.featureIndex()], split.threshold()
    both = _paths(node.leftChild(), (*path, (name, False, at))) + _paths(node.rightChild(), (*path, (name, True, at)))
    return [*([path] if path else []), *both]


def fit_rules(labelled: DataFrame) -> RuleModel:
    """Rules from `labelled` (stats, quality 0/1). Without both labels the score is the share of good ones, or 0.5."""
    rows = written(labelled.select("stats", F.col("quality").cast("double").alias("label")), "labelled-statistics")
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.avg("label"), F.lit(0.5))).first()
    if not n or good in (0.0, 1.0):
        return RuleModel({}, 20.0 * (good - 0.5))
    names = list(STATISTICS)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.5").fit(vectors)
    rules = sorted({tuple(sorted(set(r))) for tree in forest.trees for r in _paths(tree._call_java("rootNode"))})
    held = F.array(*[holds(r, F.col("stats")).cast("double") for r in rules])
    flags = rows.select("label", array_to_vector(held).alias("features"))
    fitted = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=60).fit(flags)
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if abs(w) > 1e-6}
    return RuleModel(weights, float(fitted.intercept))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> RuleModel:
    """Rules from the documents that `labels` (doc_id, quality) marks, of which a fifth is held out.

    At most `sample_docs` labels are used, the same ones in every run.
    """
    marked = labels.where((remainder("doc_id", 5) != 0) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    marked = marked.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t")).join(F.broadcast(marked), "doc_id")
    return fit_rules(with_statistics(texts.select("quality", "t")))


def _scored(docs: DataFrame, model: RuleModel) -> DataFrame:
    """`docs` as a struct `_row`, with `score`."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.coalesce("text", F.lit("")).alias("t"))
    return with_statistics(rows).select("_row", model.score(F.col("stats")).alias("score"))


def good_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Rows of `docs` (text) that score at least `KEEP_FROM`; columns as they are."""
    return _scored(docs, model).where(F.col("score") >= KEEP_FROM).select("_row.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document; a null text is scored as an empty one."""
    scored = _scored(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select(
        F.col("_row.doc_id").alias("doc_id"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    ).withColumn("held_out", remainder("doc_id", 5) == 0).select("doc_id", "held_out", "score", "predicted")
