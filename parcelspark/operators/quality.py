"""Integrity checks. Parquet tables hold no constraints, so each rule is a job returning violations.

Each check takes a list of rules and scans every table once: the rules of one table are evaluated in
one pass and stacked into rows, and all tables feed a single aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: dict[str, DataFrame], rules: list[tuple[str, list[str]]]) -> DataFrame:
    """(rule, key_value, n_rows) for every key value held by two or more rows.

    ``rules`` are (table, key columns); the rule is named ``table:col1+col2``. A key with any NULL
    column never collides. Values compare exactly, as text joined by '|'.
    """
    frames = []
    for table in dict.fromkeys(t for t, _ in rules):
        keys = [cols for t, cols in rules if t == table]
        entries = [
            F.when(
                reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]),
                F.struct(
                    F.lit(f"{table}:{'+'.join(cols)}").alias("rule"),
                    F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                ),
            )
            for cols in keys
        ]
        frames.append(
            tables[table].select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")
        )
    return (
        _union(frames)
        .groupBy("rule", "key_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_required(tables: dict[str, DataFrame], rules: list[tuple[str, str]]) -> DataFrame:
    """(rule, n_rows): NULL count of each required column, rule named ``table.column``; 0 included."""
    frames = []
    for table in dict.fromkeys(t for t, _ in rules):
        cols = [c for t, c in rules if t == table]
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("rule"), F.col(c).alias("n_rows")) for c in cols])
        frames.append(counts.select(F.explode(stacked).alias("e")).select("e.*"))
    return _union(frames).select("rule", F.col("n_rows").cast("bigint").alias("n_rows"))


def check_domain(tables: dict[str, DataFrame], values: list[tuple[str, str, list[str]]], widths: list[tuple[str, str, int]]) -> DataFrame:
    """(rule, sk, value) for rows breaking a value list or a maximum width; NULL breaks nothing.

    Each rule is checked on its own, so a pair of individually valid values always passes. Width
    counts characters after trailing spaces are removed.
    """
    frames = []
    for table, col, allowed in values:
        frames.append(
            tables[table]
            .where(F.col(col).isNotNull() & ~F.col(col).isin(allowed))
            .select(F.lit(f"{table}.{col}:domain").alias("rule"), "sk", F.col(col).alias("value"))
        )
    for table, col, width in widths:
        frames.append(
            tables[table]
            .where(F.length(F.rtrim(F.col(col))) > width)
            .select(F.lit(f"{table}.{col}:width").alias("rule"), "sk", F.col(col).alias("value"))
        )
    return _union(frames)


def check_geometry(tables: dict[str, DataFrame], rules: list[tuple[str, str, str, int]]) -> DataFrame:
    """(rule, sk, kind, srid) for non-NULL geometries whose kind or SRID differs from the declared one.

    Kind and SRID come from the (E)WKB header in either byte order; no SRID flag reads as NULL.
    """
    frames = []
    for table, col, kind, srid in rules:
        g = F.col(col)
        rows = tables[table].where(g.isNotNull()).select(
            "sk", G.wkb_kind(g).alias("kind"), G.wkb_srid(g).alias("srid")
        )
        frames.append(
            rows.where((F.col("kind") != kind) | ~F.col("srid").eqNullSafe(F.lit(srid))).select(
                F.lit(f"{table}.{col}").alias("rule"), "sk", "kind", "srid"
            )
        )
    return _union(frames)
