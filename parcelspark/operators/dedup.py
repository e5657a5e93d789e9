"""First-wins deduplication on two keys at once.

Walking records in arrival order, a record is kept unless an already kept record shares either key;
rejected records block nothing. Keeping the first row per id and then the first per name is not the
same (from (1,A), (2,A), (2,B) it would lose (2,B)). Instead each round keeps every remaining record
that comes first on both of its keys, then drops the records that share a key with a kept one; this
is greedy matching in rounds, and each round keeps at least the earliest remaining record. Records
that share no key with any other are kept up front, so only conflict chains take part in rounds.
Keys must be non-null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: list[str], order: str, group: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` kept by the first-wins rule, applied separately within each ``group``."""
    group = list(group or [])
    counts = df
    for k in keys:
        counts = counts.withColumn(f"_n_{k}", F.count(F.lit(1)).over(Window.partitionBy(*group, k)))
    free_cond = reduce(lambda a, b: a & b, [F.col(f"_n_{k}") == 1 for k in keys])
    helper = [f"_n_{k}" for k in keys]
    kept = [counts.where(free_cond).drop(*helper)]
    rest = counts.where(~free_cond).drop(*helper)
    if rest.isEmpty():
        return kept[0]
    rest = rest.checkpoint()
    while True:
        ranked = rest
        for k in keys:
            ranked = ranked.withColumn(f"_m_{k}", F.min(order).over(Window.partitionBy(*group, k)))
        first = reduce(lambda a, b: a & b, [F.col(order) == F.col(f"_m_{k}") for k in keys])
        chosen = ranked.where(first).drop(*[f"_m_{k}" for k in keys]).checkpoint()
        kept.append(chosen)
        remaining = rest
        for k in keys:
            remaining = remaining.join(chosen.select(*group, k), [*group, k], "left_anti")
        remaining = remaining.checkpoint()
        if remaining.isEmpty():
            break
        rest = remaining
    return reduce(lambda a, b: a.unionByName(b), kept)
