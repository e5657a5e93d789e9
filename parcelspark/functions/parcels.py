"""Parcel lists: the comma-separated parcel refs a permit declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# What tells permits apart in links and footprints: some are stored without an id.
PERMIT_KEYS = ("permit_id", "permit_name")


def parcel_refs(parcel_list: Column) -> Column:
    """Distinct refs of a list: split on ',', each item trimmed of spaces (U+0020 only).

    An empty or null list gives no ref (Spark would split '' into ['']); 'A,,B' keeps the empty ref.
    """
    items = F.split(F.nullif(parcel_list, F.lit("")), ",")
    return F.array_distinct(F.transform(items, lambda x: F.btrim(x, F.lit(" "))))


def explode_parcel_list(permits: DataFrame, keys: tuple[str, ...] = PERMIT_KEYS) -> DataFrame:
    """One row (``keys``, parcel_ref) per distinct ref of each permit's list."""
    refs = permits.select(*keys, F.explode(parcel_refs(F.col("parcel_list"))).alias("parcel_ref"))
    return refs.dropDuplicates([*keys, "parcel_ref"])
