"""Relational databases as source and sink, geometry travelling as WKB bytes.

Reads are split on a numeric key into ``partitions`` ranges read in parallel; the bounds come from
one min/max query so the split covers every row whatever the key's distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_db(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Writes ``df`` to ``table``; binary columns (WKB) are stored as the database's binary type."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_db(
    spark: SparkSession,
    url: str,
    table: str,
    split_on: str,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Reads ``table`` in ``partitions`` parallel range reads over the integer column ``split_on``."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) b", properties=props).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=split_on, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )
