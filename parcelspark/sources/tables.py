"""Reading stored and extract tables with their declared schemas, by name, path or SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelspark.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``: a ``<name>.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``root`` with its explicit schema.

    Columns the declared schema does not know are not read, and a column of the wrong type fails
    the scan instead of being silently re-typed.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def load(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A catalog table or view by (qualified) name, or the result of a SQL query."""
    text = name_or_query.strip()
    if " " in text or "\n" in text:
        return spark.sql(text)
    return spark.table(text)


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Registers the tables of ``root`` as temporary views under their own names."""
    for name in names or list(TABLES):
        read_table(spark, root, name).createOrReplaceTempView(name)
