"""Small helpers of the text operators: intermediate tables on shared storage and Arrow map steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelspark.llm.words import text_slices
from parcelspark.session import scratch_path, ship_package
from parcelspark.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written below the shared checkpoint folder and read back: computed once, safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`df.mapInArrow`, with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def extend_arrow(df: DataFrame, results: str, step: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """`df` with further columns that `step` computes from slices of it, in one pass and without a shuffle.

    `results` declares the new columns; a column of `df` that has one of their names is replaced.
    Slices hold a few megabytes of the column `text`, or one row.
    """
    added = StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    width = len(kept.columns)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], *step(batch)], names=[*batch.schema.names[:width], *added.names]
            )

    return map_arrow(kept, extend, StructType([*kept.schema.fields, *added.fields]))


def remainder(column: str, parts: int) -> Column:
    """crc32 of the column as text, modulo `parts`: deals rows to folds the same way in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def bounded_sample(df: DataFrame, rows: int) -> pa.Table:
    """At most `rows` rows of `df` (doc_id), the same ones in every run; the choice reads doc_id alone."""
    order = F.xxhash64("doc_id")
    last = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(order <= F.lit(last)).limit(rows).toArrow() if last is not None else df.limit(0).toArrow()
