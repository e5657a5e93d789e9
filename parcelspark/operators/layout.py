"""Spatially clustered table layout for bounding-box searches.

Rows are range-partitioned and sorted on a Z-order key of their box's grid cell, and four box
columns are stored beside the geometry. Parquet keeps min/max statistics per row group, so a box
search pushed down as four column comparisons skips the files and row groups of other areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G

ZORDER_BITS = 24


def zorder(cx: Column, cy: Column, bits: int = ZORDER_BITS) -> Column:
    """Interleaves the low ``bits`` bits of two non-negative cell numbers (x on even bits)."""
    key = F.lit(0).cast("bigint")
    for i in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cx, i).bitwiseAND(F.lit(1)), 2 * i))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(cy, i).bitwiseAND(F.lit(1)), 2 * i + 1))
    return key


def with_boxes(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds xmin, ymin, xmax, ymax of each row's geometry (NULL for NULL or undecodable bytes)."""
    s = G.shape(F.col(geom))
    return df.withColumn("_s", s).select(*df.columns, *[F.col(f"_s.{b}").alias(b) for b in ("xmin", "ymin", "xmax", "ymax")])


def write_clustered(df: DataFrame, path: str, cell: float = 256.0, files: int | None = None, geom: str = "geom") -> None:
    """Writes ``df`` with box columns, clustered by the Z-order of the box's lower-left cell."""
    boxed = with_boxes(df, geom)
    cx = F.floor(F.col("xmin") / F.lit(cell)).cast("bigint")
    cy = F.floor(F.col("ymin") / F.lit(cell)).cast("bigint")
    keyed = boxed.withColumn("_z", F.when(F.col("xmin").isNotNull(), zorder(cx, cy)))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed.repartitionByRange(n, "_z").sortWithinPartitions("_z").drop("_z").write.parquet(path)


def box_filter(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Rows whose box meets the query box, edges included; plain comparisons that Parquet can skip on."""
    return (
        (F.col("xmin") <= F.lit(float(xmax))) & (F.col("xmax") >= F.lit(float(xmin)))
        & (F.col("ymin") <= F.lit(float(ymax))) & (F.col("ymax") >= F.lit(float(ymin)))
    )


def scan_box(spark, path: str, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Rows of a clustered table whose bounding box meets the query box."""
    return spark.read.parquet(path).where(box_filter(xmin, ymin, xmax, ymax))
