"""Overlay jobs: spatial joins and polygon intersections of parcel, zone and municipality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import layout as L
from parcelspark.operators import spatial_join as SJ
from parcelspark.session import scratch_path
from parcelspark.sources.tables import read_table


def _side(spark: SparkSession, root: str, name: str) -> SJ.Side:
    G.use(spark)
    return SJ.Side(read_table(spark, root, name), "sk", "geom")


def polygon_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Current parcels against zone polygons: each intersecting pair with its intersection measures.

    Rows with a NULL or invalid geometry are written to a report beside the result.
    """
    a, b = _side(spark, root, "parcels"), _side(spark, root, "zone_polygons")
    report = SJ.invalid_rows(a, "parcels").unionByName(SJ.invalid_rows(b, "zone_polygons"))
    report.write.parquet(scratch_path(spark, "overlay-invalid-rows"))
    return SJ.overlay(a, b)


def spatial_intersects_join(spark: SparkSession, root: str) -> DataFrame:
    """Current parcels against municipality polygons, flagging pairs that only touch."""
    return SJ.intersecting_pairs(_side(spark, root, "parcels"), _side(spark, root, "municipality_shapes"))


def overlay_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Key pairs of archived and current parcels that share at least one point, each pair once."""
    return SJ.intersecting_pairs(_side(spark, root, "parcel_archive"), _side(spark, root, "parcels")).select("pk_a", "pk_b")


def overlay_filtered(spark: SparkSession, root: str, condition: str | None = "b.zone_name LIKE 'S-%'") -> DataFrame:
    """Parcel-zone overlay restricted by a predicate over the input rows ``a`` and ``b``."""
    return SJ.overlay(_side(spark, root, "parcels"), _side(spark, root, "zone_polygons"), condition=condition)


def overlay_top_n(spark: SparkSession, root: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` parcel-zone overlay rows in key order (all rows when ``n`` is None)."""
    return SJ.overlay(_side(spark, root, "parcels"), _side(spark, root, "zone_polygons"), limit=n)


def overlay_by_name(
    spark: SparkSession, root: str, condition: str | None = None, limit: int | None = None
) -> DataFrame:
    """The overlay called with tables, keys and geometry columns given as names; also a view."""
    G.use(spark)
    read_table(spark, root, "parcels").createOrReplaceTempView("parcels")
    read_table(spark, root, "zone_polygons").createOrReplaceTempView("zone_polygons")
    return SJ.overlay_tables(spark, "parcels", "sk", "geom", "zone_polygons", "sk", "geom", condition, limit)


def _default_box(df: DataFrame) -> tuple[float, float, float, float]:
    """The middle fifth (per axis) of the table's extent."""
    s = L.with_boxes(df).agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).collect()[0]
    x0, y0, x1, y1 = (float(v) for v in s)
    dx, dy = (x1 - x0) / 10.0, (y1 - y0) / 10.0
    cx, cy = (x0 + x1) / 2.0, (y0 + y1) / 2.0
    return cx - dx, cy - dy, cx + dx, cy + dy


def spatial_cluster_scan(spark: SparkSession, root: str, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Writes a spatially clustered copy of the parcels, then returns those whose box meets ``box``."""
    G.use(spark)
    parcels = read_table(spark, root, "parcels")
    box = box or _default_box(parcels)
    path = scratch_path(spark, "parcels-clustered")
    L.write_clustered(parcels, path)
    return L.scan_box(spark, path, *box).select("sk", "parcel_ref")
