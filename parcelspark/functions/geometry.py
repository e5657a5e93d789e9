"""Geometry columns: WKB polygons in metres, measured and related by JVM-side functions.

A geometry is an (E)WKB ``binary`` column. ``shape`` decodes it once and returns validity, area,
perimeter, polygon and hole counts, and the bounding box, so a job never decodes the same bytes
twice in a stage. Header fields (kind, SRID) are read with plain byte functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelspark.session import ensure_geometry

# SRID the stored geometry columns declare (Lambert-93, metres).
DECLARED_SRID = 2154

# WKB geometry type codes and their names.
WKB_KINDS = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}


def use(spark: SparkSession) -> None:
    """Makes the geometry functions available in ``spark``."""
    ensure_geometry(spark)


def shape(geom: Column) -> Column:
    """struct(valid, area, perimeter, parts, holes, xmin, ymin, xmax, ymax); NULL for NULL."""
    return F.call_function("ps_shape", geom)


def measures(geom: Column) -> Column:
    """struct(area, perimeter, parts) of a shape known to be valid, as unions are; spares the validity test."""
    return F.call_function("ps_measures", geom)


def extent(geom: Column) -> Column:
    """Larger side of the bounding box (no validity test); NULL for NULL or empty input."""
    return F.call_function("ps_extent", geom)


def is_valid(geom: Column) -> Column:
    """OGC validity; NULL for NULL input, false for undecodable bytes."""
    return F.call_function("ps_is_valid", geom)


def to_multipolygon(geom: Column, srid: int | None = DECLARED_SRID) -> Column:
    """The polygonal parts as a MultiPolygon EWKB stamped with ``srid`` (plain WKB when None)."""
    return F.call_function("ps_to_multipolygon", geom, F.lit(srid if srid else 0))


def pair(a: Column, b: Column) -> Column:
    """struct(intersects, touch_only, area, perimeter, parts) of two valid shapes' intersection."""
    return F.call_function("ps_pair", a, b)


def intersects(a: Column, b: Column) -> Column:
    return F.call_function("ps_intersects", a, b)


def intersection(a: Column, b: Column) -> Column:
    """Polygonal part of the intersection as MultiPolygon WKB (empty when they only touch)."""
    return F.call_function("ps_intersection", a, b)


def distance(a: Column, b: Column) -> Column:
    """Shortest distance between two valid shapes in their own unit, 0 when they share a point; NULL unless both are valid."""
    return F.call_function("ps_distance", a, b)


def to_degrees(geom: Column) -> Column:
    """Lambert-93 polygons as MultiPolygon WKB in longitude and latitude (WGS 84 degrees)."""
    return F.call_function("ps_to_degrees", geom)


def geojson(geom: Column) -> Column:
    """GeoJSON MultiPolygon text, outer rings counter-clockwise and holes clockwise."""
    return F.call_function("ps_geojson", geom)


def cell_pieces(geom: Column, size: float) -> Column:
    """array of struct(cx, cy, piece): a valid shape cut along a grid of `size` metres; NULL for others."""
    return F.call_function("ps_cell_pieces", geom, F.lit(float(size)))


def cell_parts(geom: Column, cx: Column, cy: Column, size: float) -> Column:
    """array of struct(area, contacts): polygons of the land in one grid cell, with the stretches that reach its borders.

    A contact is struct(upright, line, along, after, lo, hi): the grid line and its direction, the cell's place
    along it, whether the land lies on the line's higher side, and where the stretch begins and ends.
    """
    return F.call_function("ps_cell_parts", geom, cx, cy, F.lit(float(size)))


def union_agg(geom: Column) -> Column:
    """Aggregate union (MultiPolygon WKB); partial unions are built before the shuffle."""
    return F.call_function("ps_union_agg", geom)


def _u32(geom: Column, pos: int) -> Column:
    """Unsigned 32-bit integer at 1-based byte ``pos`` in the geometry's own byte order."""
    h = F.hex(F.substring(geom, pos, 4))
    little = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    order = F.substring(geom, 1, 1)
    word = F.when(order == F.unhex(F.lit("01")), little).otherwise(h)
    return F.conv(word, 16, 10).cast("bigint")


def wkb_kind(geom: Column) -> Column:
    """Geometry kind name from the (E)WKB header, either byte order; ISO Z/M codes are folded."""
    code = (_u32(geom, 2).bitwiseAND(F.lit(0x0FFFFFFF))) % 1000
    expr = F.lit(None).cast("string")
    for k, name in WKB_KINDS.items():
        expr = F.when(code == k, F.lit(name)).otherwise(expr)
    return F.when(geom.isNull(), None).otherwise(F.coalesce(expr, F.concat(F.lit("Type"), code.cast("string"))))


def wkb_srid(geom: Column) -> Column:
    """SRID from the EWKB header; NULL when the SRID flag is not set."""
    has_srid = _u32(geom, 2).bitwiseAND(F.lit(0x20000000)) != 0
    return F.when(has_srid, _u32(geom, 6).cast("int"))
