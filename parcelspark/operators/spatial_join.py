"""Grid spatial join and polygon overlay.

Spark plans a join on bounding-box inequalities as a nested loop, so shapes are matched through grids
instead. Each shape belongs to the level whose cells are at least as large as the shape, so its box touches
four cells at most, whether it is a shed or a region. Two shapes meet on the coarser of their levels: the
sides are equi-joined on level and cell, boxes are compared with plain column comparisons, and a pair is
kept only in the cell that holds the lower-left corner of the two boxes' overlap, so each pair appears once
without another shuffle (Patel and DeWitt, SIGMOD 1996; Dittrich and Seeger, ICDE 2000). Only keys and
boxes go through the cells; the WKB is joined back on the key for the exact test, which runs last. After the
join-back the rows of one shape arrive together, so the exact test decodes and prepares a large shape once
per run of rows.

Box tests use <= so that shapes that only touch still pair. Rows with a NULL or invalid geometry
never pair; ``invalid_rows`` reports them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.session import written

BOX = ["xmin", "ymin", "xmax", "ymax"]


@dataclass
class Side:
    """One input of a spatial join: a DataFrame, its unique key column and its geometry column.

    ``reach`` grows every shape's box by so many metres, so pairs of shapes at most that far apart meet too.
    """

    df: DataFrame
    key: str
    geom: str = "geom"
    reach: float = 0.0


def shapes(side: Side, prefix: str) -> DataFrame:
    """(pk, valid, box, geom) of every row, decoded once."""
    s = G.shape(F.col(side.geom))
    return side.df.select(
        F.col(side.key).alias(f"pk_{prefix}"), s.alias("_s"), F.col(side.geom).alias(f"geom_{prefix}")
    ).select(
        f"pk_{prefix}",
        F.coalesce(F.col("_s.valid"), F.lit(False)).alias(f"valid_{prefix}"),
        *[(F.col(f"_s.{b}") + F.lit(side.reach if "max" in b else -side.reach)).alias(f"{b}_{prefix}") for b in BOX],
        f"geom_{prefix}",
    )


def invalid_rows(side: Side, name: str) -> DataFrame:
    """(side, pk, problem) for rows whose geometry is NULL ('null') or not OGC-valid ('invalid')."""
    s = shapes(side, "x")
    return s.where(~F.col("valid_x")).select(
        F.lit(name).alias("side"),
        F.col("pk_x").alias("pk"),
        F.when(F.col("geom_x").isNull(), "null").otherwise("invalid").alias("problem"),
    )


@dataclass
class Grid:
    """Cell edge of level 0 and the levels on which each side may have shapes; each level's cells are four times as wide as the last's."""

    cell: float
    levels_a: list[int]
    levels_b: list[int]

    def size(self, level: Column) -> Column:
        return F.lit(self.cell) * F.pow(F.lit(4.0), level)


def _level(extent: Column, cell: float) -> Column:
    """The lowest level whose cells are at least ``extent`` wide."""
    return F.when(extent <= cell, 0).otherwise(F.ceil(F.log(extent / F.lit(cell)) / F.log(F.lit(4.0)))).cast("int")


def choose_grid(a: Side, b: Side, cell: float | None = None) -> Grid:
    """The grid for two sides; level 0 has the larger of their median box extents.

    Small shapes then fall in one or a few cells, and few shapes need coarser levels. The extents are read
    without validity tests, in one pass over each side that keeps the median and the powers of two that occur.
    """
    found = []
    for side in (a, b):
        extent = G.extent(F.col(side.geom)) + F.lit(2 * side.reach)
        rows = side.df.select(extent.alias("e")).where("e > 0")
        found.append(rows.agg(F.percentile_approx("e", 0.5, 1000), F.collect_set(F.floor(F.log2("e")).cast("int"))).first())
    cell = cell or max([median for median, _ in found if median] + [1.0])

    def levels(powers: list[int]) -> list[int]:
        # A power of two covers half a level; the small margin outweighs rounding in the logarithms.
        edges = {0, *(math.ceil(math.log(2.0**k / cell, 4) + more) for k in powers for more in (-1e-9, 0.5 + 1e-9))}
        return sorted(x for x in edges if x >= 0)

    return Grid(cell, *[levels(powers) for _, powers in found])


def _cells(df: DataFrame, p: str, grid: Grid, others: list[int]) -> DataFrame:
    """One row per (shape, level, cell its box touches): key, box and cell only, no geometry.

    A shape has the cells of its own level, and those of coarser levels on which the other side has shapes.
    """
    extent = F.greatest(F.col(f"xmax_{p}") - F.col(f"xmin_{p}"), F.col(f"ymax_{p}") - F.col(f"ymin_{p}"))
    box = [f"{b}_{p}" for b in BOX]
    coarser = F.filter(F.array(*[F.lit(x) for x in others]), lambda x: x > F.col("_own"))
    placed = df.where(F.col(f"valid_{p}")).withColumn("_own", _level(extent, grid.cell))
    placed = placed.select(f"pk_{p}", *box, F.explode(F.concat(F.array("_own"), coarser)).alias("level"))

    def touched(axis: str) -> Column:
        size = grid.size(F.col("level"))
        return F.sequence(F.floor(F.col(f"{axis}min_{p}") / size), F.floor(F.col(f"{axis}max_{p}") / size))

    return placed.select(f"pk_{p}", *box, "level", F.explode(touched("x")).alias("cx"), touched("y").alias("_cy")).select(
        f"pk_{p}", *box, "level", "cx", F.explode("_cy").alias("cy")
    )


def candidate_pairs(a: DataFrame, b: DataFrame, grid: Grid) -> DataFrame:
    """(pk_a, pk_b) whose boxes meet (edges included), each pair once."""
    ca, cb = _cells(a, "a", grid, grid.levels_b), _cells(b, "b", grid, grid.levels_a)
    size = grid.size(F.col("level"))
    meet = (
        (F.col("xmin_a") <= F.col("xmax_b")) & (F.col("xmin_b") <= F.col("xmax_a"))
        & (F.col("ymin_a") <= F.col("ymax_b")) & (F.col("ymin_b") <= F.col("ymax_a"))
    )

    def own(p: str) -> Column:
        extent = F.greatest(F.col(f"xmax_{p}") - F.col(f"xmin_{p}"), F.col(f"ymax_{p}") - F.col(f"ymin_{p}"))
        return _level(extent, grid.cell)

    # Both sides may have rows on a level that is coarser than either shape's own; the pair counts on the lower one.
    here = F.col("level") == F.greatest(own("a"), own("b"))
    ref_x = F.floor(F.greatest(F.col("xmin_a"), F.col("xmin_b")) / size)
    ref_y = F.floor(F.greatest(F.col("ymin_a"), F.col("ymin_b")) / size)
    found = ca.join(cb, ["level", "cx", "cy"]).where(meet & here & (ref_x == F.col("cx")) & (ref_y == F.col("cy")))
    return found.select("pk_a", "pk_b")


def _meeting(pairs: DataFrame, a: Side, b: Side, condition: str) -> DataFrame:
    """Key pairs whose input rows, named ``a`` and ``b``, fulfil the SQL ``condition``."""
    ra = a.df.select([F.col(c).alias(c) for c in a.df.columns]).alias("a")
    rb = b.df.select([F.col(c).alias(c) for c in b.df.columns]).alias("b")
    return (
        pairs.alias("p")
        .join(ra, F.col("p.pk_a") == F.col(f"a.{a.key}"))
        .join(rb, F.col("p.pk_b") == F.col(f"b.{b.key}"))
        .where(F.coalesce(F.expr(condition), F.lit(False)))
        .select("p.pk_a", "p.pk_b")
    )


def spatial_pairs(a: Side, b: Side, cell: float | None = None, condition: str | None = None) -> DataFrame:
    """(pk_a, pk_b, geom_a, geom_b) for box-meeting pairs of valid shapes that fulfil ``condition``.

    Geometries are joined back last, so pairs that the condition drops never carry one.
    """
    G.use(a.df.sparkSession)
    sa, sb = shapes(a, "a"), shapes(b, "b")
    pairs = candidate_pairs(sa, sb, choose_grid(a, b, cell))
    if condition:
        pairs = _meeting(pairs, a, b, condition)
    # Only valid shapes reach the cells, so the geometry is joined back without another test.
    ga = a.df.select(F.col(a.key).alias("pk_a"), F.col(a.geom).alias("geom_a"))
    gb = b.df.select(F.col(b.key).alias("pk_b"), F.col(b.geom).alias("geom_b"))
    return pairs.join(ga, "pk_a").join(gb, "pk_b")


def near_pairs(a: Side, b: Side, distance: float, condition: str | None = None) -> DataFrame:
    """(pk_a, pk_b, metres, geom_a, geom_b): pairs of valid shapes at most ``distance`` apart, 0 when they share a point."""
    pairs = spatial_pairs(replace(a, reach=distance), b, condition=condition)
    return pairs.withColumn("metres", G.distance(F.col("geom_a"), F.col("geom_b"))).where(F.col("metres") <= distance)


def intersecting_pairs(a: Side, b: Side, cell: float | None = None) -> DataFrame:
    """(pk_a, pk_b, touch_only): pairs of valid shapes sharing at least one point."""
    p = spatial_pairs(a, b, cell).select("pk_a", "pk_b", G.pair(F.col("geom_a"), F.col("geom_b")).alias("r"))
    return p.where(F.col("r.intersects")).select("pk_a", "pk_b", F.col("r.touch_only").alias("touch_only"))


def _clipped(pairs: DataFrame, with_geometry: bool = False) -> DataFrame:
    """Measures of the intersection of every pair that has one."""
    cols = [
        "pk_a", "pk_b", F.col("r.area").alias("area"), F.col("r.perimeter").alias("perimeter"),
        F.col("r.parts").alias("parts"),
    ]
    if with_geometry:
        cols.append(G.intersection(F.col("geom_a"), F.col("geom_b")).alias("geom"))
    r = G.pair(F.col("geom_a"), F.col("geom_b"))
    return pairs.select("pk_a", "pk_b", "geom_a", "geom_b", r.alias("r")).where(F.col("r.intersects")).select(*cols)


def overlay_rows(a: Side, b: Side, condition: str | None = None, cell: float | None = None) -> DataFrame:
    """The rows of ``overlay`` in no order, for plans that aggregate or join them."""
    return _clipped(spatial_pairs(a, b, cell, condition))


def overlay(
    a: Side,
    b: Side,
    condition: str | None = None,
    limit: int | None = None,
    cell: float | None = None,
    with_geometry: bool = False,
) -> DataFrame:
    """(pk_a, pk_b, area, perimeter, parts[, geom]) for intersecting pairs, sorted by key.

    ``condition`` is trusted SQL over aliases ``a`` and ``b`` (the input rows); it is applied to the
    candidate pairs before any clipping. ``limit`` keeps the first rows in (pk_a, pk_b) order, and
    only those rows are clipped. Measures describe the polygonal part of the intersection and are 0
    for shapes that only touch.
    """
    pairs = spatial_pairs(a, b, cell, condition)
    if limit is not None:
        pairs = (
            pairs.where(G.intersects(F.col("geom_a"), F.col("geom_b")))
            .orderBy("pk_a", "pk_b")
            .limit(int(limit))
        )
    # A global sort reads its input twice, first for the ranges; written rows are not clipped again for that.
    return written(_clipped(pairs, with_geometry), "overlay").orderBy("pk_a", "pk_b")


def overlay_tables(
    spark,
    table_a: str,
    key_a: str,
    geom_a: str,
    table_b: str,
    key_b: str,
    geom_b: str,
    condition: str | None = None,
    limit: int | None = None,
    view: str | None = "polygon_overlay",
) -> DataFrame:
    """Overlay of two catalog tables or views given by name; the result is also a temporary view.

    Keys keep their own type. A key column with the same name on both sides is fine: the inputs are
    addressed through the aliases ``a`` and ``b``.
    """
    out = overlay(Side(spark.table(table_a), key_a, geom_a), Side(spark.table(table_b), key_b, geom_b), condition, limit)
    if view:
        out.createOrReplaceTempView(view)
    return out
