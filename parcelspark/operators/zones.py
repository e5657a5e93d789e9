"""Planning zones against municipalities, parcels and permit footprints.

Every area measure here comes from the grid spatial join followed by an exact intersection, and every
"union of several shapes" is the map-side-combining aggregate union, so no group of shapes is ever
collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import spatial_join as SJ
from parcelspark.operators.components import components
from parcelspark.session import written

#: Edge in metres of the grid cells in which the land of a large group is united.
UNION_CELL = 1000.0
#: Land on both sides of a grid line is one part from this shared length on, in metres.
LEAST_CONTACT = 1e-6
#: Shared land of less than this many square metres is rounding where shapes that only touch were cut.
LEAST_AREA = 1e-4


def municipality_polygons(shapes: DataFrame) -> DataFrame:
    """(sk, insee_code, geom): valid polygons with a code (trailing spaces removed), the latest
    register year per code, then the smallest sk."""
    rows = shapes.where(G.is_valid(F.col("geom")) & F.col("insee_code").isNotNull()).withColumn(
        "insee_code", F.rtrim("insee_code")
    )
    w = Window.partitionBy("insee_code").orderBy(F.col("register_year").desc_nulls_last(), F.col("sk"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("sk", "insee_code", "geom")


def coded_zone_shapes(zone_polygons: DataFrame, zone_catalog: DataFrame) -> DataFrame:
    """(sk, zone_id, zone_type_code, geom) of valid zone shapes; the code comes from the catalog
    (NULL when the zone has no catalog row)."""
    codes = zone_catalog.groupBy(F.col("sk").alias("zone_id")).agg(F.min("zone_type_code").alias("zone_type_code"))
    return (
        zone_polygons.where(G.is_valid(F.col("geom")))
        .join(codes, "zone_id", "left")
        .select("sk", "zone_id", "zone_type_code", "geom")
    )


def overlap_conflicts(coded: DataFrame) -> DataFrame:
    """(sk_a, sk_b, code_a, code_b, area): shapes of different type codes that share land, each pair once.

    Shapes without a code take no part, and shapes that only touch are no conflict.
    """
    side = SJ.Side(coded, "sk")
    shared = SJ.overlay_rows(side, side, "a.sk < b.sk AND a.zone_type_code <> b.zone_type_code").where("area > 0")
    for p in ("a", "b"):
        codes = coded.select(F.col("sk").alias(f"pk_{p}"), F.col("zone_type_code").alias(f"code_{p}"))
        shared = shared.join(codes, f"pk_{p}")
    return shared.select(F.col("pk_a").alias("sk_a"), F.col("pk_b").alias("sk_b"), "code_a", "code_b", "area")


def clipped_pieces(a: SJ.Side, b: SJ.Side) -> DataFrame:
    """(pk_a, pk_b, piece, area) for pairs whose intersection has positive area."""
    pairs = SJ.spatial_pairs(a, b)
    cut = pairs.select("pk_a", "pk_b", G.intersection(F.col("geom_a"), F.col("geom_b")).alias("piece"))
    s = G.shape(F.col("piece"))
    return cut.select("pk_a", "pk_b", "piece", s.alias("_s")).where(F.col("_s.area") > 0).select(
        "pk_a", "pk_b", "piece", F.col("_s.area").alias("area"), F.col("_s.perimeter").alias("perimeter"),
        F.col("_s.parts").alias("parts"),
    )


def zones_by_municipality(zone_shapes: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Zone shapes cut at municipal borders: one row per (zone shape, municipality) with positive area."""
    pieces = clipped_pieces(SJ.Side(zone_shapes, "sk"), SJ.Side(municipalities, "sk"))
    zones = zone_shapes.select(F.col("sk").alias("pk_a"), "zone_id")
    munis = municipalities.select(F.col("sk").alias("pk_b"), "insee_code")
    return pieces.join(zones, "pk_a").join(munis, "pk_b").select(
        F.col("pk_a").alias("zone_sk"), "zone_id", "insee_code", "parts", "area", "perimeter"
    )


def dissolve_zones(zone_polygons: DataFrame) -> DataFrame:
    """Per zone_id the union of its valid shapes: shapes used, parts, area and perimeter."""
    u = (
        zone_polygons.where(G.is_valid(F.col("geom")))
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("shapes"), G.union_agg(F.col("geom")).alias("_u"))
    )
    s = G.shape(F.col("_u"))
    return u.select("zone_id", "shapes", s.alias("_s")).select(
        "zone_id", "shapes", F.col("_s.parts").alias("parts"), F.col("_s.area").alias("area"),
        F.col("_s.perimeter").alias("perimeter"),
    )


def united_by_cell(df: DataFrame, keys: list[str], geom: str = "geom", cell: float = UNION_CELL) -> DataFrame:
    """(keys, cx, cy, land): union of each group's shapes within every grid cell, so no task unites a whole group."""
    cut = df.select(*keys, G.cell_pieces(F.col(geom), cell).alias("_pieces")).select(*keys, F.inline("_pieces"))
    return cut.groupBy(*keys, "cx", "cy").agg(G.union_agg(F.col("piece")).alias("land"))


def coverage_by_code(zone_shapes: DataFrame, municipalities: DataFrame, cell: float = UNION_CELL) -> DataFrame:
    """Per (municipality, zone type code): area of the union of that code's shapes inside it."""
    pieces = clipped_pieces(SJ.Side(zone_shapes, "sk"), SJ.Side(municipalities, "sk"))
    codes = zone_shapes.select(F.col("sk").alias("pk_a"), "zone_type_code")
    munis = municipalities.select(
        F.col("sk").alias("pk_b"), "insee_code", G.shape(F.col("geom")).getField("area").alias("_m_area")
    )
    land = united_by_cell(pieces.join(codes, "pk_a"), ["pk_b", "zone_type_code"], "piece", cell)
    covered = (
        land.select("pk_b", "zone_type_code", G.shape(F.col("land")).getField("area").alias("_area"))
        .groupBy("pk_b", "zone_type_code")
        .agg(F.sum("_area").alias("covered_area"))
    )
    return covered.join(munis, "pk_b").where(F.col("covered_area") > 0).select(
        "insee_code", "zone_type_code", "covered_area", (F.col("covered_area") / F.col("_m_area")).alias("share")
    )


def exposure(
    footprints: DataFrame, zone_shapes: DataFrame, land: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Per (permit, zone type code): area of the footprint inside the union of that code's shapes.

    Footprints are keyed by ``fp_key`` when they carry one (a row key, so permits stored without an
    id are kept), else by permit_id. ``land`` are their ``land_shapes``, which are then held against the zones in their
    place: a footprint of scattered parcels would meet every zone in the wide box around them.
    """
    key = "fp_key" if "fp_key" in footprints.columns else "permit_id"
    # A code's land is united per grid cell first: its pieces are small and share no land, so their areas add up
    # and no footprint is held against a whole zone.
    cells = united_by_cell(zone_shapes, ["zone_type_code"]).withColumn("sk", F.monotonically_increasing_id())
    cells = written(cells.select("sk", "zone_type_code", "land"), "zone-land")
    codes = cells.select(F.col("sk").alias("pk_b"), "zone_type_code")
    fp_area = footprints.select(F.col(key).alias("pk_a"), "permit_id", F.col("area").alias("_fp_area"))
    side = SJ.Side(land[1], "shape") if land else SJ.Side(footprints, key)
    shared = SJ.overlay_rows(side, SJ.Side(cells, "sk", "land")).join(codes, "pk_b")
    if land:
        # Written, so that the rows of a parcel that very many footprints share can be split over tasks.
        of_shape = written(shared.groupBy("pk_a", "zone_type_code").agg(F.sum("area").alias("area")).where("area > 0"), "shapes-in-zones")
        shared = land[0].join(of_shape.withColumnRenamed("pk_a", "shape"), "shape").withColumnRenamed("fp_key", "pk_a")
    per_code = shared.groupBy("pk_a", "zone_type_code").agg(F.sum("area").alias("area"))
    return per_code.join(fp_area, "pk_a").where(F.col("area") > LEAST_AREA).select(
        "permit_id", "zone_type_code", "area", (F.col("area") / F.col("_fp_area")).alias("share")
    )


def inside_share(footprints: DataFrame, municipalities: DataFrame, land: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Share of each footprint inside the municipality its permit names; NULL without a polygon.

    ``footprints`` carry ``fp_key`` and the permit's ``municipality``, and ``land`` are their ``land_shapes``. Each shape is
    held once against every municipality that a permit with it names, so no footprint's geometry is shuffled.
    """
    munis = written(municipalities.select(F.col("insee_code").alias("_code"), F.col("geom").alias("_mgeom")), "municipality-land")
    members, shapes = land
    named = footprints.select("fp_key", F.rtrim("municipality").alias("_code")).join(munis.select("_code"), "_code")
    held = written(members.join(named, "fp_key"), "footprint-land")
    met = held.select("shape", "_code").distinct().join(shapes, "shape").join(munis, "_code")
    inside = met.select("shape", "_code", G.pair(F.col("geom"), F.col("_mgeom")).getField("area").alias("_in"))
    per_footprint = held.join(written(inside, "shapes-inside"), ["shape", "_code"]).groupBy("fp_key").agg(F.sum("_in").alias("_in"))
    share = F.col("_in") / F.col("area")
    return footprints.join(per_footprint, "fp_key", "left").select("permit_id", "municipality", share.alias("inside_share")).select(
        "permit_id", "municipality", "inside_share",
        (F.col("inside_share").isNull() | (F.col("inside_share") < 0.999)).alias("outside"),
    )


def _joined_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(node, via): polygons of neighbouring cells that share a stretch of the grid line between them.

    `parts` has a `node` and its `contacts`. The stretches on one side of a line don't overlap each other, so a
    stretch can only begin within the latest one that began before it on the other side.
    """
    contacts = parts.select(*keys, "node", F.inline("contacts"))
    border = Window.partitionBy(*keys, "upright", "line", "along").orderBy("lo").rangeBetween(Window.unboundedPreceding, 0)

    def latest(after: bool) -> Column:
        return F.last(F.when(F.col("after") == after, F.struct("hi", "node")), ignorenulls=True).over(border)

    met = contacts.select("node", "lo", "hi", F.when(F.col("after"), latest(False)).otherwise(latest(True)).alias("_o"))
    met = met.where(F.least("hi", "_o.hi") - F.col("lo") > LEAST_CONTACT).select("node", F.col("_o.node").alias("via"))
    return met.unionByName(met.select(F.col("via").alias("node"), "via"))


def union_by_group(df: DataFrame, keys: list[str], cell: float = UNION_CELL, land: DataFrame | None = None) -> DataFrame:
    """Count, summed area and the union's area and parts of footprints per group.

    The union is built per grid cell. Its polygons are then counted once for all cells they reach. ``land`` (keys, geom)
    may give the shapes that cover the same land as the footprints, when these share many.
    """
    parts = united_by_cell(df if land is None else land, keys, cell=cell).select(
        *keys, G.cell_parts(F.col("land"), F.col("cx"), F.col("cy"), cell).alias("_parts")
    )
    parts = written(parts.select(*keys, F.inline("_parts")).withColumn("node", F.monotonically_increasing_id()), "cell-parts")
    groups = components(_joined_parts(parts, keys), "node", "via").select("node", "component")
    first = F.coalesce(F.col("component") == F.col("node"), F.lit(True)).cast("int")
    land = parts.join(groups, "node", "left").select(
        *keys, F.lit(0).alias("footprints"), F.lit(0.0).alias("summed_area"), F.col("area").alias("union_area"), first.alias("parts")
    )
    shapes = df.select(*keys, F.lit(1).alias("footprints"), F.col("area").alias("summed_area"), F.lit(0.0).alias("union_area"), F.lit(0).alias("parts"))
    return shapes.unionByName(land).groupBy(*keys).agg(
        F.sum("footprints").alias("footprints"), F.sum("summed_area").alias("summed_area"),
        F.sum("union_area").alias("union_area"), F.sum("parts").cast("int").alias("parts"),
    )


def section_outlines(archive: DataFrame) -> DataFrame:
    """Per cadastral section (first 10 characters of a 14+ character ref): union of valid parcels."""
    rows = archive.where((F.length("parcel_ref") >= 14) & G.is_valid(F.col("geom"))).withColumn(
        "section", F.substring("parcel_ref", 1, 10)
    )
    u = rows.groupBy("section").agg(
        F.countDistinct("parcel_ref").alias("parcels"), G.union_agg(F.col("geom")).alias("_u")
    )
    s = G.shape(F.col("_u"))
    return u.select("section", "parcels", s.alias("_s")).select(
        "section", "parcels", F.col("_s.parts").alias("parts"), F.col("_s.holes").alias("holes"),
        F.col("_s.area").alias("area"), F.col("_s.perimeter").alias("perimeter"),
    )


def lineage(links: DataFrame, archive: DataFrame, parcels: DataFrame) -> DataFrame:
    """Each link's valid archived parcels mapped to the current parcels overlapping them with
    positive area; distinct (permit, old parcel, current parcel) rows."""
    listed = links.select("parcel_ref").distinct()
    old = archive.where(G.is_valid(F.col("geom"))).join(listed, "parcel_ref", "left_semi")
    cur = parcels.where(G.is_valid(F.col("geom")))
    pairs = SJ.spatial_pairs(SJ.Side(old, "sk"), SJ.Side(cur, "sk"))
    overlapping = pairs.select("pk_a", "pk_b", G.pair(F.col("geom_a"), F.col("geom_b")).alias("_r")).where(
        F.col("_r.area") > 0
    )
    old_ids = old.select(F.col("sk").alias("pk_a"), F.col("parcel_ref").alias("old_parcel_ref"), F.col("cadastre_id").alias("old_cadastre_id"))
    cur_ids = cur.select(F.col("sk").alias("pk_b"), "parcel_ref", "cadastre_id")
    mapped = overlapping.join(old_ids, "pk_a").join(cur_ids, "pk_b").select(
        "old_parcel_ref", "old_cadastre_id", "parcel_ref", "cadastre_id"
    ).distinct()
    return (
        links.select("permit_id", "permit_name", F.col("parcel_ref").alias("old_parcel_ref"))
        .join(mapped, "old_parcel_ref")
        .select("permit_id", "permit_name", "old_parcel_ref", "old_cadastre_id", "parcel_ref", "cadastre_id")
        .distinct()
    )
