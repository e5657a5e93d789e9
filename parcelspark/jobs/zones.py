"""Zone, municipality and footprint overlay jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.functions.parcels import explode_parcel_list
from parcelspark.operators import analytics as A
from parcelspark.operators import footprints as FPR
from parcelspark.operators import spatial_join as SJ
from parcelspark.operators import zones as Z
from parcelspark.session import scratch_path, written
from parcelspark.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    G.use(spark)
    return read_table(spark, root, name)


def _footprints(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Footprints of the stored permits (with geometry), materialised once for this job, and the parcels they unite."""
    links = explode_parcel_list(_t(spark, root, "permit_store"))
    archive = _t(spark, root, "parcel_archive")
    refs = FPR.ref_geometries(archive, links)
    built = FPR.dissolve(FPR.attach_by_permit(links, archive, refs=refs), with_refs=True)
    # A row key of its own: permits stored without an id still get one footprint each.
    built = written(built.withColumn("fp_key", F.monotonically_increasing_id()), "footprints")
    return built, refs


def _named(spark: SparkSession, root: str) -> DataFrame:
    """(permit_id, permit_name, municipality) once per stored permit row identity."""
    return _t(spark, root, "permit_store").select(
        F.col("permit_id").alias("_pid"), F.col("permit_name").alias("_pname"), "municipality"
    ).dropDuplicates(["_pid", "_pname"])


def _with_municipality(fps: DataFrame, named: DataFrame) -> DataFrame:
    on = F.col("permit_id").eqNullSafe(F.col("_pid")) & F.col("permit_name").eqNullSafe(F.col("_pname"))
    return fps.join(named, on, "left").drop("_pid", "_pname")


def _coded_shapes(spark: SparkSession, root: str) -> DataFrame:
    return Z.coded_zone_shapes(_t(spark, root, "zone_polygons"), _t(spark, root, "zone_catalog"))


def zone_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Zone shapes cut at municipal borders, each piece tagged with its municipality code."""
    shapes = _t(spark, root, "zone_polygons").where(G.is_valid(F.col("geom")))
    return Z.zones_by_municipality(shapes, Z.municipality_polygons(_t(spark, root, "municipality_shapes")))


def zone_dissolve(spark: SparkSession, root: str) -> DataFrame:
    """Each planning zone reassembled from its stored shapes into one geometry."""
    return Z.dissolve_zones(_t(spark, root, "zone_polygons"))


def municipality_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each municipality covered by each zone type code."""
    return Z.coverage_by_code(_coded_shapes(spark, root), Z.municipality_polygons(_t(spark, root, "municipality_shapes")))


def parcels_in_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per zone shape: current parcels it covers with positive area, and the parcel area inside it."""
    zones = _t(spark, root, "zone_polygons")
    rows = SJ.overlay_rows(SJ.Side(_t(spark, root, "parcels"), "sk"), SJ.Side(zones, "sk")).where(F.col("area") > 0)
    per_zone = rows.groupBy("pk_b").agg(
        F.countDistinct("pk_a").alias("parcels"), F.sum("area").alias("covered_area")
    )
    valid = zones.where(G.is_valid(F.col("geom"))).select(F.col("sk").alias("pk_b"))
    return valid.join(per_zone, "pk_b", "left").select(
        F.col("pk_b").alias("zone_sk"),
        F.coalesce(F.col("parcels"), F.lit(0)).cast("bigint").alias("parcels"),
        F.coalesce(F.col("covered_area"), F.lit(0.0)).alias("covered_area"),
    )


def zone_overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of zone shapes of different type codes that overlap, with the shared area."""
    path = scratch_path(spark, "coded-zones")
    coded = _coded_shapes(spark, root)
    coded.write.parquet(path)
    return Z.overlap_conflicts(spark.read.schema(coded.schema).parquet(path))


def permit_zone_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Zone type codes each permit footprint falls in, with area and share of the footprint."""
    fps, refs = _footprints(spark, root)
    return Z.exposure(fps, _coded_shapes(spark, root), FPR.land_shapes(fps, refs, Z.UNION_CELL))


def footprint_outside_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Footprints lying partly or wholly outside the municipality their permit names."""
    fps, refs = _footprints(spark, root)
    land = FPR.land_shapes(fps, refs, Z.UNION_CELL)
    fps = _with_municipality(fps.select("fp_key", "permit_id", "permit_name", "area"), _named(spark, root))
    return Z.inside_share(fps, Z.municipality_polygons(_t(spark, root, "municipality_shapes")), land)


def decision_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Refusal rate of decided permits per zone type code of their footprint."""
    permits = _t(spark, root, "permit_store")
    fps, refs = _footprints(spark, root)
    land = FPR.land_shapes(fps, refs, Z.UNION_CELL)
    exposed = Z.exposure(fps, _coded_shapes(spark, root), land).select("permit_id", "zone_type_code")
    decided = (
        permits.where(F.col("decision").isNotNull())
        .groupBy("permit_id")
        .agg(F.max(A.is_refusal(F.col("decision")).cast("int")).alias("_refused"))
    )
    return (
        exposed.join(decided, "permit_id")
        .groupBy("zone_type_code")
        .agg(F.count(F.lit(1)).alias("decided"), F.sum("_refused").cast("bigint").alias("refused"))
        .select("zone_type_code", "decided", "refused", (F.col("refused") / F.col("decided")).alias("refusal_rate"))
    )


def municipality_footprint_area(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality: footprints, their summed area, and the area and parts of their union."""
    named = written(_named(spark, root), "permit-municipalities")
    fps = _with_municipality(_footprints(spark, root)[0], named)
    # The refs of a municipality's permits cover the same land as their footprints, and each counts once.
    links = explode_parcel_list(_t(spark, root, "permit_store"))
    listed = _with_municipality(links, named).select("municipality", "parcel_ref").distinct()
    refs = FPR.attach_parcels(listed, _t(spark, root, "parcel_archive")).where("ref_geom IS NOT NULL")
    return Z.union_by_group(fps, ["municipality"], land=refs.select("municipality", F.col("ref_geom").alias("geom")))


def section_outlines(spark: SparkSession, root: str) -> DataFrame:
    """One dissolved outline per cadastral section, gaps showing as holes."""
    return Z.section_outlines(_t(spark, root, "parcel_archive"))


def parcel_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each permit's archived parcels mapped to the current parcels overlapping them; written as a table."""
    out = Z.lineage(_t(spark, root, "permit_links"), _t(spark, root, "parcel_archive"), _t(spark, root, "parcels"))
    path = scratch_path(spark, "link-lineage")
    out.write.parquet(path)
    return spark.read.parquet(path)
