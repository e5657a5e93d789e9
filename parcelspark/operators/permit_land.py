"""Permits and the land around and under them: neighbouring parcels, refilings on the same land, map features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.functions.parcels import explode_parcel_list, parcel_refs
from parcelspark.operators import spatial_join as SJ
from parcelspark.operators.footprints import build_footprints, ref_geometries
from parcelspark.session import written


def neighbours(permits: DataFrame, archive: DataFrame, parcels: DataFrame, distance: float = 20.0) -> DataFrame:
    """Current parcels at most ``distance`` metres from a permit's footprint, leaving out its own land.

    A parcel is the permit's own if the permit lists its ref, or if more than half of it lies inside the
    footprint, as with parcels renumbered since. Distances are exact and count from every part of a footprint.

    A footprint is as far from a parcel as the nearest ref it unites. So distances are measured once for each ref, not
    again for every permit that lists it, and refs that lie far apart don't span one large box.
    """
    links = explode_parcel_list(permits.select("sk", "parcel_list"), ("sk",)).withColumnRenamed("parcel_ref", "ref")
    land = ref_geometries(archive, links.withColumnRenamed("ref", "parcel_ref")).where("ref_geom IS NOT NULL")
    near = SJ.near_pairs(SJ.Side(land, "parcel_ref", "ref_geom"), SJ.Side(parcels, "sk"), distance)
    inside = F.when(F.col("metres") == 0, G.pair(F.col("geom_a"), F.col("geom_b"))["area"]).otherwise(0.0)
    near = near.select(F.col("pk_a").alias("ref"), "pk_b", "metres", inside.alias("inside"), G.measures(F.col("geom_b"))["area"].alias("area"))
    near = written(near, "near-refs")
    around = links.join(near, "ref").groupBy("sk", "pk_b").agg(
        F.min("metres").alias("metres"), F.max("inside").alias("most"), F.sum("inside").alias("all"), F.max("area").alias("area")
    ).where("2 * most <= area")
    refs = F.coalesce(parcel_refs(F.col("parcel_list")), F.array().cast("array<string>"))
    permit = permits.select("sk", "permit_id", refs.alias("refs"))
    parcel = parcels.select(F.col("sk").alias("pk_b"), "parcel_ref", "cadastre_id")
    around = around.join(permit, "sk").join(parcel, "pk_b").where("NOT coalesce(array_contains(refs, parcel_ref), false)")
    around = written(around.drop("refs"), "around-permits")
    # Refs may overlap each other. Where only several of them together could cover half a parcel, their union decides.
    unsure = around.where("2 * all > area").select("sk", "pk_b", "area")
    pieces = unsure.join(links, "sk").join(near.where("inside > 0").select("ref", "pk_b"), ["ref", "pk_b"])
    pieces = pieces.join(land.select(F.col("parcel_ref").alias("ref"), "ref_geom"), "ref").join(parcels.select(F.col("sk").alias("pk_b"), "geom"), "pk_b")
    pieces = pieces.select("sk", "pk_b", "area", G.intersection(F.col("ref_geom"), F.col("geom")).alias("piece"))
    covered = pieces.groupBy("sk", "pk_b", "area").agg(G.union_agg(F.col("piece")).alias("_u"))
    own = covered.select("sk", "pk_b", "area", G.measures(F.col("_u"))["area"].alias("covered")).where("2 * covered > area")
    return around.join(own.select("sk", "pk_b"), ["sk", "pk_b"], "left_anti").select(
        F.col("sk").alias("permit_sk"), "permit_id", F.col("pk_b").alias("parcel_sk"), "parcel_ref", "cadastre_id", "metres"
    )


def _first_two(rows: DataFrame, *group: str) -> DataFrame:
    """The two rows of each group with the smallest sk."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy("sk"))
    return rows.withColumn("_place", place).where("_place <= 2").drop("_place")


def refilings(permits: DataFrame, refused: Column) -> DataFrame:
    """For each ``refused`` permit with refs and a decision date: the next application that lists all its refs.

    Permits with the same refs are treated as one set. A refused set meets the others on its rarest ref, so a ref
    that a third of all permits list joins only the few sets that have nothing rarer. Of the applications of one
    day two are kept, since a permit filed on the day of its own refusal must not follow itself.
    """
    refs = F.array_sort(F.array_remove(parcel_refs(F.col("parcel_list")), ""))
    rows = permits.select("sk", "permit_id", "filed_on", "decided_on", "decision", refs.alias("refs"), refused.alias("_refused")).where(F.size("refs") > 0)
    asked = written(rows.where("_refused AND decided_on IS NOT NULL").select("sk", "permit_id", "decided_on", "refs"), "refused")
    filings = written(_first_two(rows.where("filed_on IS NOT NULL").select("refs", "filed_on", "sk", "decision"), "refs", "filed_on"), "filings")

    listed = rows.select(F.explode("refs").alias("ref")).groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    sets = asked.select(F.col("refs").alias("wanted")).distinct()
    rarest = sets.select("wanted", F.explode("wanted").alias("ref")).join(written(listed, "ref-counts"), "ref")
    rarest = written(rarest.groupBy("wanted").agg(F.min(F.struct("n", "ref"))["ref"].alias("ref")), "rarest-refs")
    same_land = filings.withColumn("ref", F.explode("refs")).join(rarest, "ref").where(F.size(F.array_except("wanted", "refs")) == 0)
    later = _first_two(same_land.select("wanted", "filed_on", "sk", "decision"), "wanted", "filed_on")

    in_order = Window.partitionBy("wanted").orderBy("filed_on", "sk")
    filing = F.struct("sk", "filed_on", "decision")
    later = later.select("wanted", F.col("filed_on").alias("day"), "sk", filing.alias("next"), F.lead(filing).over(in_order).alias("after"))
    days = asked.select(F.col("refs").alias("wanted"), F.col("decided_on").alias("day")).distinct()
    both = later.select("wanted", "day", "sk", F.struct("next", "after").alias("found")).unionByName(days, allowMissingColumns=True)
    # Backwards in time, so that the last filing seen is the next one; a day's refusals come after its filings.
    backwards = Window.partitionBy("wanted").orderBy(F.desc("day"), F.desc_nulls_last("sk")).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("found", ignorenulls=True).over(backwards)).where("sk IS NULL").drop("sk")

    joined = asked.join(written(found, "next-filings"), (F.col("refs") == F.col("wanted")) & (F.col("decided_on") == F.col("day")), "left")
    following = F.when(F.col("found.next.sk") == F.col("sk"), F.col("found.after")).otherwise(F.col("found.next"))
    return joined.select("sk", "permit_id", "decided_on", following.alias("_next")).select(
        "sk", "permit_id", "decided_on", F.col("_next.sk").alias("next_sk"), F.col("_next.filed_on").alias("next_filed_on"),
        F.col("_next.decision").alias("next_decision"), F.datediff("_next.filed_on", "decided_on").alias("days"),
    )


_COORDINATES = "struct<id:bigint,geometry:struct<coordinates:array<array<array<array<double>>>>>,properties:struct<permit_id:bigint>>"


def write_map(permits: DataFrame, archive: DataFrame, path: str) -> None:
    """Writes each permit's footprint as a GeoJSON feature a line, in longitude and latitude, in a folder for each municipality.

    Folder names are ``area=in <municipality>``, and ``area=unknown`` for permits that name none. Files are gzipped. Shapes are
    sorted into folders as stored and become text afterwards, which is several times longer.
    """
    land = build_footprints(permits, archive, keys=("sk",)).select("sk", "complete", "geom")
    about = permits.select("sk", "municipality", "permit_id", "permit_name", "stage", "decision")
    properties = F.to_json(F.struct("permit_id", "permit_name", "stage", "decision", "complete"), {"ignoreNullFields": "false"})
    feature = F.concat(
        F.lit('{"type":"Feature","id":'), F.col("sk").cast("string"), F.lit(',"geometry":'), G.geojson(G.to_degrees(F.col("geom"))),
        F.lit(',"properties":'), properties, F.lit("}"),
    )
    area = F.coalesce(F.concat(F.lit("in "), F.col("municipality")), F.lit("unknown"))
    rows = land.join(about, "sk").withColumn("area", area).hint("rebalance", F.col("area"))
    rows.select(feature.alias("feature"), "area").write.partitionBy("area").text(path, compression="gzip")


def read_map(features: DataFrame) -> DataFrame:
    """What the written ``features`` (value, area) hold: permit, municipality, polygons and bounds."""
    read = F.from_json("value", _COORDINATES)
    rows = features.select("value", "area", read.alias("f")).withColumn("at", F.flatten(F.flatten("f.geometry.coordinates")))
    lon, lat = F.transform("at", lambda p: p[0]), F.transform("at", lambda p: p[1])
    return rows.select(
        F.col("f.id").alias("sk"), F.col("f.properties.permit_id").alias("permit_id"),
        F.when(F.col("area").startswith("in "), F.expr("substring(area, 4)")).alias("municipality"),
        F.size("f.geometry.coordinates").alias("parts"), F.array_min(lon).alias("west"), F.array_min(lat).alias("south"),
        F.array_max(lon).alias("east"), F.array_max(lat).alias("north"), F.col("value").alias("feature"),
    )
