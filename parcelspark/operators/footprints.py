"""Permit footprints: the union of the parcels a permit lists, with completeness figures.

Refs are exploded from each permit's list, matched to archived parcels with a valid geometry, and
dissolved per permit with the aggregate union. Parcels of one ref are merged first, so the permit
join is a many-to-one join and the estate parcel that many permits list costs one merge, not one per
permit. ``compat=True`` counts only found parcels, which makes every row complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.functions.parcels import PERMIT_KEYS, explode_parcel_list
from parcelspark.session import written

#: A ref with more links than this, and than a thousandth of all links, is joined by broadcast; there are under a thousand.
OFTEN_LISTED = 1000
MOST_OFTEN_LISTED = 1000
#: Links whose geometries one task unites, about.
LINKS_PER_TASK = 50_000
#: Parcels of a permit overlap if their areas exceed their union's by more than this; less is rounding. In square metres.
LEAST_OVERLAP = 1e-4


def valid_parcels(archive: DataFrame) -> DataFrame:
    """Archive rows with a present, OGC-valid geometry (any byte order, SRID or kind)."""
    return archive.where(G.is_valid(F.col("geom")))


def ref_geometries(archive: DataFrame, links: DataFrame) -> DataFrame:
    """One merged valid geometry per parcel ref of ``links`` (duplicate deliveries count once), a number for it, its area and its links' count.

    The result is written: a third of all permits may list one ref, and Spark splits such a ref's rows over
    many tasks only if the other side of the join is a finished table.
    """
    listed = links.groupBy("parcel_ref").agg(F.count(F.lit(1)).alias("n_links"))
    merged = valid_parcels(archive).join(listed, "parcel_ref").groupBy("parcel_ref")
    merged = merged.agg(G.union_agg(F.col("geom")).alias("ref_geom"), F.max("n_links").alias("n_links"))
    area = G.measures(F.col("ref_geom")).getField("area").alias("ref_area")
    rows = merged.select("parcel_ref", "ref_geom", area, "n_links", F.monotonically_increasing_id().alias("ref_id"))
    return written(rows, "ref-geometries")


def attach_parcels(links: DataFrame, archive: DataFrame) -> DataFrame:
    """Left join of (permit, ref) rows to the merged parcel geometry of each ref and its area."""
    return links.join(ref_geometries(archive, links).drop("n_links", "ref_id"), "parcel_ref", "left")


def attach_by_permit(
    links: DataFrame, archive: DataFrame, keys: tuple[str, ...] = PERMIT_KEYS, refs: DataFrame | None = None
) -> DataFrame:
    """(keys, parcel_ref, ref_geom, ref_id, ref_area) of every link, with the rows of a permit in one partition, ready for their union.

    Unions take far longer than their bytes suggest, so partitions are counted by links. Geometries that very many
    permits list join last, from a broadcast table: shuffled, an estate's outline would be copied for each of its permits.
    ``refs`` are the ``ref_geometries`` of these links, if the caller has them already.
    """
    refs = ref_geometries(archive, links) if refs is None else refs
    total = refs.agg(F.sum("n_links")).first()[0] or 0
    often = F.col("n_links") > max(OFTEN_LISTED, total // MOST_OFTEN_LISTED)
    parts = max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // LINKS_PER_TASK)
    dealt = links.join(refs.where(~often).drop("n_links"), "parcel_ref", "left").repartition(parts, *keys)
    found = ["ref_geom", "ref_id", "ref_area"]
    shared = F.broadcast(refs.where(often).select("parcel_ref", *[F.col(c).alias(f"_{c}") for c in found]))
    return dealt.join(shared, "parcel_ref", "left").select(
        *keys, "parcel_ref", *[F.coalesce(c, f"_{c}").alias(c) for c in found]
    )


def dissolve(
    attached: DataFrame, compat: bool = False, keys: tuple[str, ...] = PERMIT_KEYS, with_refs: bool = False
) -> DataFrame:
    """Per permit: declared and found refs, completeness and the union of found geometries.

    ``with_refs`` adds the ids of the found refs and their summed area, which ``land_shapes`` needs.
    """
    found = F.count(F.col("ref_geom"))
    declared = found if compat else F.count(F.lit(1))
    grouped = attached.groupBy(*keys).agg(
        declared.cast("bigint").alias("declared_parcels"),
        found.cast("bigint").alias("found_parcels"),
        G.union_agg(F.col("ref_geom")).alias("union_geom"),
        *([F.collect_list(F.when(F.col("ref_geom").isNotNull(), F.col("ref_id"))).alias("ref_ids"), F.sum("ref_area").alias("refs_area")] if with_refs else []),
    )
    more = ["ref_ids", "refs_area"] if with_refs else []
    shp = G.measures(F.col("union_geom"))
    return (
        grouped.where(F.col("found_parcels") > 0)
        .select(
            *keys,
            "declared_parcels",
            "found_parcels",
            (F.col("declared_parcels") == F.col("found_parcels")).alias("complete"),
            shp.alias("s"),
            G.to_multipolygon(F.col("union_geom")).alias("geom"),
            *more,
        )
        .select(
            *keys, "declared_parcels", "found_parcels", "complete",
            F.col("s.area").alias("area"), F.col("s.perimeter").alias("perimeter"),
            F.col("s.parts").alias("parts"), "geom", *more,
        )
    )


def build_footprints(permits: DataFrame, archive: DataFrame, compat: bool = False, keys: tuple[str, ...] = PERMIT_KEYS) -> DataFrame:
    """Footprint rows (measures and MultiPolygon ``geom``) of every permit with a found parcel.

    ``keys`` tell the permits apart; with ``("sk",)`` every stored row gets its own footprint.
    """
    links = explode_parcel_list(permits.select(*keys, "parcel_list"), keys)
    return dissolve(attach_by_permit(links, archive, keys), compat, keys)


def land_shapes(footprints: DataFrame, refs: DataFrame, cell: float) -> tuple[DataFrame, DataFrame]:
    """(fp_key, shape) and (shape, geom): small shapes that together cover each footprint's land once.

    Their areas within other land add up to the footprint's. They are the footprint's parcels, which many footprints may
    share, so each is held against other land only once. Only where parcels of a footprint overlap is it cut into its own
    pieces, one for each grid cell of ``cell`` metres. ``footprints`` are written rows of ``dissolve`` with refs and an ``fp_key``.
    """
    overlap = F.col("refs_area") - F.col("area") > LEAST_OVERLAP
    parcels = footprints.where(~overlap).select("fp_key", F.explode("ref_ids").alias("shape"))
    cut = footprints.where(overlap).select("fp_key", G.cell_pieces(F.col("geom"), cell).alias("_cut")).select("fp_key", F.inline("_cut"))
    own = written(cut.select("fp_key", (-1 - F.monotonically_increasing_id()).alias("shape"), F.col("piece").alias("geom")), "footprint-pieces")
    shapes = refs.where("ref_geom IS NOT NULL").select(F.col("ref_id").alias("shape"), F.col("ref_geom").alias("geom"))
    return parcels.unionByName(own.select("fp_key", "shape")), shapes.unionByName(own.select("shape", "geom"))


def missing_parcel_refs(permits: DataFrame, archive: DataFrame) -> DataFrame:
    """Why each listed ref could not be used: 'unknown', 'null_geometry' or 'invalid'."""
    refs = explode_parcel_list(permits).select("permit_id", "parcel_ref").dropDuplicates()
    status = archive.groupBy("parcel_ref").agg(
        F.max(F.coalesce(G.is_valid(F.col("geom")), F.lit(False)).cast("int")).alias("any_valid"),
        F.count(F.col("geom")).alias("with_geom"),
    )
    return (
        refs.join(written(status, "ref-status"), "parcel_ref", "left")
        .where(F.coalesce(F.col("any_valid"), F.lit(0)) == 0)
        .select(
            "permit_id",
            "parcel_ref",
            F.when(F.col("with_geom").isNull(), "unknown")
            .when(F.col("with_geom") == 0, "null_geometry")
            .otherwise("invalid")
            .alias("reason"),
        )
    )
