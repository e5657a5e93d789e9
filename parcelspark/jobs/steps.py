"""Single steps of the feed, sync and footprint plans, each runnable on its own over a table folder.

The plans in ``parcelspark.plans`` chain these steps; exposing them separately lets a data team run
or inspect one step (for instance the dirty set of a scan, or the completeness counts of every
permit) without running the whole plan. ``scan_id`` defaults to the first complete scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.functions import text as T
from parcelspark.functions.parcels import explode_parcel_list
from parcelspark.jobs.sync import DIRTY_SET_SQL, Inputs, _matched
from parcelspark.operators import footprints as FPR
from parcelspark.operators import merge as M
from parcelspark.plans import feed_import as FI
from parcelspark.session import scratch_path
from parcelspark.sources import feed_pages as FP
from parcelspark.sources.tables import load, register_views


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return FP.decode_pages(Inputs(spark, root).pages)


def clean_optional_text(spark: SparkSession, root: str) -> DataFrame:
    """The six optional text fields of every decoded record: blank to NULL, else stripped."""
    fields = {"stage": "Stade", "authority": "AutoriteCompetente", "reviewer": "Instructeur",
              "opinion": "AvisInstructeur", "signatory": "Signataire", "decision": "DecisionSignataire"}
    d = _decoded(spark, root)
    return d.select("scan_id", "seq", *[T.clean_optional_text(F.col(k)).alias(o) for o, k in fields.items()])


def compose_address_applicant(spark: SparkSession, root: str) -> DataFrame:
    """Address and applicant of every decoded record, each composed from its two parts."""
    d = _decoded(spark, root)
    return d.select(
        "scan_id", "seq",
        T.compose(F.col("NVoirieTerrain"), F.col("AdresseTerrain")).alias("address"),
        T.compose(F.col("PrenomDemandeur"), F.col("NomDemandeur")).alias("applicant"),
    )


def coerce_ints_dates(spark: SparkSession, root: str) -> DataFrame:
    """The integer and date fields of every decoded record, coerced (NULL when malformed)."""
    d = _decoded(spark, root)
    dates = {"filed_on": "DateDepot", "review_due_on": "DateLimiteInstruction", "modified_on": "DateModificationDossier",
             "opinion_on": "DateAvisInstructeur", "decided_on": "DateDecisionSignataire",
             "notified_on": "DateNotificationDecisionSignataire"}
    return d.select(
        "scan_id", "seq", T.to_long(F.col("IdDossier")).alias("permit_id"),
        T.to_int(F.col("NCommune")).alias("municipality_no"), T.to_int(F.col("Annee")).alias("year"),
        *[T.to_date(F.col(k)).alias(o) for o, k in dates.items()],
    )


def staging_overwrite(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Replaces a fresh staging table with one scan's first-wins records and reads it back."""
    inp = Inputs(spark, root)
    store = FI.FeedStore(scratch_path(spark, "staging"))
    return FI.import_scan(spark, inp.pages, inp.scan(scan_id), store)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored permits read through the catalog by name, and through a SQL query."""
    register_views(spark, root, ["permit_store"])
    by_sql = load(spark, "SELECT sk FROM permit_store")
    return load(spark, "permit_store").join(by_sql, "sk", "left_semi").select("permit_id", "permit_name")


def changed_parcel_lists(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Stored ids whose raw parcel list text the scan changes."""
    inp = Inputs(spark, root)
    return M.dirty_set(_matched(inp, inp.scan(scan_id))).where("reason = 'changed'").select("permit_id", "permit_name")


def new_permits(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Staged permits that the scan inserts."""
    inp = Inputs(spark, root)
    return M.dirty_set(_matched(inp, inp.scan(scan_id))).where("reason = 'new'").select("permit_id", "permit_name")


def dirty_set_union(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Changed and new permits of a scan, with the reason."""
    inp = Inputs(spark, root)
    return M.dirty_set(_matched(inp, inp.scan(scan_id)))


def dirty_restrict(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Permits after the upsert restricted to the scan's dirty set, the rows whose links and
    footprints are rebuilt (a semi-join; the ids never reach the driver)."""
    inp = Inputs(spark, root)
    matched = _matched(inp, inp.scan(scan_id))
    dirty = M.dirty_set(matched)
    base = inp.permits.agg(F.max("sk")).collect()[0][0] or 0
    after, _ = M.upsert_permits(inp.permits, matched, int(base))
    return M.of_permits(after, dirty)


def invalidate_links(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Stored links that survive the scan: those of permits outside its dirty set."""
    inp = Inputs(spark, root)
    dirty = M.dirty_set(_matched(inp, inp.scan(scan_id)))
    return M.of_permits(inp.links, dirty, "left_anti").select(*inp.links.columns)


def invalidate_footprints(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Footprints of the stored permits that survive the scan (outside its dirty set)."""
    inp = Inputs(spark, root)
    dirty = M.dirty_set(_matched(inp, inp.scan(scan_id)))
    fps = FPR.build_footprints(inp.permits, inp.archive).drop("geom")
    return M.of_permits(fps, dirty, "left_anti")


def permit_upsert(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Stored permits with the scan upserted by name (no publishing; see incremental_sync)."""
    inp = Inputs(spark, root)
    matched = _matched(inp, inp.scan(scan_id))
    base = inp.permits.agg(F.max("sk")).collect()[0][0] or 0
    return M.upsert_permits(inp.permits, matched, int(base))[0]


def link_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """Stored links plus a link for every listed (permit, ref) pair that has none; existing and
    repeated pairs are ignored."""
    inp = Inputs(spark, root)
    missing = M.missing_links(inp.links, explode_parcel_list(inp.permits))
    base = inp.links.agg(F.max("sk")).collect()[0][0] or 0
    fresh = M.unique_keys(missing, int(base)).select(
        "sk", "permit_id", "permit_name", "parcel_ref", F.lit(None).cast("string").alias("cadastre_id")
    )
    return inp.links.unionByName(fresh)


def link_attach_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Every listed (permit, ref) with its merged valid archived geometry, NULL when not found."""
    inp = Inputs(spark, root)
    att = FPR.attach_parcels(explode_parcel_list(inp.permits), inp.archive)
    return att.select("permit_id", "permit_name", "parcel_ref", F.col("ref_area").alias("area"))


def footprint_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Declared and found parcels per permit and whether all were found. A permit is an (id, name)
    row, so permits stored without an id stay apart."""
    inp = Inputs(spark, root)
    att = FPR.attach_parcels(explode_parcel_list(inp.permits), inp.archive)
    return att.groupBy("permit_id", "permit_name").agg(
        F.count(F.lit(1)).alias("declared_parcels"), F.count("ref_area").alias("found_parcels")
    ).withColumn("complete", F.col("declared_parcels") == F.col("found_parcels"))


def footprint_dissolve(spark: SparkSession, root: str) -> DataFrame:
    """Per permit the union of its found parcels: area, perimeter, parts (unfiltered by counts)."""
    inp = Inputs(spark, root)
    att = FPR.attach_by_permit(explode_parcel_list(inp.permits), inp.archive).where(F.col("ref_geom").isNotNull())
    u = att.groupBy("permit_id", "permit_name").agg(G.union_agg(F.col("ref_geom")).alias("u"))
    return u.select("permit_id", "permit_name", G.measures(F.col("u")).alias("s")).select(
        "permit_id", "permit_name", F.col("s.area").alias("area"), F.col("s.perimeter").alias("perimeter"), F.col("s.parts").alias("parts")
    )


def footprint_found_filter(spark: SparkSession, root: str) -> DataFrame:
    """Permits that get a footprint: at least one listed parcel was found."""
    return footprint_completeness(spark, root).where("found_parcels > 0")


def footprint_upsert(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Footprints after the scan: rebuilt for the dirty set, kept for everyone else."""
    inp = Inputs(spark, root)
    matched = _matched(inp, inp.scan(scan_id))
    dirty = M.dirty_set(matched)
    base = inp.permits.agg(F.max("sk")).collect()[0][0] or 0
    after, _ = M.upsert_permits(inp.permits, matched, int(base))
    rebuilt = FPR.build_footprints(M.of_permits(after, dirty), inp.archive)
    return M.replace_rows(FPR.build_footprints(inp.permits, inp.archive), rebuilt, dirty).drop("geom")


# Reference SQL (DuckDB) of the plan steps derived from the dirty set of the first complete scan.
CHANGED_LISTS_SQL = f"SELECT permit_id, permit_name FROM ({DIRTY_SET_SQL}) d WHERE reason = 'changed'"
NEW_PERMITS_SQL = f"SELECT permit_id, permit_name FROM ({DIRTY_SET_SQL}) d WHERE reason = 'new'"
SURVIVING_LINKS_SQL = f"""
SELECT * FROM permit_links l
WHERE NOT EXISTS (SELECT 1 FROM ({DIRTY_SET_SQL}) d WHERE d.permit_id = l.permit_id)
"""
