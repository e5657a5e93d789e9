"""Sync jobs: apply feed scans to the stored permits, links and footprints, and report on them.

The parameter ``scan_id`` defaults to the first complete scan in request order. Jobs that publish
runs write them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import feed_history as H
from parcelspark.operators import footprints as FPR
from parcelspark.operators import merge as M
from parcelspark.operators import normalize as N
from parcelspark.plans import feed_import as FI
from parcelspark.plans import service_import as SI
from parcelspark.plans import sync as S
from parcelspark.schemas import FEED_PAGES, PERMIT_FIELDS
from parcelspark.session import scratch_path
from parcelspark.sources import feed_pages as FP
from parcelspark.sources.tables import read_table, table_path
from parcelspark.jobs.feed import DECODED_RECORDS_SQL as FEED_DECODED_SQL
from parcelspark.jobs.feed import FIRST_WINS_SQL as FEED_FIRST_WINS_SQL
from parcelspark.jobs.feed import REJECTED_RECORDS_SQL as FEED_REJECTED_SQL

FOOTPRINT_MEASURES = ["permit_id", "permit_name", "declared_parcels", "found_parcels", "complete", "area", "perimeter"]
LINK_COLUMNS = ["sk", "permit_id", "permit_name", "parcel_ref", "cadastre_id"]


class Inputs:
    """The tables a sync reads, from one folder."""

    def __init__(self, spark: SparkSession, root: str):
        G.use(spark)
        self.spark = spark
        self.pages = read_table(spark, root, "feed_pages")
        self.permits = read_table(spark, root, "permit_store")
        self.links = read_table(spark, root, "permit_links")
        self.parcels = read_table(spark, root, "parcels")
        self.archive = read_table(spark, root, "parcel_archive")

    def scan(self, scan_id: int | None) -> int:
        return FI.default_scan(self.spark, self.pages) if scan_id is None else scan_id

    def base(self) -> S.Snapshot:
        return S.base_snapshot(self.permits, self.links)


def _matched(inp: Inputs, scan_id: int) -> DataFrame:
    """Staged rows of the scan matched to the stored permits, without writing anything."""
    classified = FI.classified_records(inp.pages.where(F.col("scan_id") == scan_id))
    staged = FI.first_wins_records(N.accepted(classified)).select("seq", *PERMIT_FIELDS)
    return M.match_staged(inp.permits, staged)


def run_one(spark: SparkSession, root: str, scan_id: int | None = None, strict: bool = False) -> S.Snapshot:
    """Applies one scan to the base tables and returns the published snapshot."""
    inp = Inputs(spark, root)
    store = S.RunStore(scratch_path(spark, "sync"))
    return S.sync_scan(spark, store, inp.pages, inp.scan(scan_id), inp.base(), inp.parcels, inp.archive, strict=strict)


def incremental_sync(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Permits after applying one scan: upsert by name, ids kept, conflicts left out."""
    return run_one(spark, root, scan_id).permits


def sync_links_after_run(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Links after one scan: dirty permits' links rebuilt, missing cadastre ids filled."""
    return run_one(spark, root, scan_id).links.select(*LINK_COLUMNS)


def sync_footprints_after_run(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Footprints after one scan; equal to a full rebuild over the permits after the run."""
    return run_one(spark, root, scan_id).footprints.select(*FOOTPRINT_MEASURES)


def scan_dirty_set(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Permits of a scan that are new or whose parcel list text changed."""
    inp = Inputs(spark, root)
    return M.dirty_set(_matched(inp, inp.scan(scan_id)))


def permit_parcel_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per permit and scan, the parcel refs added to and dropped from its parcel list.

    Reads the landed pages and those of later landings as one feed; broken scans are left out.
    """
    later = spark.read.schema(FEED_PAGES).parquet(table_path(root, "feed_landings"))
    pages = read_table(spark, root, "feed_pages").unionByName(later)
    batch = FI.stage_scans(spark, pages, FI.FeedStore(scratch_path(spark, "parcel-changes")))
    return H.parcel_list_changes(read_table(spark, root, "permit_store"), FI.all_staged_records(spark, batch), FP.scan_order(pages))


def permit_upsert_conflicts(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Staged permits reusing a stored id under a new name."""
    inp = Inputs(spark, root)
    return M.conflicts(_matched(inp, inp.scan(scan_id)))


def assign_surrogate_keys(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Keys of the permits a scan inserts: dense, in id order, above every stored key."""
    inp = Inputs(spark, root)
    matched = _matched(inp, inp.scan(scan_id))
    base = inp.permits.agg(F.max("sk")).collect()[0][0] or 0
    inserts = matched.where(F.col("action") == M.INSERT).select("permit_id", "permit_name")
    return M.assign_keys(inserts, ["permit_id"], int(base)).select("permit_id", "permit_name", "sk")


def sync_run_counts(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """One row of figures for a scan: fetched, rejected, staged, updated, changed, new, conflicts."""
    inp = Inputs(spark, root)
    scan_id = inp.scan(scan_id)
    classified = FI.classified_records(inp.pages.where(F.col("scan_id") == scan_id))
    matched = _matched(inp, scan_id)
    figures = matched.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count(F.when(F.col("action") == M.UPDATE, 1)).alias("updated"),
        F.coalesce(F.sum(F.when(F.col("action") == M.UPDATE, F.size("changed_ids"))), F.lit(0)).alias("changed"),
        F.count(F.when(F.col("action") == M.INSERT, 1)).alias("new"),
        F.count(F.when(F.col("action") == M.CONFLICT, 1)).alias("conflicts"),
    ).collect()[0].asDict()
    fed = classified.agg(F.count(F.lit(1)).alias("fetched"), F.count("reject_field").alias("rejected")).collect()[0]
    figures.update(fed.asDict())
    row = [(int(scan_id), *[int(figures[c]) for c in S.COUNT_COLUMNS])]
    return spark.createDataFrame(row, "scan_id bigint, " + ", ".join(f"{c} bigint" for c in S.COUNT_COLUMNS))


def import_from_service(spark: SparkSession, root: str, store: S.RunStore | None = None) -> DataFrame:
    """One row for each import that succeeds: what was asked, the run's figures, and the tables' sizes after it.

    The answers of the service are those landed in ``feed_landings``, a scan for each import. A broken scan fails
    its import and changes nothing. Imports that ``store`` already has are not repeated.
    """
    inp = Inputs(spark, root)
    store = store or S.RunStore(scratch_path(spark, "service-imports"))
    answers = spark.read.schema(FEED_PAGES).parquet(table_path(root, "feed_landings"))
    order = [r["scan_id"] for r in FP.scan_order(answers).orderBy("first_requested_at", "scan_id").collect()]
    cadastre = SI.Cadastre(inp.parcels, inp.archive, M.current_ids(inp.parcels))
    for scan_id in order:
        if scan_id not in {store.manifest(spark, n)["scan_id"] for n in store.complete_runs(spark)}:
            try:
                SI.import_changes(spark, store, lambda sent: answers.where(F.col("scan_id") == scan_id), inp.base(), cadastre)
            except FI.BrokenScanError:
                continue
    rows, sent = [], None
    for n in store.complete_runs(spark):
        run = store.snapshot(spark, n)
        figures = [run.manifest[c] for c in ("fetched", "rejected", "staged", "changed", "new", "conflicts")]
        cursor = run.manifest["cursor"]
        rows.append((run.manifest["scan_id"], sent, cursor, *figures, run.links.count(), run.footprints.count()))
        sent = cursor
    names = ["fetched", "rejected", "staged", "changed", "new", "conflicts", "links", "footprints"]
    made = spark.createDataFrame(rows, "scan_id long, sent string, cursor string, " + ", ".join(f"{c} long" for c in names))
    return made.withColumns({c: F.col(c).cast("date") for c in ("sent", "cursor")})


def restarted_run(spark: SparkSession, root: str, scan_id: int | None = None) -> S.Snapshot:
    """Applies a scan after stopping it behind each of its table writes in turn; no stopped run may become visible."""
    inp = Inputs(spark, root)
    scan_id = inp.scan(scan_id)
    store = S.RunStore(scratch_path(spark, "sync-restart"))

    class Stop(RuntimeError):
        pass

    for last in S.SCHEMAS:
        def stop(step: str, last: str = last) -> None:
            if step == last:
                raise Stop(step)

        try:
            S.sync_scan(spark, store, inp.pages, scan_id, inp.base(), inp.parcels, inp.archive, after_write=stop)
        except Stop:
            pass
        if store.latest(spark) is not None:
            raise RuntimeError(f"a run stopped after {last} became visible")
    return S.sync_scan(spark, store, inp.pages, scan_id, inp.base(), inp.parcels, inp.archive)


def sync_restart_after_failure(spark: SparkSession, root: str, scan_id: int | None = None) -> DataFrame:
    """Permits of a run that was stopped after each of its table writes and started again."""
    return restarted_run(spark, root, scan_id).permits.select("sk", "permit_id", "permit_name", "parcel_list", "modified_on", "stage")


def catch_up(spark: SparkSession, root: str, store: S.RunStore | None = None) -> S.RunStore:
    """Applies every complete scan in request order, each run on the previous run's tables.

    A restart on the same store skips the scans that its runs already applied in that order.
    """
    inp = Inputs(spark, root)
    store = store or S.RunStore(scratch_path(spark, "catch-up"))
    order = FP.scan_order(inp.pages).join(FP.scan_status(inp.pages), "scan_id")
    snap, todo = S.pending_scans(spark, store, order, inp.base)
    if todo:
        batch = FI.stage_scans(spark, inp.pages.where(F.col("scan_id").isin([s for s, _ in todo])), store.feed)
        ids = M.current_ids(inp.parcels)
    for scan_id, key in todo:
        snap = S.sync_scan(
            spark, store, inp.pages, scan_id, snap, inp.parcels, inp.archive, order_key=key, staged_batch=batch, ids=ids
        )
    return store


def catch_up_sync(spark: SparkSession, root: str) -> DataFrame:
    """Permits after applying every landed scan in request order (broken scans skipped)."""
    store = catch_up(spark, root)
    return store.latest(spark).permits.select(
        "sk", "permit_id", "permit_name", "parcel_list", "modified_on", "stage", "decision", "decided_on"
    )


def cadastre_refresh(spark: SparkSession, root: str) -> DataFrame:
    """After a cadastre load: fill missing cadastre ids on all links, rebuild every footprint."""
    inp = Inputs(spark, root)
    out = scratch_path(spark, "cadastre-refresh")
    links = M.backfill_cadastre_ids(inp.links, inp.parcels)
    links.write.parquet(f"{out}/links")
    FPR.build_footprints(inp.permits, inp.archive).write.parquet(f"{out}/footprints")
    return spark.read.parquet(f"{out}/links")


def link_backfill_cadastre_id(spark: SparkSession, root: str) -> DataFrame:
    """Links whose NULL cadastre id a current parcel with the same ref fills in."""
    inp = Inputs(spark, root)
    return M.backfilled_rows(inp.links, inp.parcels).select("sk", "parcel_ref", "cadastre_id")


# Reference SQL (DuckDB) of the cadastre ids a backfill fills in (largest id when refs repeat).
BACKFILLED_IDS_SQL = """
SELECT l.sk, l.parcel_ref, p.cadastre_id
FROM permit_links l
JOIN (SELECT parcel_ref, max(cadastre_id) AS cadastre_id FROM parcels
      WHERE cadastre_id IS NOT NULL GROUP BY parcel_ref) p ON p.parcel_ref = l.parcel_ref
WHERE l.cadastre_id IS NULL
"""


_STAGED = f"({FEED_FIRST_WINS_SQL})"

# Reference SQL (DuckDB) of the dirty set of the first complete scan.
DIRTY_SET_SQL = f"""
WITH s AS {_STAGED}
SELECT p.permit_id, s.permit_name, 'changed' AS reason
FROM s JOIN permit_store p ON p.permit_name = s.permit_name
WHERE p.parcel_list IS DISTINCT FROM s.parcel_list
UNION ALL
SELECT s.permit_id, s.permit_name, 'new' AS reason FROM s
WHERE NOT EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_name = s.permit_name)
  AND NOT EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_id = s.permit_id)
"""

# Reference SQL (DuckDB) of staged rows reusing a stored id under a new name.
CONFLICTS_SQL = f"""
WITH s AS {_STAGED}
SELECT s.permit_id, s.permit_name, (SELECT min(p.permit_name) FROM permit_store p WHERE p.permit_id = s.permit_id) AS stored_name
FROM s
WHERE NOT EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_name = s.permit_name)
  AND EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_id = s.permit_id)
"""

# Reference SQL (DuckDB) of dense keys for the permits the scan inserts.
NEW_KEYS_SQL = f"""
WITH s AS {_STAGED}
SELECT s.permit_id, s.permit_name,
  (SELECT coalesce(max(sk), 0) FROM permit_store) + row_number() OVER (ORDER BY s.permit_id) AS sk
FROM s
WHERE NOT EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_name = s.permit_name)
  AND NOT EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_id = s.permit_id)
"""

# Reference SQL (DuckDB) of the run figures of the first complete scan.
RUN_COUNTS_SQL = f"""
WITH s AS {_STAGED},
scan AS (SELECT DISTINCT scan_id FROM s),
d AS ({FEED_DECODED_SQL}),
r AS ({FEED_REJECTED_SQL}),
dirty AS ({DIRTY_SET_SQL}),
conf AS ({CONFLICTS_SQL})
SELECT (SELECT scan_id FROM scan) AS scan_id,
  (SELECT count(*) FROM d WHERE scan_id = (SELECT scan_id FROM scan)) AS fetched,
  (SELECT count(*) FROM r WHERE scan_id = (SELECT scan_id FROM scan)) AS rejected,
  (SELECT count(*) FROM s) AS staged,
  (SELECT count(*) FROM s WHERE EXISTS (SELECT 1 FROM permit_store p WHERE p.permit_name = s.permit_name)) AS updated,
  (SELECT count(*) FROM dirty WHERE reason = 'changed') AS changed,
  (SELECT count(*) FROM dirty WHERE reason = 'new') AS new,
  (SELECT count(*) FROM conf) AS conflicts
"""

# Reference SQL (DuckDB) of the links after a cadastre refresh.
REFRESHED_LINKS_SQL = """
SELECT l.sk, l.permit_id, l.permit_name, l.parcel_ref, coalesce(l.cadastre_id, p.cadastre_id) AS cadastre_id
FROM permit_links l
LEFT JOIN (SELECT parcel_ref, max(cadastre_id) AS cadastre_id FROM parcels
           WHERE cadastre_id IS NOT NULL GROUP BY parcel_ref) p ON p.parcel_ref = l.parcel_ref
"""
