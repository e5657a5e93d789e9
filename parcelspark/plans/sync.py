"""Incremental sync: apply one feed scan to the stored permits, links and footprints.

A run reads the tables of the last complete run (or the base tables) and plans every step lazily over that
snapshot. Each table is divided into buckets by permit, and a run writes only the buckets that the scan
changes, into its own folder. Footprints are far larger than the rest, so a run adds only those it rebuilds, and
readers leave out the older ones of the same permits. The folder is marked complete last, with a manifest that says in
which run's folder each bucket now lies. So a reader never sees a half-written run, and a run stopped part-way is
simply redone under a new number.

The manifest also carries the run figures and the modification-date cursor an incremental reader sends
next (the greatest modified_on applied so far). Tables and cursor are therefore published in one step.

Steps: in strict mode, look for conflicts before anything is written -> replace staging with the scan
(rejects to the quarantine) -> match staged rows to stored permits by name -> dirty set -> upsert permits
with dense new keys -> rebuild links of the dirty set and backfill cadastre ids -> rebuild footprints of
the dirty set.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import footprints as FPR
from parcelspark.operators import merge as M
from parcelspark.operators import normalize as N
from parcelspark.plans import feed_import as FI
from parcelspark.schemas import FOOTPRINTS, PERMIT_LINKS, PERMIT_STORE
from parcelspark.sources import fs

MARKER = "_RUN_COMPLETE.json"
#: Once so many runs hold footprints, the next one writes them all again, so that readers never merge more.
MERGED_RUNS = 20
COUNT_COLUMNS = ["fetched", "rejected", "staged", "updated", "changed", "new", "conflicts"]


class ConflictError(RuntimeError):
    """Strict mode: the scan reuses stored ids under new names."""


@dataclass
class Snapshot:
    """The three published tables of one run, or the base tables, which have no footprints yet."""

    permits: DataFrame
    links: DataFrame
    footprints: DataFrame | None = None
    run_no: int = -1
    manifest: dict = field(default_factory=dict)


SCHEMAS = {"permits": PERMIT_STORE, "links": PERMIT_LINKS, "footprints": FOOTPRINTS}


@dataclass
class RunStore:
    """Run folders ``runs/<n>/{permits,links,footprints}/bucket=<b>`` plus staging and the quarantine.

    ``buckets`` counts for a new store; an existing one keeps the number it began with.
    """

    root: str
    buckets: int = 16
    _manifests: dict[int, dict] = field(default_factory=dict, repr=False)

    @property
    def feed(self) -> FI.FeedStore:
        return FI.FeedStore(os.path.join(self.root, "feed"))

    def run_dir(self, n: int) -> str:
        return os.path.join(self.root, "runs", f"{n:08d}")

    def _numbers(self, spark: SparkSession) -> list[int]:
        return sorted(int(x) for x in fs.list_names(spark, os.path.join(self.root, "runs")) if x.isdigit())

    def complete_runs(self, spark: SparkSession) -> list[int]:
        done = self._manifests
        return [n for n in self._numbers(spark) if n in done or fs.exists(spark, os.path.join(self.run_dir(n), MARKER))]

    def next_run(self, spark: SparkSession) -> int:
        nums = self._numbers(spark)
        return (nums[-1] + 1) if nums else 0

    def run_counts(self, spark: SparkSession) -> DataFrame:
        """Run figures of every run that led to the published one (read from the run folders)."""
        runs, last = self.complete_runs(spark), self.published(spark)
        order = self.manifest(spark, last).get("applied") if last is not None else None
        if order:
            applied = {n: self.manifest(spark, n).get("applied") for n in runs}
            led = {len(a): n for n, a in applied.items() if a and a == order[: len(a)]}
            runs = sorted(led.values())
        return spark.read.parquet(*[os.path.join(self.run_dir(n), "counts") for n in runs])

    def manifest(self, spark: SparkSession, n: int) -> dict:
        if n not in self._manifests:
            self._manifests[n] = json.loads(fs.read_text(spark, os.path.join(self.run_dir(n), MARKER)))
        return self._manifests[n]

    def published(self, spark: SparkSession) -> int | None:
        """The run whose tables readers get: the newest complete one that left out no scan.

        When a scan finishes late, it and all later ones are applied again, one run each. Until the last of them
        is complete, readers keep the tables that have the later scans.
        """
        shown, scans = None, set()
        for n in self.complete_runs(spark):
            now = {tuple(key) for key in self.manifest(spark, n).get("applied") or []}
            if not now or scans <= now:
                shown, scans = n, now
        return shown

    def latest(self, spark: SparkSession) -> Snapshot | None:
        """The published tables, or None before the first complete run."""
        n = self.published(spark)
        return None if n is None else self.snapshot(spark, n)

    def table(self, spark: SparkSession, folders: dict[str, int], name: str, only: set[int] | None = None) -> DataFrame:
        """Table ``name`` (or some of its buckets), whose buckets lie in the run folders that ``folders`` gives.

        A later part of a bucket is named ``<bucket>+<run>``.
        """
        paths = [os.path.join(self.run_dir(n), name, f"bucket={b.split('+')[0]}") for b, n in folders.items() if only is None or int(b) in only]
        return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])

    def snapshot(self, spark: SparkSession, n: int) -> Snapshot:
        """The tables after complete run ``n``."""
        manifest = self.manifest(spark, n)
        permits, links = [self.table(spark, manifest["folders"][t], t) for t in ("permits", "links")]
        return Snapshot(permits, links, self.footprints(spark, manifest), n, manifest)

    def footprints(self, spark: SparkSession, manifest: dict) -> DataFrame:
        """The newest footprint of each permit: rows of the runs in which no later run rebuilt their permit."""
        folders, rebuilt = manifest["folders"]["footprints"], manifest.get("rebuilt") or []
        if not rebuilt or not folders:
            return self.table(spark, folders, "footprints")
        parts = [
            self.table(spark, {b: n for b, n in folders.items() if n == run}, "footprints").withColumn("_run", F.lit(run))
            for run in sorted(set(folders.values()))
        ]
        dirty = [spark.read.parquet(os.path.join(self.run_dir(run), "_work", "dirty")).withColumn("_last", F.lit(run)) for run in rebuilt]
        by_id, by_name = M.permit_key()
        last = reduce(DataFrame.unionByName, dirty).groupBy(by_id.alias("_id"), by_name.alias("_name")).agg(F.max("_last").alias("_last"))
        rows = reduce(DataFrame.unionByName, parts).join(last, by_id.eqNullSafe(F.col("_id")) & by_name.eqNullSafe(F.col("_name")), "left")
        return rows.where("_last IS NULL OR _run >= _last").select(*SCHEMAS["footprints"].names)

    def write(self, spark: SparkSession, df: DataFrame, n: int, name: str, bucket: Column, touched: set[int] | None, before: dict[str, int]) -> dict[str, int]:
        """Writes the ``touched`` buckets (None: all) of a table into run ``n``; returns where each bucket lies then.

        ``df`` has all rows of these buckets. A bucket that has none left lies nowhere.
        """
        path = os.path.join(self.run_dir(n), name)
        rows = df.select(*SCHEMAS[name].names, bucket.alias("bucket"))
        rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
        kept = {b: run for b, run in before.items() if touched is not None and int(b) not in touched}
        return kept | {x.removeprefix("bucket="): n for x in fs.list_names(spark, path) if x.startswith("bucket=")}


def base_snapshot(permits: DataFrame, links: DataFrame) -> Snapshot:
    """State before the first run: stored permits and links. The first run builds all footprints."""
    return Snapshot(permits, links)


def pending_scans(
    spark: SparkSession, store: RunStore, scans: DataFrame, base: Callable[[], Snapshot]
) -> tuple[Snapshot, list[tuple[int, list]]]:
    """Where to go on, and the (scan_id, order key) of every complete scan to apply from there, in request order.

    ``scans`` has scan_id, first_requested_at and complete. Each run records which scans led to it. The
    newest run that applied exactly the first of the scans complete by now is the start. So if a scan finishes after a
    later one was applied, it and all later ones are applied again on the run before it.
    """
    rows = scans.where("complete").orderBy("first_requested_at", "scan_id").collect()
    keys = [[r["first_requested_at"].isoformat(), int(r["scan_id"])] for r in rows]
    for n in reversed(store.complete_runs(spark)):
        applied = store.manifest(spark, n).get("applied")
        if applied and applied == keys[: len(applied)]:
            return store.snapshot(spark, n), [(k[1], k) for k in keys[len(applied) :]]
    return base(), [(k[1], k) for k in keys]


def _of_name(buckets: int) -> Column:
    return F.pmod(F.xxhash64("permit_name"), F.lit(buckets)).cast("int")


def _of_permit(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*M.permit_key()), F.lit(buckets)).cast("int")


def _touched(rows: DataFrame, bucket: Column) -> set[int]:
    return {r[0] for r in rows.select(bucket).distinct().collect()}


def _fail_on_conflicts(base: Snapshot, staged: DataFrame, scan_id: int) -> None:
    clashes = M.conflicts(M.match_staged(base.permits, staged)).count()
    if clashes:
        raise ConflictError(f"scan {scan_id}: {clashes} staged ids are stored under other names")


def _max(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).collect()[0][0]
    return int(v) if v is not None else 0


def sync_scan(
    spark: SparkSession,
    store: RunStore,
    pages: DataFrame,
    scan_id: int,
    base: Snapshot,
    parcels: DataFrame,
    archive: DataFrame,
    strict: bool = False,
    order_key: list | None = None,
    after_write: Callable[[str], None] | None = None,
    staged_batch: str | None = None,
    ids: DataFrame | None = None,
) -> Snapshot:
    """Applies ``scan_id`` to ``base`` and publishes the result as a new complete run.

    With ``staged_batch`` the scan was staged by ``feed_import.stage_scans`` (as catch-up and the
    stream do for many scans at once) and only the staging table is replaced here. They also give the
    ``ids`` of the current parcels (``merge.current_ids``), which are the same for all these scans.
    """
    of_scan = pages.where(F.col("scan_id") == scan_id)
    if strict:
        kept = FI.staged_records(spark, staged_batch, scan_id) if staged_batch else FI.first_wins_records(N.accepted(FI.classified_records(of_scan)))
        _fail_on_conflicts(base, kept, scan_id)
    batch = staged_batch or FI.stage_scans(spark, of_scan, store.feed, require=[scan_id])
    staged = FI.publish_staging(spark, store.feed, batch, scan_id)
    n = store.next_run(spark)
    d = store.run_dir(n)
    work = os.path.join(d, "_work")

    matched = M.match_staged(base.permits, staged)
    matched.write.parquet(os.path.join(work, "matched"))
    matched = spark.read.parquet(os.path.join(work, "matched"))

    fed = FI.fed_counts(spark, batch, scan_id)
    scan_max = fed.pop("scan_max")
    previous = base.manifest.get("cursor") if base.manifest else None
    cursor = max([d for d in (previous, scan_max.isoformat() if scan_max else None) if d], default=None)
    figures = matched.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count(F.when(F.col("action") == M.UPDATE, 1)).alias("updated"),
        F.count(F.when(F.col("action") == M.CONFLICT, 1)).alias("conflicts"),
        F.count(F.when(F.col("action") == M.INSERT, 1)).alias("new"),
        F.coalesce(F.sum(F.when(F.col("action") == M.UPDATE, F.size("changed_ids"))), F.lit(0)).alias("changed"),
    ).collect()[0].asDict()
    figures.update(fed)

    dirty = M.dirty_set(matched)
    max_sk = base.manifest.get("max_permit_sk") if base.manifest else None
    max_sk = _max(base.permits, "sk") if max_sk is None else max_sk
    max_link_sk = base.manifest.get("max_link_sk") if base.manifest else None
    max_link_sk = _max(base.links, "sk") if max_link_sk is None else max_link_sk
    folders = base.manifest.get("folders") or {}
    rebuilt = base.manifest.get("rebuilt") or []
    first = not folders
    buckets = base.manifest.get("buckets", store.buckets)

    def part(name: str, only: set[int] | None) -> DataFrame:
        """The base rows of the buckets to be written."""
        return getattr(base, name) if first else store.table(spark, folders[name], name, only)

    applied = matched.where(F.col("action") != M.CONFLICT)
    touched = None if first else _touched(applied, _of_name(buckets))
    after = dict(folders)
    if first or touched:
        changed, _ = M.upsert_permits(part("permits", touched), matched, max_sk)
        after["permits"] = store.write(spark, changed, n, "permits", _of_name(buckets), touched, folders.get("permits", {}))
    if after_write:
        after_write("permits")
    permits_after = store.table(spark, after["permits"], "permits")

    has_dirty = (figures["new"] + figures["changed"]) > 0
    max_new_link = max_link_sk
    if first or has_dirty:
        if has_dirty and ids is None:
            ids = M.current_ids(parcels)
        touched = None if first else _touched(dirty, _of_permit(buckets))
        of_links = None if first else touched | _touched(M.backfilled_rows(base.links, parcels, ids), _of_permit(buckets))
        links_after = part("links", of_links)
        if has_dirty:
            links_after = M.backfill_cadastre_ids(M.rebuild_links(links_after, permits_after, dirty, max_link_sk), parcels, ids)
        after["links"] = store.write(spark, links_after, n, "links", _of_permit(buckets), of_links, folders.get("links", {}))
        max_new_link = _max(store.table(spark, after["links"], "links", of_links), "sk")
        if after_write:
            after_write("links")
        fresh = FPR.build_footprints(permits_after if first else M.of_permits(permits_after, dirty), archive)
        whole = first or len(rebuilt) >= MERGED_RUNS
        if whole and not first:
            fresh = M.replace_rows(base.footprints, fresh, dirty)
        added = store.write(spark, fresh, n, "footprints", _of_permit(buckets), None, {})
        after["footprints"] = added if whole else folders["footprints"] | {f"{b}+{n}": n for b in added}
        rebuilt = [] if whole else [*rebuilt, n]
        if after_write:
            after_write("footprints")
    dirty.write.parquet(os.path.join(work, "dirty"))
    M.conflicts(matched).write.parquet(os.path.join(work, "conflicts"))

    counts = spark.range(1).select(
        F.lit(int(scan_id)).cast("bigint").alias("scan_id"),
        *[F.lit(int(figures[k])).cast("bigint").alias(k) for k in COUNT_COLUMNS],
    )
    counts.write.parquet(os.path.join(d, "counts"))
    manifest = {
        "run": n, "scan_id": int(scan_id), "order": order_key, "cursor": cursor,
        "applied": [*((base.manifest or {}).get("applied") or []), order_key] if order_key else None,
        "max_permit_sk": int(max_sk + figures["new"]), "max_link_sk": int(max(max_link_sk, max_new_link)),
        "buckets": buckets, "folders": after, "rebuilt": rebuilt,
        **{k: int(v) for k, v in figures.items()},
    }
    fs.write_text(spark, os.path.join(d, MARKER), json.dumps(manifest, default=str))
    return store.snapshot(spark, n)
