"""Feed import: landed pages of one scan into the staging table, rejects into a quarantine.

Stages: pick the read pages, decode, normalise with rejects, keep first-wins records, then replace
the staging table. A broken scan (a page with no good fetch before its end) fails before any write,
so staging stays as it was.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelspark.operators import normalize as N
from parcelspark.operators.dedup import first_wins
from parcelspark.schemas import PERMIT_FIELDS
from parcelspark.sources import feed_pages as FP
from parcelspark.sources import fs


class BrokenScanError(RuntimeError):
    """A scan has a page with no good fetch before its last page."""


def classified_records(pages: DataFrame) -> DataFrame:
    """Every decoded record of the read pages, typed, with its reject reason (NULL if usable)."""
    return N.classify(FP.decode_pages(pages))


def first_wins_records(usable: DataFrame) -> DataFrame:
    """Usable records kept by the first-wins rule on permit_id and permit_name, per scan."""
    return first_wins(usable, ["permit_id", "permit_name"], "seq", ["scan_id"])


def scans_in_order(spark: SparkSession, pages: DataFrame) -> list[tuple[int, bool]]:
    """(scan_id, complete) of every scan, in request order; one small row per scan."""
    status = FP.scan_status(pages).join(FP.scan_order(pages), "scan_id")
    rows = status.orderBy("first_requested_at", "scan_id").select("scan_id", "complete").collect()
    return [(r["scan_id"], r["complete"]) for r in rows]


def default_scan(spark: SparkSession, pages: DataFrame) -> int:
    """The first complete scan in request order.

    The order needs no page body, so it reads only metadata columns; bodies are parsed for one
    scan at a time, usually just the first.
    """
    order = FP.scan_order(pages).orderBy("first_requested_at", "scan_id").select("scan_id").collect()
    for row in order:
        status = FP.scan_status(pages.where(F.col("scan_id") == row["scan_id"])).collect()
        if status and status[0]["complete"]:
            return row["scan_id"]
    raise BrokenScanError("no complete scan in the landed pages")


def _stamp() -> str:
    """A folder name that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class FeedStore:
    """Folder holding staged feed batches, the staging table and the quarantine.

    Nothing here is ever overwritten: every import writes a new batch folder (typed records, first-wins
    records, rejects) and every staging replacement writes a new staging version. Readers take the
    newest staging version, and the quarantine is the union of all batches' rejects.
    """

    root: str

    def new_batch(self) -> str:
        return os.path.join(self.root, "batches", _stamp())

    def new_staging(self) -> str:
        return os.path.join(self.root, "staging", _stamp())

    def current_staging(self, spark: SparkSession) -> str | None:
        names = sorted(fs.list_names(spark, os.path.join(self.root, "staging")))
        done = [n for n in names if fs.exists(spark, os.path.join(self.root, "staging", n, "_SUCCESS"))]
        return os.path.join(self.root, "staging", done[-1]) if done else None

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected records of every import (a scan imported twice appears once)."""
        rejects = spark.read.schema("scan_id bigint, seq bigint, field string, value string")
        return rejects.parquet(os.path.join(self.root, "batches", "*", "quarantine")).dropDuplicates(["scan_id", "seq"])


def import_scan(spark: SparkSession, pages: DataFrame, scan_id: int, store: FeedStore) -> DataFrame:
    """Replaces staging with the first-wins records of ``scan_id``; returns the staging table."""
    batch = stage_scans(spark, pages.where(F.col("scan_id") == F.lit(scan_id)), store, require=[scan_id])
    return publish_staging(spark, store, batch, scan_id)


def stage_scans(spark: SparkSession, pages: DataFrame, store: FeedStore, require: list[int] | None = None) -> str:
    """Decodes, normalises and deduplicates every complete scan of ``pages`` in one pass.

    Writes a new batch folder holding, partitioned by scan_id, the typed records with their reject
    reason, the quarantine and the first-wins records, and returns it. Scans in ``require`` must be
    complete, else nothing but the page plan is written.
    """
    batch = store.new_batch()
    FP.page_plan(pages).write.parquet(os.path.join(batch, "plan"))
    plan = spark.read.parquet(os.path.join(batch, "plan"))
    complete = sorted(r["scan_id"] for r in plan.where("complete").select("scan_id").distinct().collect())
    missing = [s for s in (require or []) if s not in complete]
    if missing:
        raise BrokenScanError(f"scans {missing} have a page with no good fetch")
    done = pages.where(F.col("scan_id").isin(complete))
    classified = N.classify(FP.decode_pages(done, plan.where("complete")))
    _write(spark, classified, os.path.join(batch, "classified"), by_scan=True)
    classified = _read(spark, os.path.join(batch, "classified"))
    _write(spark, N.rejected(classified), os.path.join(batch, "quarantine"))
    kept = first_wins_records(N.accepted(classified)).select("scan_id", "seq", *PERMIT_FIELDS)
    _write(spark, kept, os.path.join(batch, "staged"), by_scan=True)
    return batch


def _write(spark: SparkSession, df: DataFrame, path: str, by_scan: bool = False) -> None:
    """Writes ``df`` and its schema beside it, so an empty result reads back with its columns."""
    (df.write.partitionBy("scan_id") if by_scan else df.write).parquet(path)
    fs.write_text(spark, path + ".schema.json", df.schema.json())


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(json.loads(fs.read_text(spark, path + ".schema.json")))
    return spark.read.schema(schema).parquet(path)


def all_staged_records(spark: SparkSession, batch: str) -> DataFrame:
    """The first-wins records of every scan of a staged batch."""
    return _read(spark, os.path.join(batch, "staged"))


def staged_records(spark: SparkSession, batch: str, scan_id: int) -> DataFrame:
    """The first-wins records of one scan of a staged batch (scan_id dropped)."""
    return all_staged_records(spark, batch).where(F.col("scan_id") == scan_id).drop("scan_id")


def fed_counts(spark: SparkSession, batch: str, scan_id: int) -> dict:
    """Records decoded and rejected for one scan of a staged batch, and the greatest usable modified_on."""
    c = _read(spark, os.path.join(batch, "classified")).where(F.col("scan_id") == scan_id)
    return c.agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count("reject_field").alias("rejected"),
        F.max(F.when(F.col("reject_field").isNull(), F.col("modified_on"))).alias("scan_max"),
    ).collect()[0].asDict()


def publish_staging(spark: SparkSession, store: FeedStore, batch: str, scan_id: int) -> DataFrame:
    """Makes the staged records of ``scan_id`` the whole staging table (as a new staging version)."""
    path = store.new_staging()
    _write(spark, staged_records(spark, batch, scan_id).select("seq", *PERMIT_FIELDS), path)
    return _read(spark, path)
