"""Landed feed pages: choosing the usable fetch of each page, scan completeness and JSON decoding.

The feed is read in ``limit``/``offset`` pages until a page shorter than its limit. Every HTTP fetch
is landed as one row, retries included, so a scan can be re-read without refetching. Only page
metadata (never the body) goes through the windows that pick fetches and find gaps; the bodies of
the chosen fetches are joined back for decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from parcelspark.schemas import FEED_KEYS, FEED_RECORD


FETCH_STATUS = ["fetch_id", "scan_id", "page_no", "page_limit", "attempt", "requested_at", "n_records"]


def fetch_status(pages: DataFrame) -> DataFrame:
    """What is known of every fetch without its body, which is parsed once here.

    ``n_records`` is the number of array elements; it is NULL unless the fetch is good: status 200, a JSON
    content type and a body that is a JSON array.
    """
    if "n_records" in pages.columns:
        return pages
    good = (F.col("http_status") == 200) & F.lower(F.col("content_type")).startswith("application/json")
    return pages.withColumn("n_records", F.when(good, F.json_array_length(F.col("body")))).select(*FETCH_STATUS)


def failed_fetch_counts(pages: DataFrame) -> DataFrame:
    """(scan_id, failed_fetches): fetches that are not good, per scan (0 included)."""
    failed = F.count(F.when(F.col("n_records").isNull(), 1))
    return fetch_status(pages).groupBy("scan_id").agg(failed.cast("bigint").alias("failed_fetches"))


def chosen_pages(pages: DataFrame) -> DataFrame:
    """Per (scan_id, page_no) the good fetch with the highest attempt; no bodies. ``pages`` may be their ``fetch_status``."""
    w = Window.partitionBy("scan_id", "page_no").orderBy(F.col("attempt").desc(), F.col("fetch_id").desc())
    good = fetch_status(pages).where(F.col("n_records").isNotNull())
    return good.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def page_plan(pages: DataFrame) -> DataFrame:
    """The pages each scan reads, with a per-scan ``complete`` flag.

    A scan is read from page 0 in page order and stops at the first page shorter than its limit. A
    page number with no good fetch before that stop is a gap: the scan is broken and only the pages
    before the gap are read.
    """
    chosen = chosen_pages(pages).where(F.col("page_no") >= 0)
    in_order = Window.partitionBy("scan_id").orderBy("page_no")
    whole = Window.partitionBy("scan_id")
    ranked = chosen.withColumn("_pos", F.row_number().over(in_order) - 1)
    gap = F.coalesce(F.min(F.when(F.col("page_no") != F.col("_pos"), F.col("_pos"))).over(whole), F.count(F.lit(1)).over(whole))
    stop = F.min(F.when(F.col("n_records") < F.col("page_limit"), F.col("page_no"))).over(whole)
    bounded = ranked.withColumn("_gap", gap).withColumn("_stop", stop)
    complete = F.coalesce(F.col("_stop").isNotNull() & (F.col("_stop") < F.col("_gap")), F.lit(False))
    last = F.when(complete, F.col("_stop")).otherwise(F.col("_gap") - 1)
    return (
        bounded.withColumn("complete", complete)
        .where(F.col("page_no") <= last)
        .drop("_pos", "_gap", "_stop")
    )


def scan_status(pages: DataFrame) -> DataFrame:
    """(scan_id, pages, records, complete) for every scan present in the landed pages."""
    plan = page_plan(pages)
    per_scan = plan.groupBy("scan_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n_records").cast("bigint").alias("records"),
        F.first("complete").alias("complete"),
    )
    scans = pages.select("scan_id").distinct()
    return scans.join(per_scan, "scan_id", "left").select(
        "scan_id",
        F.coalesce(F.col("pages"), F.lit(0)).alias("pages"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
    )


def decode_pages(pages: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """One row per record of the read pages: scan_id, seq, requested_at and the 24 feed keys.

    ``seq = page_no * page_limit + position``. Strings are kept verbatim, numbers as their JSON text,
    JSON null and absent keys as NULL; unknown keys are dropped. An element that is no object gives a row of NULLs. ``plan`` is a precomputed
    ``page_plan`` of the same pages.
    """
    plan = (plan if plan is not None else page_plan(pages)).select(
        "fetch_id", "scan_id", "page_no", "page_limit", "requested_at"
    )
    # The join needs this partitioning anyway; it also spreads a few large page files over the cluster.
    bodies = pages.select("fetch_id", "body").repartition("fetch_id")
    records = F.transform(F.from_json(F.col("body"), ArrayType(StringType())), lambda r: F.from_json(r, FEED_RECORD))
    parsed = plan.join(bodies, "fetch_id").select(
        "scan_id", "page_no", "page_limit", "requested_at",
        F.posexplode(records).alias("pos", "rec"),
    )
    return parsed.select(
        "scan_id",
        (F.col("page_no").cast("bigint") * F.col("page_limit") + F.col("pos")).alias("seq"),
        "requested_at",
        *[F.col("rec").getField(k).alias(k) for k in FEED_KEYS],
    )


def scan_order(pages: DataFrame) -> DataFrame:
    """(scan_id, first_requested_at) — scans are applied in this order, then by scan_id."""
    return pages.groupBy("scan_id").agg(F.min("requested_at").alias("first_requested_at"))
