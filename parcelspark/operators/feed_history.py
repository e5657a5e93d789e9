"""Views over the feed history: latest record, state as of a day, late records and the date cursor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.parcels import parcel_refs


def latest_record(records: DataFrame) -> DataFrame:
    """Per permit_id the record with the greatest (modified_on, requested_at, seq)."""
    w = Window.partitionBy("permit_id").orderBy(
        F.col("modified_on").desc_nulls_last(), F.col("requested_at").desc_nulls_last(), F.col("seq").desc()
    )
    return records.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def state_as_of(stored: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Per permit_name the newest candidate modified on or before ``as_of``.

    Ties on modified_on go to a feed record over the stored row, then to the later request and the
    larger seq.
    """
    day = F.lit(as_of).cast("date")
    cols = ["permit_name", "permit_id", "stage", "decision", "decided_on", "modified_on"]
    cands = stored.select(
        *cols, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_req"), F.lit(None).cast("bigint").alias("_seq")
    ).unionByName(
        records.select(*cols, F.lit(1).alias("_src"), F.col("requested_at").alias("_req"), F.col("seq").alias("_seq"))
    )
    w = Window.partitionBy("permit_name").orderBy(
        F.col("modified_on").desc(), F.col("_src").desc(), F.col("_req").desc_nulls_last(), F.col("_seq").desc_nulls_last()
    )
    return (
        cands.where(F.col("modified_on") <= day)
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select(*cols)
    )


def parcel_list_changes(stored: DataFrame, records: DataFrame, order: DataFrame) -> DataFrame:
    """(scan_id, permit_name, parcel_ref, change): refs 'added' to or 'dropped' from a permit's list by each scan.

    ``records`` has each permit name at most once per scan. A list is compared with that of the latest
    earlier scan naming the permit, else with the stored one (smallest sk). A permit seen for the first
    time gives no row. ``order`` is (scan_id, first_requested_at).
    """
    refs = F.coalesce(parcel_refs(F.col("parcel_list")), F.array().cast("array<string>")).alias("refs")
    first = stored.groupBy("permit_name").agg(F.min(F.struct("sk", "parcel_list"))["parcel_list"].alias("parcel_list"))
    old = first.select(
        "permit_name", F.lit(None).cast("bigint").alias("scan_id"), F.lit(None).cast("timestamp").alias("first_requested_at"), refs
    )
    new = records.join(order, "scan_id").select("permit_name", F.col("scan_id").cast("bigint"), "first_requested_at", refs)
    w = Window.partitionBy("permit_name").orderBy(
        F.col("first_requested_at").asc_nulls_first(), F.col("scan_id").asc_nulls_first()
    )
    seen = old.unionByName(new).withColumn("before", F.lag("refs").over(w)).where("scan_id IS NOT NULL AND before IS NOT NULL")

    def named(items, change: str):
        return F.transform(items, lambda x: F.struct(x.alias("parcel_ref"), F.lit(change).alias("change")))

    changes = F.concat(named(F.array_except("refs", "before"), "added"), named(F.array_except("before", "refs"), "dropped"))
    return seen.select("scan_id", "permit_name", F.inline(changes))


def late_records(records: DataFrame, order: DataFrame) -> DataFrame:
    """Records older than the newest modified_on an earlier scan delivered for the same permit.

    ``order`` is (scan_id, first_requested_at); scans compare by that time, then scan_id.
    """
    per_scan = (
        records.groupBy("permit_id", "scan_id")
        .agg(F.max("modified_on").alias("_scan_max"))
        .join(order, "scan_id")
    )
    w = (
        Window.partitionBy("permit_id")
        .orderBy("first_requested_at", "scan_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen = per_scan.select("permit_id", "scan_id", F.max("_scan_max").over(w).alias("newest_seen"))
    return (
        records.join(seen, ["permit_id", "scan_id"])
        .where(F.col("modified_on") < F.col("newest_seen"))
        .select("scan_id", "seq", "permit_id", "modified_on", "newest_seen")
    )


def scan_dates(records: DataFrame) -> DataFrame:
    """Per scan_id the greatest modified_on of its records and their number."""
    return records.groupBy("scan_id").agg(F.max("modified_on").alias("scan_max"), F.count(F.lit(1)).alias("records"))


def date_cursor(dates: DataFrame, order: DataFrame) -> DataFrame:
    """Per scan in request order: cursor sent, greatest modified_on, cursor after, record count.

    ``dates`` is ``scan_dates``. The frame is one row per scan, so the running maximum runs over a table of scans only.
    """
    per_scan = order.join(dates, "scan_id", "left")
    w = Window.orderBy("first_requested_at", "scan_id").rowsBetween(Window.unboundedPreceding, -1)
    sent = F.max("scan_max").over(w)
    return per_scan.select(
        "scan_id",
        sent.alias("sent"),
        "scan_max",
        F.greatest(sent, F.col("scan_max")).alias("cursor"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def in_date_bounds(records: DataFrame, modified_since=None, filed_from=None, filed_to=None) -> DataFrame:
    """Records with modified_on >= modified_since and filed_from <= filed_on <= filed_to (NULL = open)."""
    out = records
    if modified_since is not None:
        out = out.where(F.col("modified_on") >= F.lit(modified_since).cast("date"))
    if filed_from is not None:
        out = out.where(F.col("filed_on") >= F.lit(filed_from).cast("date"))
    if filed_to is not None:
        out = out.where(F.col("filed_on") <= F.lit(filed_to).cast("date"))
    return out


def status_versions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """(permit_name, valid_from, valid_to, stage, opinion, decision): every status of a permit and the days it was in force.

    ``stored`` are permits, ``records`` feed records. Of several on one day the last counts: stored ones come
    first, then records by arrival. Neighbouring days of equal status make one version; a status that returns
    later is a new one. The last version has no end. Rows without a name or modification date are left out.
    """
    state = F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("stage", "opinion", "decision")]).alias("state")

    def dated(rows: DataFrame, *arrival: Column) -> DataFrame:
        return rows.where("permit_name IS NOT NULL AND modified_on IS NOT NULL").select(
            "permit_name", "modified_on", F.struct(*[c.alias(f"a{i}") for i, c in enumerate(arrival)]).alias("arrival"), state
        )

    never, none = F.lit(None).cast("timestamp"), F.lit(None).cast("long")
    rows = dated(stored, never, none, F.col("sk")).unionByName(dated(records, F.col("requested_at"), F.col("scan_id"), F.col("seq")))
    days = rows.groupBy("permit_name", "modified_on").agg(F.max_by("state", "arrival").alias("state"))
    in_time = Window.partitionBy("permit_name").orderBy("modified_on")
    starts = days.withColumn("_before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select("permit_name", F.col("modified_on").alias("valid_from"), F.lead("modified_on").over(in_time).alias("valid_to"), "state.*")
