"""Merging a staged batch into the stored tables.

Staged permits match stored ones by **name**. A match overwrites every column except the surrogate
key and the id, NULLs and older data included. An unmatched name whose id is already stored is a
conflict and changes nothing; any other unmatched row is inserted with a new key. The dirty set -
new permits and updates whose raw parcel list text changed - is what links and footprints are
rebuilt for; it is keyed by the id the permit has after the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.parcels import explode_parcel_list
from parcelspark.schemas import PERMIT_FIELDS
from parcelspark.session import scratch_path, written

UPDATE, INSERT, CONFLICT = "update", "insert", "conflict"


def match_staged(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows with ``action`` and what they meet in the stored table.

    Adds changed_ids (ids, null ones included, of the stored rows of the same name whose raw list text differs; a name
    has one stored row, or a few when the stored table repeats it) and stored_name (the stored name
    under the same id, for conflicts).
    """
    old = stored.select("permit_name", F.col("permit_id").alias("_sid"), F.col("parcel_list").alias("_old"))
    new = staged.select("permit_name", F.col("parcel_list").alias("_new"))
    per_name = new.join(old, "permit_name").groupBy("permit_name").agg(
        F.lit(True).alias("_name_hit"),
        F.collect_list(
            F.when(~F.col("_old").eqNullSafe(F.col("_new")), F.struct(F.col("_sid").alias("permit_id")))
        ).alias("changed_ids"),
    )
    by_id = stored.groupBy(F.col("permit_id").alias("_id")).agg(F.min("permit_name").alias("stored_name"))
    m = staged.join(per_name, "permit_name", "left").join(by_id, F.col("permit_id") == F.col("_id"), "left")
    action = (
        F.when(F.col("_name_hit"), F.lit(UPDATE))
        .when(F.col("_id").isNotNull(), F.lit(CONFLICT))
        .otherwise(F.lit(INSERT))
    )
    return m.withColumn("action", action).withColumn(
        "changed_ids", F.coalesce(F.col("changed_ids"), F.array().cast("array<struct<permit_id:bigint>>"))
    ).drop("_name_hit", "_id")


def conflicts(matched: DataFrame) -> DataFrame:
    """Staged rows reusing a stored id under a new name: permit_id, permit_name, stored_name."""
    return matched.where(F.col("action") == CONFLICT).select("permit_id", "permit_name", "stored_name")


def dirty_set(matched: DataFrame) -> DataFrame:
    """(permit_id, permit_name, reason): inserted permits ('new') and stored permits whose list an
    update changes ('changed', one row per such stored row, with its stored id)."""
    new = matched.where(F.col("action") == INSERT).select("permit_id", "permit_name", F.lit("new").alias("reason"))
    changed = matched.where(F.col("action") == UPDATE).select(
        F.explode("changed_ids").alias("_stored"), "permit_name", F.lit("changed").alias("reason")
    ).select("_stored.permit_id", "permit_name", "reason")
    return changed.unionByName(new)


def of_permits(table: DataFrame, permits: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``table`` that belong to ``permits`` (or, with "left_anti", do not).

    Both have permit_id and permit_name. A permit without an id is known by its name.
    """
    keys = permits.select(
        F.col("permit_id").alias("_id"), F.when(F.col("permit_id").isNull(), F.col("permit_name")).alias("_name")
    ).distinct()
    name = F.when(F.col("permit_id").isNull(), F.col("permit_name"))
    return table.join(keys, F.col("permit_id").eqNullSafe(F.col("_id")) & name.eqNullSafe(F.col("_name")), how)


def assign_keys(df: DataFrame, order: list[str], base: int, parts: int | None = None) -> DataFrame:
    """Adds ``sk``: base + 1, base + 2, ... in ``order``, with no gaps and no single-task sort.

    Rows are range-partitioned and sorted on ``order``; each row's offset is its index within its
    partition plus the sizes of the partitions before it. The partitioned rows are written once: a
    range partitioning samples its bounds anew each time it is planned, and offsets must fit the rows.
    The per-partition size table has one row per partition, so it is broadcast.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    path = scratch_path(df.sparkSession, "ranged-keys")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("sk", F.lit(base) + F.col("_off") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_part", "_idx", "_off")
    )


def upsert_permits(stored: DataFrame, matched: DataFrame, base_sk: int) -> tuple[DataFrame, DataFrame]:
    """(permits after the run, inserted rows with their new sk)."""
    upd = matched.where(F.col("action") == UPDATE).select(
        "permit_name", *[F.col(c).alias(f"_n_{c}") for c in PERMIT_FIELDS if c not in ("permit_id", "permit_name")],
        F.lit(True).alias("_hit"),
    )
    merged = stored.join(upd, "permit_name", "left")
    cols = [F.col("sk"), F.col("permit_id"), F.col("permit_name")]
    for c in PERMIT_FIELDS:
        if c in ("permit_id", "permit_name"):
            continue
        cols.append(F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    updated = merged.select(*cols)
    inserts = assign_keys(matched.where(F.col("action") == INSERT).select(*PERMIT_FIELDS), ["permit_id"], base_sk)
    inserts = inserts.select("sk", *PERMIT_FIELDS)
    return updated.unionByName(inserts), inserts


def current_ids(parcels: DataFrame) -> DataFrame:
    """(parcel_ref, found): the current cadastre id of each ref. Written, so that a ref many links name can be split."""
    known = parcels.where(F.col("cadastre_id").isNotNull()).groupBy("parcel_ref")
    return written(known.agg(F.max("cadastre_id").alias("found")), "current-ids")


def backfill_cadastre_ids(links: DataFrame, parcels: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Fills NULL cadastre ids from current parcels by exact parcel_ref; never overwrites a value.

    ``ids`` are the ``current_ids`` of the parcels, if the caller has them already.
    """
    return links.join(current_ids(parcels) if ids is None else ids, "parcel_ref", "left").select(
        "sk", "permit_id", "permit_name", "parcel_ref", F.coalesce(F.col("cadastre_id"), F.col("found")).alias("cadastre_id")
    )


def backfilled_rows(links: DataFrame, parcels: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The links a backfill changes: sk, permit, parcel_ref and the cadastre id it fills in."""
    missing = links.where(F.col("cadastre_id").isNull()).drop("cadastre_id")
    return missing.join(current_ids(parcels) if ids is None else ids, "parcel_ref").withColumnRenamed("found", "cadastre_id")


def permit_key(permit_id: str = "permit_id", permit_name: str = "permit_name") -> list[Column]:
    """What a permit's rows have in common: its id, or its name if it has none."""
    return [F.col(permit_id), F.when(F.col(permit_id).isNull(), F.col(permit_name))]


def missing_links(links: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``listed`` (permit_id, permit_name, parcel_ref) that have no link yet."""
    stored = links.select(*[c.alias(n) for c, n in zip(permit_key(), ("_id", "_name"))], F.col("parcel_ref").alias("_ref")).distinct()
    by_id, by_name = permit_key()
    same = by_id.eqNullSafe(F.col("_id")) & by_name.eqNullSafe(F.col("_name")) & (F.col("parcel_ref") == F.col("_ref"))
    return listed.join(stored, same, "left_anti")


def unique_keys(df: DataFrame, base: int) -> DataFrame:
    """Adds ``sk`` above ``base``, unique but not dense, with no extra job or shuffle."""
    return df.withColumn("sk", F.lit(base + 1) + F.monotonically_increasing_id())


def rebuild_links(links: DataFrame, permits_after: DataFrame, dirty: DataFrame, base_sk: int) -> DataFrame:
    """Links of dirty permits replaced by one link per distinct ref of their list; others kept.

    Rebuilt links get new keys above every stored key; surviving links keep theirs.
    """
    kept = of_permits(links, dirty, "left_anti")
    fresh = explode_parcel_list(of_permits(permits_after, dirty))
    fresh = unique_keys(fresh, base_sk).select(
        "sk", "permit_id", "permit_name", "parcel_ref", F.lit(None).cast("string").alias("cadastre_id")
    )
    return kept.select("sk", "permit_id", "permit_name", "parcel_ref", "cadastre_id").unionByName(fresh)


def replace_rows(table: DataFrame, fresh: DataFrame, permits: DataFrame) -> DataFrame:
    """Rows of ``table`` that belong to none of ``permits``, plus ``fresh``."""
    return of_permits(table, permits, "left_anti").unionByName(fresh.select(*table.columns))
