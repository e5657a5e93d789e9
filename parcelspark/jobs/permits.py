"""What became of permits and what surrounds them: status history, refilings, neighbours and the web map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import feed_history as H
from parcelspark.operators import normalize as N
from parcelspark.operators import permit_land as L
from parcelspark.plans import feed_import as FI
from parcelspark.schemas import FEED_PAGES
from parcelspark.session import scratch_path, written
from parcelspark.sources.tables import read_table, table_path


def permit_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each stage, opinion and decision of every permit with the days it was in force, written as a table."""
    later = spark.read.schema(FEED_PAGES).parquet(table_path(root, "feed_landings"))
    pages = read_table(spark, root, "feed_pages").unionByName(later)
    records = N.accepted(FI.classified_records(pages))
    return written(H.status_versions(read_table(spark, root, "permit_store"), records), "status-history")


def refiled_after_refusal(spark: SparkSession, root: str) -> DataFrame:
    """The next application on the same land after each refusal, and how it ended."""
    refused = F.coalesce(F.upper(F.trim("decision")) == "REFUS", F.lit(False))
    return L.refilings(read_table(spark, root, "permit_store"), refused)


def permit_neighbours(spark: SparkSession, root: str, distance: float = 20.0) -> DataFrame:
    """Current parcels within ``distance`` metres of each permit's land, whose owners are to be notified."""
    G.use(spark)
    return L.neighbours(*[read_table(spark, root, t) for t in ("permit_store", "parcel_archive", "parcels")], distance)


def permit_map_export(spark: SparkSession, root: str) -> DataFrame:
    """Permit footprints as GeoJSON files by municipality, as read back from them."""
    G.use(spark)
    path = scratch_path(spark, "permit-map")
    L.write_map(read_table(spark, root, "permit_store"), read_table(spark, root, "parcel_archive"), path)
    return L.read_map(spark.read.schema("value string, area string").text(path))
