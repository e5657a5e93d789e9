"""Physical plans: no nested-loop or Cartesian joins, no Python row UDFs, and pushed-down scans."""

from parcelspark.functions import geometry as G
from parcelspark.functions.parcels import explode_parcel_list
from parcelspark.jobs import  overlay, steps
from parcelspark.operators import footprints as FPR
from parcelspark.operators import merge as M
from parcelspark.operators import spatial_join as SJ
from parcelspark.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import rect


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_an_equi_join(spark):
    root = data_dir("sf0.001")
    G.use(spark)
    a = SJ.Side(read_table(spark, root, "parcels"), "sk")
    b = SJ.Side(read_table(spark, root, "zone_polygons"), "sk")
    # overlay() sorts these rows once they are written, so the join is in the plan that makes them
    for df in (SJ.overlay_rows(a, b, cell=100.0), SJ.intersecting_pairs(a, b, cell=100.0)):
        text = plan_text(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
        assert "HashJoin" in text or "SortMergeJoin" in text


def final_plan(df) -> str:
    """The plan after adaptive execution has finished."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_hot_parcel_ref_are_split(spark):
    G.use(spark)
    hot = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in hot}
    for k, v in hot.items():
        spark.conf.set(k, v)
    try:
        permits = spark.range(0, 20000, 1, 16).selectExpr(
            "id AS sk", "id AS permit_id", "concat('P', id) AS permit_name", "if(id % 3 = 0, concat('R', id), 'R1') AS parcel_list"
        )
        archive = spark.createDataFrame([(f"R{i}", rect(i, 0, i + 1, 1)) for i in range(300)], "parcel_ref string, geom binary")
        links = explode_parcel_list(permits)
        parcels = archive.selectExpr("parcel_ref", "concat('C', parcel_ref) AS cadastre_id")
        stored = links.selectExpr("1L AS sk", "*", "CAST(NULL AS string) AS cadastre_id")
        for joined in (FPR.attach_parcels(links, archive).drop("ref_geom"), M.backfill_cadastre_ids(stored, parcels)):
            assert "skew=true" in final_plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_links_take_the_area_measured_once_for_their_ref(spark):
    assert "ps_" not in plan_text(steps.link_attach_geometry(spark, data_dir("sf0.001")))
