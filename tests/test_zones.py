"""Zone overlays and parcel lineage on built rectangles whose answers are known in closed form."""

import random

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.jobs import zones as jobs
from parcelspark.operators import footprints as FPR
from parcelspark.operators import zones as Z
from parcelspark.schemas import MUNICIPALITY_SHAPES, PARCEL_ARCHIVE, PARCELS, PERMIT_LINKS, ZONE_CATALOG, ZONE_POLYGONS
from parcelspark.session import written
from tests.fixtures import square_archive, stored_permit, write_tables
from tests.helpers import polygon_wkb, rect


@pytest.fixture(scope="module")
def frames(spark):
    G.use(spark)
    munis = spark.createDataFrame(
        [
            (1, 2023, "D", "1", "West", "00001", rect(0, 0, 10, 10)),
            (2, 2024, "D", "1", "West", "00001 ", rect(0, 0, 10, 10)),   # newer year, trailing space
            (3, 2024, "D", "2", "East", "00002", rect(10, 0, 20, 10)),
            (4, 2024, "D", "3", "Nowhere", None, rect(50, 50, 60, 60)),  # no code: left out
        ],
        MUNICIPALITY_SHAPES,
    )
    zones = spark.createDataFrame(
        [
            (11, 1, "Z-A", "00001", rect(5, 0, 15, 4)),    # crosses the border: 20 + 20
            (12, 1, "Z-A", "00001", rect(5, 2, 15, 6)),    # overlaps 11 by 10 x 2
            (13, 2, "S-B", "00002", rect(20, 0, 22, 2)),   # only touches municipality 2
            (14, 9, "X", "00002", rect(12, 8, 14, 10)),    # zone without catalog row
        ],
        ZONE_POLYGONS,
    )
    catalog = spark.createDataFrame([(1, "Zonage", "Z", "Z-A", None), (2, "Servitude", "S", "S-B", None)], ZONE_CATALOG)
    return munis, zones, catalog


def test_zone_pieces_by_municipality(frames):
    munis, zones, _ = frames
    m = Z.municipality_polygons(munis)
    assert sorted((r["sk"], r["insee_code"]) for r in m.collect()) == [(2, "00001"), (3, "00002")]
    got = {(r["zone_sk"], r["insee_code"]): (r["area"], r["parts"]) for r in Z.zones_by_municipality(zones, m).collect()}
    assert got == {
        (11, "00001"): (20.0, 1), (11, "00002"): (20.0, 1),
        (12, "00001"): (20.0, 1), (12, "00002"): (20.0, 1),
        (14, "00002"): (4.0, 1),
    }


def test_coverage_unions_overlaps_once(frames):
    munis, zones, catalog = frames
    coded = Z.coded_zone_shapes(zones, catalog)
    got = {(r["insee_code"], r["zone_type_code"]): (r["covered_area"], r["share"]) for r in Z.coverage_by_code(coded, Z.municipality_polygons(munis)).collect()}
    assert got == {("00001", "Z"): (30.0, 0.3), ("00002", "Z"): (30.0, 0.3), ("00002", None): (4.0, 0.04)}


def test_conflicts_are_overlaps_of_different_codes(spark):
    G.use(spark)
    rows = [
        (1, "Z", rect(0, 0, 10, 10)), (2, "S", rect(5, 5, 15, 15)), (3, "Z", rect(6, 6, 8, 8)),
        (4, "z", rect(10, 0, 12, 3)), (5, None, rect(0, 0, 20, 20)), (6, "S", rect(-1000, -1000, 1, 1)),
    ]
    coded = spark.createDataFrame(rows, "sk long, zone_type_code string, geom binary")
    got = sorted(tuple(r) for r in Z.overlap_conflicts(coded).collect())
    # 1 and 4 only touch; 1 and 3 share a code; 5 has none
    assert got == [(1, 2, "Z", "S", 25.0), (1, 6, "Z", "S", 1.0), (2, 3, "S", "Z", 4.0)]


def test_dissolve_zones(frames):
    _, zones, _ = frames
    got = {r["zone_id"]: (r["shapes"], r["area"], r["parts"]) for r in Z.dissolve_zones(zones).collect()}
    assert got == {1: (2, 60.0, 1), 2: (1, 4.0, 1), 9: (1, 4.0, 1)}


def test_lineage_follows_positive_overlaps(spark):
    G.use(spark)
    archive = spark.createDataFrame(
        [(1, "OLD1", "R1", None, None, rect(0, 0, 2, 1)), (2, "OLD2", "R2", None, None, rect(2, 0, 3, 1))], PARCEL_ARCHIVE
    )
    parcels = spark.createDataFrame(
        [(10, "NEW1A", "R1A", None, rect(0, 0, 1, 1)), (11, "NEW1B", "R1B", None, rect(1, 0, 2, 1)), (12, "NEW2", "R2", None, rect(2, 0, 3, 1))],
        PARCELS,
    )
    links = spark.createDataFrame([(1, 7, "P7", "R1", None), (2, 8, "P8", "R2", None), (3, 9, "P9", "R404", None)], PERMIT_LINKS)
    got = sorted((r["permit_id"], r["old_parcel_ref"], r["parcel_ref"]) for r in Z.lineage(links, archive, parcels).collect())
    # R2 touches R1B along an edge: touching does not count
    assert got == [(7, "R1", "R1A"), (7, "R1", "R1B"), (8, "R2", "R2")]


def test_union_by_cells_equals_one_whole_union(spark):
    G.use(spark)
    r = random.Random(4)
    shapes = [("tied", rect(0, 0, 10, 10)), ("tied", rect(10, 10, 20, 20)), ("tied", rect(20, 0, 30, 10)), ("tied", rect(30, 2, 31, 3))]
    shapes += [(None, rect(-25, -25, 25, -15)), (None, rect(-25, 15, 25, 25)), (None, rect(-25, -15, -15, 15)), (None, rect(15, -15, 25, 15)), (None, rect(-1, -1, 1, 1))]
    for _ in range(400):
        x, y = r.uniform(-60, 60), r.uniform(-60, 60)
        shapes.append((r.choice("abc"), polygon_wkb([[(x, y), (x + r.uniform(1, 12), y + r.uniform(-1, 1)), (x + r.uniform(0, 9), y + r.uniform(2, 9))]])))
    df = spark.createDataFrame(shapes, "town string, geom binary").withColumn("area", G.shape(F.col("geom")).getField("area"))
    whole = df.groupBy("town").agg(F.count("*").alias("n"), F.sum("area").alias("summed"), G.union_agg(F.col("geom")).alias("u"))
    whole = {t[0]: tuple(t)[1:] for t in whole.withColumn("s", G.shape(F.col("u"))).select("town", "n", "summed", "s.area", "s.parts").collect()}
    for cell in (10.0, 7.3, 1000.0):
        got = {t[0]: tuple(t)[1:] for t in Z.union_by_group(df, ["town"], cell).collect()}
        assert got.keys() == whole.keys()
        for town, figures in got.items():
            assert figures == pytest.approx(whole[town], rel=1e-9), (cell, town)
    assert whole["tied"][3] == 3 and whole[None][3] == 2
    assert Z.union_by_group(df.where("false"), ["town"]).count() == 0


def test_exposure_holds_footprints_against_small_pieces_of_zones(spark, monkeypatch):
    G.use(spark)
    sides, overlay_rows = [], Z.SJ.overlay_rows
    monkeypatch.setattr(Z.SJ, "overlay_rows", lambda a, b: sides.append(b) or overlay_rows(a, b))
    zones = [(1, "U", rect(0, 0, 4500, 4500)), (2, "U", rect(500, 500, 5000, 5000)), (3, None, rect(1010, 0, 3000, 3000)), (4, "N", rect(990, 1020, 1010, 1500))]
    zones = spark.createDataFrame(zones, "sk long, zone_type_code string, geom binary")
    land = spark.createDataFrame([(7, 600.0, rect(990, 1000, 1020, 1020))], "permit_id long, area double, geom binary")
    found = {r["zone_type_code"]: (round(r["area"], 6), round(r["share"], 6)) for r in Z.exposure(land, zones).collect()}
    assert found == {"U": (600.0, 1.0), None: (200.0, round(1 / 3, 6))}
    assert sides[0].df.select(F.max(G.extent(F.col(sides[0].geom)))).first()[0] <= Z.UNION_CELL


def test_overlapping_parcels_of_a_footprint_count_once(spark):
    """Permit 1 lists two parcels that share 50 square metres, permit 2 only the first of them."""
    G.use(spark)
    archive = [("R1", rect(990, 0, 1010, 10)), ("R2", rect(1005, 0, 1025, 10))]
    archive = spark.createDataFrame(archive, "parcel_ref string, geom binary")
    links = spark.createDataFrame([(1, "P1", "R1"), (1, "P1", "R2"), (2, "P2", "R1"), (2, "P2", "R9")], "permit_id long, permit_name string, parcel_ref string")
    refs = FPR.ref_geometries(archive, links)
    built = written(FPR.dissolve(FPR.attach_by_permit(links, archive, refs=refs), with_refs=True).withColumn("fp_key", F.col("permit_id") * 10), "footprints")
    land = FPR.land_shapes(built, refs, Z.UNION_CELL)
    town = spark.createDataFrame([(1, "U", "00001", rect(1000, 0, 2000, 500))], "sk long, zone_type_code string, insee_code string, geom binary")
    exposed = {r["permit_id"]: (r["area"], r["share"]) for r in Z.exposure(built, town, land).collect()}
    assert exposed == {1: pytest.approx((250.0, 250 / 350)), 2: pytest.approx((100.0, 0.5))}
    inside = Z.inside_share(built.withColumn("municipality", F.lit("00001 ")), town, land)
    assert {r["permit_id"]: r["inside_share"] for r in inside.collect()} == pytest.approx({1: 250 / 350, 2: 0.5})


def test_land_that_many_permits_share_is_united_once_per_municipality(spark, tmp_path, monkeypatch):
    stored = [stored_permit(i, i, f"P{i}", "R1,R3") for i in range(30)]
    root = write_tables(spark, str(tmp_path), stored=stored, archive=square_archive())
    united, plain = [], Z.united_by_cell
    monkeypatch.setattr(Z, "united_by_cell", lambda df, *args, **more: united.append(df.count()) or plain(df, *args, **more))
    assert [tuple(r) for r in jobs.municipality_footprint_area(spark, root).collect()] == [("00001", 30, 60.0, 2.0, 2)]
    assert united == [2]
