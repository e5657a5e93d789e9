"""Geometry functions on hand-built shapes whose measures are known in closed form."""

import pytest
from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from tests.helpers import polygon_wkb, rect

BOWTIE = polygon_wkb([[(0, 0), (2, 2), (2, 0), (0, 2)]])


@pytest.fixture(scope="module")
def shapes(spark):
    G.use(spark)
    rows = [
        (1, rect(0, 0, 2, 1)),
        (2, rect(0, 0, 2, 1, little=False)),
        (3, rect(0, 0, 2, 1, multi=True, srid=3857)),
        (4, BOWTIE),
        (5, None),
        (6, polygon_wkb([[(0, 0), (10, 0), (10, 10), (0, 10)], [(2, 2), (4, 2), (4, 4), (2, 4)]], srid=None)),
        (7, b"\x01\x02"),
    ]
    return spark.createDataFrame(rows, "id int, geom binary")


def test_shape_measures(shapes):
    got = {r["id"]: r for r in shapes.select("id", G.shape(F.col("geom")).alias("s")).select("id", "s.*").collect()}
    for i in (1, 2, 3):
        assert got[i]["valid"] and got[i]["area"] == 2.0 and got[i]["perimeter"] == 6.0 and got[i]["parts"] == 1
        assert (got[i]["xmin"], got[i]["ymin"], got[i]["xmax"], got[i]["ymax"]) == (0, 0, 2, 1)
    assert got[4]["valid"] is False and got[4]["area"] is None
    assert got[5] is None or got[5]["valid"] is None
    assert got[6]["area"] == 96.0 and got[6]["perimeter"] == 48.0 and got[6]["holes"] == 1
    assert got[7]["valid"] is False


def test_header_kind_and_srid(shapes):
    got = {r["id"]: (r["k"], r["s"]) for r in shapes.select("id", G.wkb_kind(F.col("geom")).alias("k"), G.wkb_srid(F.col("geom")).alias("s")).collect()}
    assert got[1] == ("Polygon", 2154)
    assert got[2] == ("Polygon", 2154)
    assert got[3] == ("MultiPolygon", 3857)
    assert got[5] == (None, None)
    assert got[6] == ("Polygon", None)


def test_multipolygon_rewrite_round_trip(shapes):
    out = shapes.where("id in (1, 2, 6)").select("id", G.to_multipolygon(F.col("geom")).alias("g"))
    got = out.select("id", G.wkb_kind(F.col("g")).alias("k"), G.wkb_srid(F.col("g")).alias("s"), G.shape(F.col("g")).alias("m")).collect()
    for r in got:
        assert r["k"] == "MultiPolygon" and r["s"] == 2154 and r["m"]["parts"] == 1


def test_union_of_neighbours_drops_shared_border(spark):
    G.use(spark)
    df = spark.createDataFrame(
        [(1, rect(0, 0, 1, 1)), (1, rect(1, 0, 2, 1)), (1, rect(0, 0, 1, 1)), (2, rect(0, 0, 2, 2)), (2, rect(1, 1, 3, 3)), (3, rect(0, 0, 1, 1)), (3, rect(5, 5, 6, 6))],
        "k int, geom binary",
    )
    u = df.groupBy("k").agg(G.union_agg(F.col("geom")).alias("u")).select("k", G.shape(F.col("u")).alias("s"))
    got = {r["k"]: r["s"] for r in u.collect()}
    assert (got[1]["area"], got[1]["perimeter"], got[1]["parts"]) == (2.0, 6.0, 1)
    # area(A u B) + area(A n B) = area(A) + area(B)
    assert got[2]["area"] == 7.0 and got[2]["parts"] == 1
    assert got[3]["area"] == 2.0 and got[3]["parts"] == 2


def test_pair_relations(spark):
    G.use(spark)
    df = spark.createDataFrame(
        [
            (1, rect(0, 0, 2, 2), rect(1, 1, 3, 3)),
            (2, rect(0, 0, 1, 1), rect(1, 0, 2, 1)),
            (3, rect(0, 0, 1, 1), rect(1, 1, 2, 2)),
            (4, rect(0, 0, 1, 1), rect(3, 3, 4, 4)),
            (5, rect(0, 0, 4, 4), rect(1, 1, 2, 2)),
            (6, rect(0, 0, 4, 4), BOWTIE),
        ],
        "id int, a binary, b binary",
    )
    got = {r["id"]: r["p"] for r in df.select("id", G.pair(F.col("a"), F.col("b")).alias("p")).collect()}
    assert got[1]["intersects"] and not got[1]["touch_only"] and got[1]["area"] == 1.0 and got[1]["perimeter"] == 4.0
    assert got[2]["intersects"] and got[2]["touch_only"] and got[2]["area"] == 0.0 and got[2]["parts"] == 0
    assert got[3]["intersects"] and got[3]["touch_only"]
    assert not got[4]["intersects"]
    assert got[5]["area"] == 1.0 and got[5]["parts"] == 1
    assert got[6] is None
