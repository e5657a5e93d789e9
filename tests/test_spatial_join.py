"""The grid join finds exactly the pairs a brute-force comparison of all pairs finds."""

import random

import pytest

from parcelspark.functions import geometry as G
from parcelspark.operators import spatial_join as SJ
from tests.helpers import polygon_wkb, rect


def boxes_meet(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def overlap_area(a, b):
    w = min(a[2], b[2]) - max(a[0], b[0])
    h = min(a[3], b[3]) - max(a[1], b[1])
    return max(w, 0) * max(h, 0)


@pytest.fixture(scope="module")
def sides(spark):
    G.use(spark)
    rnd = random.Random(7)
    small = []
    for k in range(60):
        x, y = rnd.randint(0, 40), rnd.randint(0, 40)
        small.append((k, (x, y, x + rnd.randint(1, 4), y + rnd.randint(1, 4))))
    large = [(100 + k, (rnd.randint(0, 30), rnd.randint(0, 30), 0, 0)) for k in range(8)]
    large = [(k, (x, y, x + rnd.randint(5, 25), y + rnd.randint(5, 25))) for k, (x, y, _, _) in large]
    # made-up edge cases: a shape touching another only at an edge, and rows with no usable geometry
    small.append((90, (44, 0, 46, 2)))
    small.append((91, (46, 0, 48, 2)))
    a_rows = [(k, rect(*b)) for k, b in small] + [(98, None), (99, polygon_wkb([[(0, 0), (2, 2), (2, 0), (0, 2)]]))]
    b_rows = [(k, rect(*b)) for k, b in large + small[-2:]]
    a = spark.createDataFrame(a_rows, "sk long, geom binary")
    b = spark.createDataFrame(b_rows, "sk long, geom binary")
    boxes_a = dict(small)
    boxes_b = dict(large + small[-2:])
    return a, b, boxes_a, boxes_b


@pytest.mark.parametrize("cell", [None, 1.0, 3.0, 17.0, 100.0])
def test_grid_join_equals_all_pairs(sides, cell):
    a, b, ba, bb = sides
    got = {(r["pk_a"], r["pk_b"]): r["touch_only"] for r in SJ.intersecting_pairs(SJ.Side(a, "sk"), SJ.Side(b, "sk"), cell).collect()}
    expected = {
        (i, j): overlap_area(x, y) == 0 for i, x in ba.items() for j, y in bb.items() if boxes_meet(x, y)
    }
    assert got == expected


def test_overlay_areas_and_order(sides):
    a, b, ba, bb = sides
    out = SJ.overlay(SJ.Side(a, "sk"), SJ.Side(b, "sk")).collect()
    keys = [(r["pk_a"], r["pk_b"]) for r in out]
    assert keys == sorted(keys)
    for r in out:
        assert r["area"] == overlap_area(ba[r["pk_a"]], bb[r["pk_b"]])
    top = SJ.overlay(SJ.Side(a, "sk"), SJ.Side(b, "sk"), limit=5).collect()
    assert [(r["pk_a"], r["pk_b"]) for r in top] == keys[:5]
    filtered = SJ.overlay(SJ.Side(a, "sk"), SJ.Side(b, "sk"), condition="b.sk >= 104").collect()
    assert [(r["pk_a"], r["pk_b"]) for r in filtered] == [k for k in keys if k[1] >= 104]


def test_invalid_rows_reported(sides):
    a = sides[0]
    got = {r["pk"]: r["problem"] for r in SJ.invalid_rows(SJ.Side(a, "sk"), "a").collect()}
    assert got == {98: "null", 99: "invalid"}


def test_shapes_of_all_sizes(spark):
    """Shapes from 1 m to 100 km against all pairs; none has more than four cells on its own level."""
    rnd = random.Random(9)

    def made(first, extents):
        rows = []
        for k, extent in enumerate(extents):
            x, y = rnd.uniform(-60_000, 60_000), rnd.uniform(-60_000, 60_000)
            rows.append((first + k, (x, y, x + extent * rnd.uniform(0.5, 1), y + extent * rnd.uniform(0.5, 1))))
        return rows

    sizes = [1, 4, 16, 60, 900, 5_000, 30_000, 100_000]
    sides = [made(0, sizes * 12), made(1000, sizes[::-1] * 9)]
    a, b = (SJ.Side(spark.createDataFrame([(k, rect(*box)) for k, box in rows], "sk long, geom binary"), "sk") for rows in sides)
    got = sorted((r["pk_a"], r["pk_b"]) for r in SJ.intersecting_pairs(a, b).collect())
    assert got == sorted((i, j) for i, x in sides[0] for j, y in sides[1] if boxes_meet(x, y))
    grid = SJ.choose_grid(a, b)
    own = SJ._cells(SJ.shapes(a, "a"), "a", grid, []).groupBy("pk_a").count()
    assert own.count() == len(sides[0]) and own.where("count > 4").count() == 0
