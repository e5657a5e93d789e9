"""Zone, municipality and link jobs over a small made-up table folder whose figures are known in closed form."""

import pytest

from parcelspark.jobs import checks, overlay, steps, zones
from parcelspark.schemas import MUNICIPALITY_SHAPES, ZONE_CATALOG, ZONE_POLYGONS
from tests.fixtures import stored_permit, write_tables
from tests.helpers import rect

A, B, C = "00001000AA0001", "00001000AA0002", "00001000AA0003"


def decided(sk, pid, refs, decision):
    row = list(stored_permit(sk, pid, f"P{sk}", refs))
    row[20] = decision
    return tuple(row)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Parcels of 10 x 10 m: A and B side by side, C apart and half outside its municipality."""
    boxes = {A: (0, 0, 10, 10), B: (10, 0, 20, 10), C: (35, 0, 45, 10)}
    archive = [(i, None, ref, None, None, rect(*box)) for i, (ref, box) in enumerate(boxes.items())]
    parcels = [(i, None, ref, None, rect(*box, multi=True, srid=3857 if ref == C else 2154)) for i, (ref, box) in enumerate(boxes.items())]
    permits = [decided(1, 1, f"{A},{B}", "REFUS"), decided(2, 2, A, "ACCORD"), decided(3, 3, C, None), decided(4, None, A, None), decided(5, None, A, None)]
    links = [(1, 1, "P1", A, None), (2, None, "P4", A, None)]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("land") / "tables"), [], permits, links, archive, parcels)
    for name, rows, schema in [
        ("municipality_shapes", [(1, 2024, "D", "1", "West", "00001", rect(0, 0, 40, 40))], MUNICIPALITY_SHAPES),
        ("zone_catalog", [(1, None, "Z", "Z-A", None), (2, None, "S", "S-B", None)], ZONE_CATALOG),
        ("zone_polygons", [(1, 1, "Z-A", "00001", rect(0, 0, 15, 10)), (2, 2, "S-B", "00001", rect(45, 0, 50, 10))], ZONE_POLYGONS),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_zones_of_permits(spark, root):
    exposed = [(1, "Z", 150.0, 0.75), (2, "Z", 100.0, 1.0), (None, "Z", 100.0, 1.0), (None, "Z", 100.0, 1.0)]
    assert rows(zones.permit_zone_exposure(spark, root)) == sorted(exposed, key=str)
    assert rows(zones.decision_rate_by_zone(spark, root)) == [("Z", 2, 1, 0.5)]


def test_shared_parcels_are_held_against_zones_once(spark, root, monkeypatch):
    held, plain = [], zones.Z.SJ.overlay_rows
    monkeypatch.setattr(zones.Z.SJ, "overlay_rows", lambda a, b: held.append(a.df.count()) or plain(a, b))
    assert zones.permit_zone_exposure(spark, root).count() == 4
    assert held == [3]  # the parcels, not the five footprints


def test_municipalities_of_permits(spark, root):
    outside = {r["permit_id"]: (r["inside_share"], r["outside"]) for r in zones.footprint_outside_municipality(spark, root).where("permit_id > 0").collect()}
    assert outside == {1: (1.0, False), 2: (1.0, False), 3: (0.5, True)}
    assert rows(zones.municipality_footprint_area(spark, root)) == [("00001", 5, 600.0, 300.0, 2)]


def test_parcels_by_zone_and_section(spark, root):
    assert rows(zones.parcels_in_zone_summary(spark, root)) == [(1, 2, 150.0), (2, 0, 0.0)]
    assert rows(zones.section_outlines(spark, root)) == [(A[:10], 3, 2, 0, 300.0, 100.0)]


def test_overlay_by_name(spark, root):
    pairs = [(0, 1, 100.0), (1, 1, 50.0), (2, 2, 0.0)]  # the last two only touch
    assert [tuple(r)[:3] for r in overlay.overlay_by_name(spark, root).collect()] == pairs
    assert [tuple(r)[:3] for r in spark.table("polygon_overlay").orderBy("pk_a").collect()] == pairs
    assert [tuple(r)[:2] for r in overlay.overlay_by_name(spark, root, "b.zone_name = 'Z-A'", 1).collect()] == [(0, 1)]


def test_geometry_kinds(spark, root):
    found = [r for r in rows(checks.check_geometry_kind(spark, root)) if r[0] == "parcels.geom"]
    assert found == [("parcels.geom", 2, "MultiPolygon", 3857)]


def test_permits_without_id_keep_their_own_links(spark, root):
    links = steps.link_insert_missing(spark, root)
    assert rows(links.select("permit_name", "parcel_ref")) == [("P1", A), ("P1", B), ("P2", A), ("P3", C), ("P4", A), ("P5", A)]
    assert rows(steps.table_scan(spark, root)) == [(1, "P1"), (2, "P2"), (3, "P3"), (None, "P4"), (None, "P5")]
