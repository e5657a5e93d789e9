"""Footprints and missing-ref reasons on built parcels whose unions are known in closed form."""

import pytest

from parcelspark.functions import geometry as G
from parcelspark.operators import footprints as FPR
from parcelspark.schemas import PARCEL_ARCHIVE, PERMIT_STORE
from tests.fixtures import square_archive, stored_permit
from tests.helpers import rect


@pytest.fixture(scope="module")
def tables(spark):
    G.use(spark)
    archive = square_archive() + [
        (6, "G5", "R5", None, None, None),                           # null geometry
        (7, "G6", "R6", None, None, rect(0, 0, 2, 2, srid=3857)),    # other SRID, still used
        (8, "G7", "", None, None, rect(10, 10, 11, 11)),              # an archive row with the empty ref
    ]
    permits = [
        stored_permit(1, 1, "P1", "R1,R3 , R4"),     # R3 and R4 touch: one part; R1 apart
        stored_permit(2, 2, "P2", "R1, R2,R9"),      # R2 invalid, R9 unknown
        stored_permit(3, 3, "P3", "R5"),             # only a null geometry: no footprint
        stored_permit(4, 4, "P4", ""),               # empty list: no refs
        stored_permit(5, 5, "P5", "R1,,R6"),         # empty ref '' is found here; R1 inside R6
        stored_permit(6, 6, "P6", "R1, R1,R1 "),     # one ref listed three times
    ]
    return spark.createDataFrame(permits, PERMIT_STORE), spark.createDataFrame(archive, PARCEL_ARCHIVE)


def test_footprints(tables):
    permits, archive = tables
    got = {r["permit_id"]: r for r in FPR.build_footprints(permits, archive).collect()}
    assert set(got) == {1, 2, 5, 6}
    p1 = got[1]
    assert (p1["declared_parcels"], p1["found_parcels"], p1["complete"]) == (3, 3, True)
    assert (p1["area"], p1["perimeter"], p1["parts"]) == (3.0, 10.0, 2)
    p2 = got[2]
    assert (p2["declared_parcels"], p2["found_parcels"], p2["complete"], p2["area"]) == (3, 1, False, 1.0)
    p5 = got[5]
    assert (p5["declared_parcels"], p5["found_parcels"], p5["area"], p5["parts"]) == (3, 3, 5.0, 2)
    assert (got[6]["declared_parcels"], got[6]["area"]) == (1, 1.0)
    compat = {r["permit_id"]: r for r in FPR.build_footprints(permits, archive, compat=True).collect()}
    assert set(compat) == set(got)
    assert all(r["complete"] and r["declared_parcels"] == r["found_parcels"] for r in compat.values())
    assert compat[2]["declared_parcels"] == 1 and compat[2]["area"] == got[2]["area"]


def test_missing_reasons(tables):
    permits, archive = tables
    got = {(r["permit_id"], r["parcel_ref"]): r["reason"] for r in FPR.missing_parcel_refs(permits, archive).collect()}
    assert got == {(2, "R2"): "invalid", (2, "R9"): "unknown", (3, "R5"): "null_geometry"}


def test_an_estate_listed_by_most_permits_is_not_shuffled_for_each(spark, monkeypatch):
    monkeypatch.setattr(FPR, "OFTEN_LISTED", 5)
    monkeypatch.setattr(FPR, "MOST_OFTEN_LISTED", 4)
    permits = spark.createDataFrame([stored_permit(i, i, f"P{i}", f"R{i % 20},ESTATE") for i in range(60)], PERMIT_STORE)
    parcels = [(i, None, f"R{i}", None, None, rect(i, 0, i + 1, 1)) for i in range(19)]
    archive = spark.createDataFrame([*parcels, (99, None, "ESTATE", None, None, rect(0, 1, 100, 11))], PARCEL_ARCHIVE)
    built = FPR.build_footprints(permits, archive)
    text = built._jdf.queryExecution().optimizedPlan().toString()
    # The estate joins after the last dealing by permit, and by broadcast.
    assert text.index("strategy=broadcast") < text.index("RepartitionByExpression")
    got = {r["permit_id"]: (r["found_parcels"], r["complete"], r["area"], r["parts"]) for r in built.collect()}
    assert got == {i: (2, True, 1001.0, 1) if i % 20 < 19 else (1, False, 1000.0, 1) for i in range(60)}
    monkeypatch.setattr(FPR, "LINKS_PER_TASK", 2)
    assert FPR.build_footprints(permits, archive).rdd.getNumPartitions() >= 117 // 2
