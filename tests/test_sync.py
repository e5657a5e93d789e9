"""Incremental sync on a small made-up state: upsert by name, conflicts, keys, links, footprints."""

import json

import pytest
from pyspark.sql import functions as F
from parcelspark.jobs import sync as J
from parcelspark.operators import footprints as FPR
from parcelspark.operators.merge import assign_keys
from parcelspark.plans import sync as S
from tests.fixtures import page, record, square_archive, stored_permit, write_tables


def scans():
    return [
        page(1, 1, 0, 10, [
            record(10, "PC-A", "R1, R3"),          # update with a changed list
            record(99, "PC-B", "R4"),              # same name, new id: update, keeps id 11
            record(12, "PC-NEW", "R1,R4"),         # insert
            record(13, "PC-RENAMED", "R3"),        # stored id under a new name: conflict
        ]),
        page(2, 2, 0, 10, [record(10, "PC-A", "R1, R3", modified="2024-01-01"), record(20, "PC-Z", "R2")]),
    ]


@pytest.fixture()
def root(spark, tmp_path):
    stored = [stored_permit(1, 10, "PC-A", "R1"), stored_permit(2, 11, "PC-B", "R4"), stored_permit(5, 13, "PC-C", "R3")]
    links = [(1, 10, "PC-A", "R1", None), (2, 11, "PC-B", "R4", "G4"), (3, 13, "PC-C", "R3", None), (4, 77, "GONE", "R9", None)]
    parcels = [(1, "G1", "R1", None, None), (2, "G3", "R3", None, None), (3, "G4", "R4", None, None)]
    return write_tables(spark, str(tmp_path / "tables"), scans(), stored, links, square_archive(), parcels)


def by_name(df):
    return {r["permit_name"]: r for r in df.collect()}


def test_one_scan(spark, root):
    snap = J.run_one(spark, root, 1)
    p = by_name(snap.permits)
    assert set(p) == {"PC-A", "PC-B", "PC-C", "PC-NEW"}
    assert p["PC-B"]["permit_id"] == 11 and p["PC-B"]["sk"] == 2
    assert p["PC-A"]["parcel_list"] == "R1, R3" and p["PC-A"]["modified_on"].isoformat() == "2024-01-05"
    assert p["PC-NEW"]["sk"] == 6
    dirty = {(r["permit_id"], r["reason"]) for r in J.scan_dirty_set(spark, root, 1).collect()}
    assert dirty == {(10, "changed"), (12, "new")}
    conflicts = [tuple(r) for r in J.permit_upsert_conflicts(spark, root, 1).collect()]
    assert conflicts == [(13, "PC-RENAMED", "PC-C")]
    links = {(r["permit_id"], r["parcel_ref"]): r for r in snap.links.collect()}
    assert set(links) == {(10, "R1"), (10, "R3"), (11, "R4"), (13, "R3"), (77, "R9"), (12, "R1"), (12, "R4")}
    assert links[(11, "R4")]["sk"] == 2 and links[(10, "R3")]["cadastre_id"] == "G3" and links[(13, "R3")]["cadastre_id"] == "G3"
    fps = {r["permit_id"]: r for r in snap.footprints.collect()}
    assert (fps[10]["declared_parcels"], fps[10]["found_parcels"], fps[10]["area"], fps[10]["parts"]) == (2, 2, 2.0, 2)
    assert (fps[12]["area"], fps[12]["complete"]) == (2.0, True)
    counts = J.sync_run_counts(spark, root, 1).collect()[0].asDict()
    assert counts == {"scan_id": 1, "fetched": 4, "rejected": 0, "staged": 4, "updated": 2, "changed": 1, "new": 1, "conflicts": 1}


def test_footprints_equal_full_rebuild(spark, root):
    snap = J.run_one(spark, root, 1)
    inp = J.Inputs(spark, root)
    full = FPR.build_footprints(snap.permits, inp.archive)
    cols = ["permit_id", "declared_parcels", "found_parcels", "complete", "area", "perimeter", "parts"]
    assert sorted(snap.footprints.select(*cols).collect()) == sorted(full.select(*cols).collect())


def test_replay_changes_nothing_and_strict_fails(spark, root, tmp_path):
    inp = J.Inputs(spark, root)
    store = S.RunStore(str(tmp_path / "runs"))
    once = S.sync_scan(spark, store, inp.pages, 1, inp.base(), inp.parcels, inp.archive)
    twice = S.sync_scan(spark, store, inp.pages, 1, once, inp.parcels, inp.archive)
    for a, b in [(once.permits, twice.permits), (once.links, twice.links), (once.footprints.drop("geom"), twice.footprints.drop("geom"))]:
        assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(S.ConflictError):
        S.sync_scan(spark, S.RunStore(str(tmp_path / "strict")), inp.pages, 1, inp.base(), inp.parcels, inp.archive, strict=True)
    assert S.RunStore(str(tmp_path / "strict")).latest(spark) is None


def test_strict_mode_writes_no_run_or_staging(spark, root, tmp_path):
    inp, store = J.Inputs(spark, root), S.RunStore(str(tmp_path / "strict-first"))
    with pytest.raises(S.ConflictError):
        S.sync_scan(spark, store, inp.pages, 1, inp.base(), inp.parcels, inp.archive, strict=True)
    assert store.next_run(spark) == 0 and store.feed.current_staging(spark) is None


def test_changed_permit_without_id(spark, tmp_path):
    stored = [stored_permit(1, None, "PC-A", "R1"), stored_permit(2, None, "PC-B", "R4")]
    links = [(1, None, "PC-A", "R1", None), (2, None, "PC-B", "R4", None)]
    feed = [page(1, 1, 0, 10, [record(10, "PC-A", "R3")])]
    root = write_tables(spark, str(tmp_path / "tables"), feed, stored, links, square_archive())
    assert [tuple(r) for r in J.scan_dirty_set(spark, root, 1).collect()] == [(None, "PC-A", "changed")]
    assert J.sync_run_counts(spark, root, 1).first()["changed"] == 1
    snap = J.run_one(spark, root, 1)
    assert {(r["permit_name"], r["parcel_ref"]) for r in snap.links.collect()} == {("PC-A", "R3"), ("PC-B", "R4")}
    full = FPR.build_footprints(snap.permits, J.Inputs(spark, root).archive).drop("geom")
    assert sorted(snap.footprints.drop("geom").collect(), key=str) == sorted(full.collect(), key=str)


def test_keys_are_dense_over_many_partitions(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("permit_id"))
    keys = assign_keys(rows, ["permit_id"], 50, parts=13)
    assert keys.agg(F.min("sk"), F.max("sk"), F.countDistinct("sk")).first()[0:3] == (51, 1_000_050, 1_000_000)


def test_stopped_run_stays_invisible(spark, root):
    got, plain = J.restarted_run(spark, root, 1), J.run_one(spark, root, 1)
    assert sorted(got.permits.collect()) == sorted(plain.permits.collect())
    ref = ["permit_id", "parcel_ref", "cadastre_id"]
    assert sorted(got.links.select(*ref).collect(), key=str) == sorted(plain.links.select(*ref).collect(), key=str)
    assert sorted(got.footprints.drop("geom").collect()) == sorted(plain.footprints.drop("geom").collect())


def test_a_scan_of_one_permit_writes_only_its_buckets(spark, tmp_path):
    stored = [stored_permit(i, i, f"P{i}", "R1" if i % 2 else "R3,R4") for i in range(60)]
    links = [(i, i, f"P{i}", "R1", "G1") for i in range(60)]
    feed = [page(1, 1, 0, 5, []), page(2, 2, 0, 5, [record(7, "P7", "R4")])]
    root = write_tables(spark, str(tmp_path / "tables"), feed, stored, links, square_archive())
    inp, store = J.Inputs(spark, root), S.RunStore(str(tmp_path / "runs"))
    first = S.sync_scan(spark, store, inp.pages, 1, inp.base(), inp.parcels, inp.archive)
    second = S.sync_scan(spark, store, inp.pages, 2, first, inp.parcels, inp.archive)
    for table in S.SCHEMAS:
        assert len([n for n in second.manifest["folders"][table].values() if n == second.run_no]) == 1
        assert len(second.manifest["folders"][table]) > 5
    whole = S.sync_scan(spark, S.RunStore(str(tmp_path / "whole")), inp.pages, 2, inp.base(), inp.parcels, inp.archive)
    assert sorted(second.permits.collect()) == sorted(whole.permits.collect())
    assert sorted(second.links.drop("sk").collect(), key=str) == sorted(whole.links.drop("sk").collect(), key=str)
    assert sorted(second.footprints.drop("geom").collect()) == sorted(whole.footprints.drop("geom").collect())


def test_a_run_adds_only_the_footprints_it_rebuilds(spark, tmp_path, monkeypatch):
    stored = [stored_permit(i, i, f"P{i}", "R1" if i % 2 else "R3,R4") for i in range(40)]
    feed = [page(1, 1, 0, 5, []), *[page(n, n, 0, 5, [record(7, "P7", lists)]) for n, lists in ((2, "R4"), (3, "R9"), (4, "R3, R4"))]]
    root = write_tables(spark, str(tmp_path / "tables"), feed, stored, archive=square_archive())
    inp, store = J.Inputs(spark, root), S.RunStore(str(tmp_path / "runs"), buckets=2)
    monkeypatch.setattr(S, "MERGED_RUNS", 2)
    snap, added = inp.base(), []
    for scan_id, area in ((1, 1.0), (2, 1.0), (3, None), (4, 2.0)):
        snap = S.sync_scan(spark, store, inp.pages, scan_id, snap, inp.parcels, inp.archive)
        own = {b: n for b, n in snap.manifest["folders"]["footprints"].items() if n == snap.run_no}
        added.append(store.table(spark, own, "footprints").count())
        found = {r["permit_id"]: r["area"] for r in snap.footprints.collect()}
        assert found.get(7) == area and len(found) == (40 if area else 39)
    assert added == [40, 1, 0, 40]    # the last run merges the parts of those before


def test_readers_keep_later_scans_while_a_late_one_is_applied(spark, tmp_path):
    pages = [page(1, 1, 0, 5, [record(1, "P1")]), page(2, 2, 0, 5, [record(2, "P2")])]
    root = write_tables(spark, str(tmp_path / "tables"), pages)
    inp, store, keys = J.Inputs(spark, root), S.RunStore(str(tmp_path / "runs")), {1: ["a", 1], 2: ["b", 2]}

    def apply(scan, base):
        return S.sync_scan(spark, store, inp.pages, scan, base, inp.parcels, inp.archive, order_key=keys[scan])

    def seen():
        return sorted(r["permit_name"] for r in store.latest(spark).permits.collect())

    apply(2, inp.base())
    late = apply(1, inp.base())
    assert seen() == ["P2"]
    apply(2, late)
    assert seen() == ["P1", "P2"]


def test_strict_failure_leaves_the_store_as_it_was(spark, root, tmp_path):
    inp, folder = J.Inputs(spark, root), tmp_path / "strict-store"
    with pytest.raises(S.ConflictError):
        S.sync_scan(spark, S.RunStore(str(folder)), inp.pages, 1, inp.base(), inp.parcels, inp.archive, strict=True)
    assert not folder.exists()


def test_incremental_equals_full_rebuild_on_real_tables(spark):
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    snap = J.run_one(spark, root)
    inp = J.Inputs(spark, root)
    cols = ["permit_id", "permit_name", "declared_parcels", "found_parcels", "complete", "parts"]
    got = {tuple(r[c] for c in cols): r["area"] for r in snap.footprints.collect()}
    full = {tuple(r[c] for c in cols): r["area"] for r in FPR.build_footprints(snap.permits, inp.archive).collect()}
    assert got.keys() == full.keys()
    assert all(abs(got[k] - full[k]) <= 1e-6 * max(1.0, full[k]) for k in got)
    keys = [r["permit_name"] for r in snap.permits.collect()]
    assert len(keys) == len(set(keys))
    sks = [r["sk"] for r in snap.permits.collect()]
    assert len(sks) == len(set(sks))
