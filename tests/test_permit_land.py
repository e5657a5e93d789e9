"""Status history, refilings, neighbours and the map against brute force on small made-up tables."""

import datetime as dt
import gzip
import json
import math
import os
import random

from pyspark.sql import functions as F

from parcelspark.functions import geometry as G
from parcelspark.operators import feed_history as H
from parcelspark.operators import permit_land as L
from parcelspark.schemas import PARCEL_ARCHIVE, PARCELS, PERMIT_STORE
from parcelspark.session import written
from tests.fixtures import stored_permit
from tests.helpers import rect

FIELDS = PERMIT_STORE.names
DAY = dt.date(2024, 1, 1)


def permit(sk, refs, **more):
    row = dict(zip(FIELDS, stored_permit(sk, sk, f"P{sk}", refs), strict=True)) | more
    return tuple(row[f] for f in FIELDS)


def test_refilings_against_all_pairs(spark):
    pick = random.Random(4)
    rows = []
    for sk in range(400):
        refs = ["HOT"] * (pick.random() < 0.4) + pick.choices([f"R{i}" for i in range(12)] + [""], k=pick.randint(0, 3))
        pick.shuffle(refs)
        filed = pick.choice([None, *[DAY + dt.timedelta(days=pick.randint(0, 40)) for _ in range(9)]])
        decided = pick.choice([None, filed, DAY + dt.timedelta(days=pick.randint(0, 40))])
        decision = pick.choice([None, "ACCORD", " refus ", "REFUS"])
        rows.append((sk, ", ".join(refs), filed, decided, decision))
    held = {r[0]: {x.strip() for x in r[1].split(",")} - {""} for r in rows}
    expected = []
    for sk, _, _, decided, decision in rows:
        if (decision or "").strip().upper() != "REFUS" or decided is None or not held[sk]:
            continue
        later = sorted((r[2], r[0], r[4]) for r in rows if r[0] != sk and r[2] and r[2] >= decided and held[r[0]] >= held[sk])
        day, other, end = later[0] if later else (None, None, None)
        expected.append((sk, sk, decided, other, day, end, day and (day - decided).days))
    permits = spark.createDataFrame([permit(s, p, filed_on=f, decided_on=d, decision=e) for s, p, f, d, e in rows], PERMIT_STORE)
    got = L.refilings(permits, F.coalesce(F.upper(F.trim("decision")) == "REFUS", F.lit(False)))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert any(e[3] is None for e in expected) and len([e for e in expected if e[3] is not None]) > 30


def test_status_versions(spark):
    def day(n):
        return DAY + dt.timedelta(days=n)

    stored = [permit(1, "", permit_name="A", modified_on=day(0), stage="open"), permit(2, "", permit_name="A", modified_on=day(3), stage="shut"),
              permit(3, "", permit_name=None, modified_on=day(0)), permit(4, "", permit_name="B", modified_on=None)]
    at = dt.datetime(2024, 2, 1)
    records = [
        ("A", day(1), at, 1, 0, "open", "", None), ("A", day(3), at, 1, 1, "open", None, None),   # the feed's record of a day wins
        ("A", day(5), at, 2, 0, "shut", None, "REFUS"), ("A", day(5), at, 1, 9, "other", None, None),
        ("A", day(7), at, 1, 2, "open", None, None), ("C", day(2), at, 1, 3, None, None, None),
    ]
    feed = spark.createDataFrame(records, "permit_name string, modified_on date, requested_at timestamp, scan_id long, seq long, stage string, opinion string, decision string")
    got = sorted(map(tuple, H.status_versions(spark.createDataFrame(stored, PERMIT_STORE), feed).collect()))
    assert got == [
        ("A", day(0), day(5), "open", None, None), ("A", day(5), day(7), "shut", None, "REFUS"), ("A", day(7), None, "open", None, None),
        ("C", day(2), None, None, None, None),
    ]


def test_neighbours_against_all_pairs(spark):
    G.use(spark)
    pick = random.Random(8)
    boxes = {f"R{i}": (x := pick.uniform(0, 400), y := pick.uniform(0, 400), x + pick.uniform(5, 60), y + pick.uniform(5, 60)) for i in range(40)}
    archive = [(i, None, ref, None, None, rect(*box)) for i, (ref, box) in enumerate(boxes.items())]
    current = [(i, f"C{i}", None if i == 7 else ref, None, rect(*box)) for i, (ref, box) in enumerate(boxes.items())]
    current += [(90, "C90", "R1", None, rect(*boxes["R1"])), (91, "C91", "new", None, rect(*boxes["R2"])), (92, "C92", "far", None, rect(-9e5, -9e5, 9e5, -100))]
    permits = [(i, [f"R{i}"] if i % 2 else [f"R{i}", f"R{(i * 7) % 40}"]) for i in range(30)]

    def gap(a, b):
        return math.hypot(max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0))

    def shared(a, b):
        return max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(0, min(a[3], b[3]) - max(a[1], b[1]))

    shapes = {r[0]: (r[2], boxes.get(r[2] or "R7")) for r in current} | {91: ("new", boxes["R2"]), 92: ("far", (-9e5, -9e5, 9e5, -100))}
    single = {sk: refs for sk, refs in permits if len(set(refs)) == 1}
    expected = {}
    for sk, refs in single.items():
        land = boxes[refs[0]]
        for parcel, (ref, box) in shapes.items():
            inside, area = shared(land, box), (box[2] - box[0]) * (box[3] - box[1])
            if gap(land, box) <= 20 and ref not in refs and 2 * inside <= area:
                expected[sk, parcel] = round(gap(land, box), 6)
    got = L.neighbours(
        spark.createDataFrame([permit(sk, ",".join(refs)) for sk, refs in permits], PERMIT_STORE),
        spark.createDataFrame(archive, PARCEL_ARCHIVE), spark.createDataFrame(current, PARCELS),
    ).collect()
    assert {(r["permit_sk"], r["parcel_sk"]): round(r["metres"], 6) for r in got if r["permit_sk"] in single} == expected
    assert len(expected) > 20


def test_neighbours_of_scattered_and_overlapping_refs(spark, monkeypatch):
    """P1's refs overlap, lie far apart and cover 40 % of parcel 1 together, 60 % of parcel 2; P2 has one of them."""
    G.use(spark)
    archive = [(1, None, "A", None, None, rect(0, 0, 40, 10)), (2, None, "B", None, None, rect(10, 0, 40, 10)),
               (3, None, "C", None, None, rect(5000, 0, 5030, 10)), (4, None, "D", None, None, rect(5030, 0, 5060, 10))]
    current = [(1, "G1", "new1", None, rect(0, 0, 100, 10)), (2, "G2", "new2", None, rect(5000, 0, 5100, 10)),
               (3, "G3", "between", None, rect(2500, 0, 2600, 10)), (4, "G4", "near", None, rect(5063, 0, 5070, 10))]
    permits = [permit(1, "A,B,C,D"), permit(2, "C")]
    measured = []
    monkeypatch.setattr(L, "written", lambda df, name: measured.append((name, (out := written(df, name)).count())) or out)
    got = L.neighbours(spark.createDataFrame(permits, PERMIT_STORE), spark.createDataFrame(archive, PARCEL_ARCHIVE), spark.createDataFrame(current, PARCELS))
    assert dict(measured)["near-refs"] == 5    # C and its neighbours are measured once, not for both permits
    assert sorted((r["permit_sk"], r["parcel_sk"], round(r["metres"], 6)) for r in got.collect()) == [(1, 1, 0.0), (1, 4, 3.0), (2, 2, 0.0)]


def lambert93(lon, lat):
    """Forward projection of the Lambert-93 definition, in metres."""
    a, f = 6378137.0, 1 / 298.257222101
    e = math.sqrt(2 * f - f * f)

    def t(p):
        s = e * math.sin(p)
        return math.tan(math.pi / 4 - p / 2) * ((1 + s) / (1 - s)) ** (e / 2)

    def m(p):
        return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

    p1, p2, p0 = map(math.radians, (44, 49, 46.5))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    r, r0 = (a * m(p1) / (n * t(p1) ** n) * t(p) ** n for p in (math.radians(lat), p0))
    turn = n * math.radians(lon - 3)
    return 700000 + r * math.sin(turn), 6600000 + r0 - r * math.cos(turn)


def test_map_files(spark, tmp_path):
    G.use(spark)
    assert lambert93(3, 46.5) == (700000, 6600000)
    west, south = lambert93(2.35, 48.85)
    box = (west, south, west + 100, south + 50)
    archive = spark.createDataFrame([(1, None, "R1", None, None, rect(*box)), (2, None, "R2", None, None, rect(7e5, 66e5, 7e5 + 9, 66e5 + 9))], PARCEL_ARCHIVE)
    name = 'É "quoted"\nline'
    rows = [permit(1, "R1", permit_name=name, municipality=None, stage=None), permit(2, "R1,R2,R3", municipality=""), permit(3, "R2", municipality="unknown")]
    path = str(tmp_path / "map")
    L.write_map(spark.createDataFrame(rows, PERMIT_STORE), archive, path)
    assert len([x for x in os.listdir(path) if x.startswith("area=")]) == 3
    files = [os.path.join(at, x) for at, _, names in os.walk(path) for x in names if x.startswith("part-")]
    features = [json.loads(line) for x in files for line in gzip.open(x, "rt", encoding="utf-8")]  # files are compressed
    assert sorted(f["id"] for f in features) == [1, 2, 3]
    got = {r["sk"]: r for r in L.read_map(spark.read.schema("value string, area string").text(path)).collect()}
    assert {k: (r["municipality"], r["parts"]) for k, r in got.items()} == {1: (None, 1), 2: ("", 2), 3: ("unknown", 1)}
    assert abs(got[1]["west"] - 2.35) < 1e-4 and abs(got[1]["south"] - 48.85) < 1e-4
    feature = json.loads(got[1]["feature"])
    assert feature["properties"] == {"permit_id": 1, "permit_name": name, "stage": None, "decision": None, "complete": True}
    ring = feature["geometry"]["coordinates"][0][0]
    back = [lambert93(*point) for point in ring]
    assert all(min(math.hypot(x - u, y - v) for u in (box[0], box[2]) for v in (box[1], box[3])) < 0.001 for x, y in back)
    assert sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:], strict=False)) > 0  # counter-clockwise
