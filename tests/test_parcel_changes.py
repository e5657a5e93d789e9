"""Parcel list changes by scan, on small made-up lists and against a walk over whole tables."""

import datetime as dt

from parcelspark.jobs import sync
from parcelspark.operators.feed_history import parcel_list_changes
from parcelspark.sources.tables import read_table
from tests.conftest import data_dir


def test_lists_compare_with_the_latest_earlier_one(spark):
    stored = spark.createDataFrame(
        [(2, "A", "R9"), (1, "A", "R1, R2"), (3, "B", None), (4, None, "R1")], "sk long, permit_name string, parcel_list string"
    )
    # Scan 7 was requested before scan 5.
    order = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 9)), (7, dt.datetime(2024, 1, 2)), (8, dt.datetime(2024, 1, 9))], "scan_id long, first_requested_at timestamp"
    )
    records = spark.createDataFrame(
        [
            (7, "A", " R2,R1,R2"), (5, "A", "R2,r2,"), (8, "A", None),
            (5, "B", "R5"), (8, "B", "\tR5"),
            (7, "C", "R1"), (8, "C", "R1,R3"),
        ],
        "scan_id long, permit_name string, parcel_list string",
    )
    got = sorted(tuple(r) for r in parcel_list_changes(stored, records, order).collect())
    assert got == sorted([
        (5, "A", "R1", "dropped"), (5, "A", "r2", "added"), (5, "A", "", "added"),
        (8, "A", "R2", "dropped"), (8, "A", "r2", "dropped"), (8, "A", "", "dropped"),
        (5, "B", "R5", "added"), (8, "B", "R5", "dropped"), (8, "B", "\tR5", "added"),
        (8, "C", "R3", "added"),
    ])


def test_changes_lead_from_one_list_to_the_next(spark):
    """Every change is possible: what is added was absent, what is dropped was there."""
    root = data_dir("sf0.001")
    refs = {}
    for r in read_table(spark, root, "permit_store").orderBy("sk").collect():
        refs.setdefault(r["permit_name"], {x.strip(" ") for x in r["parcel_list"].split(",")} if r["parcel_list"] else set())
    rows = sync.permit_parcel_changes(spark, root).collect()
    assert rows and len({(r["scan_id"], r["permit_name"], r["parcel_ref"]) for r in rows}) == len(rows)
    # In these tables a scan with a larger number was requested later.
    for r in sorted(rows, key=lambda r: r["scan_id"]):
        if r["permit_name"] in refs:
            held = refs[r["permit_name"]]
            assert (r["parcel_ref"] in held) == (r["change"] == "dropped")
            held ^= {r["parcel_ref"]}
