"""Clustered layout, streaming weekly activity and feed-history views against direct computations."""

import datetime as dt

from parcelspark.functions import geometry as G
from parcelspark.operators import feed_history as H
from parcelspark.operators import layout as L
from parcelspark.operators import normalize as N
from parcelspark.plans import feed_import as FI
from parcelspark.schemas import FEED_PAGES, PARCELS
from parcelspark.sources import feed_pages as FP
from tests.fixtures import page, record, write_tables
from tests.helpers import rect


def test_clustered_copy_answers_like_the_table(spark, tmp_path):
    G.use(spark)
    rows = [(k, f"G{k}", f"R{k}", None, rect(k % 17 * 10, k // 17 * 10, k % 17 * 10 + 7, k // 17 * 10 + 7)) for k in range(300)]
    rows.append((999, "G999", "R999", None, None))
    parcels = spark.createDataFrame(rows, PARCELS)
    path = str(tmp_path / "clustered")
    L.write_clustered(parcels, path, cell=25.0, files=4)
    for box in [(0, 0, 30, 30), (47, 47, 60, 60), (17, 0, 17, 500), (-10, -10, -1, -1)]:
        got = {r["sk"] for r in L.scan_box(spark, path, *box).collect()}
        expected = {
            k for k, _, _, _, g in rows if g is not None
            and k % 17 * 10 <= box[2] and k % 17 * 10 + 7 >= box[0] and k // 17 * 10 <= box[3] and k // 17 * 10 + 7 >= box[1]
        }
        assert got == expected
    plan = L.scan_box(spark, path, 0, 0, 30, 30)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "xmin" in plan


def test_history_views(spark):
    # made-up records: permit 1 goes stale in scan 3, permit 2 changes name between scans
    rows = [
        page(1, 1, 0, 10, [record(1, "A", modified="2024-01-05"), record(2, "B", modified="2024-01-04")]),
        page(2, 2, 0, 10, [record(1, "A", modified="2024-01-20", Stade="Decided"), record(2, "B2", modified="2024-01-18")]),
        page(3, 3, 0, 10, [record(1, "A", modified="2024-01-10")]),
    ]
    pages = spark.createDataFrame(rows, FEED_PAGES)
    usable = N.accepted(FI.classified_records(pages))
    order = FP.scan_order(pages)
    latest = {r["permit_id"]: (r["scan_id"], r["stage"]) for r in H.latest_record(usable).collect()}
    assert latest == {1: (2, "Decided"), 2: (2, "Instruction")}
    late = [(r["scan_id"], r["permit_id"], r["newest_seen"]) for r in H.late_records(usable, order).collect()]
    assert late == [(3, 1, dt.date(2024, 1, 20))]
    cursor = {r["scan_id"]: (r["sent"], r["cursor"]) for r in H.date_cursor(H.scan_dates(usable), order).collect()}
    assert cursor == {1: (None, dt.date(2024, 1, 5)), 2: (dt.date(2024, 1, 5), dt.date(2024, 1, 20)), 3: (dt.date(2024, 1, 20), dt.date(2024, 1, 20))}
    kept = {(r["scan_id"], r["permit_id"]) for r in H.in_date_bounds(usable, dt.date(2024, 1, 10), None, None).collect()}
    assert kept == {(2, 1), (2, 2), (3, 1)}
