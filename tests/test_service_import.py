"""Imports from the permit service, played by an in-process stand-in (no server, made-up permits)."""

import datetime as dt
import json

import pytest

from parcelspark.jobs import sync as J
from parcelspark.operators import merge as M
from parcelspark.plans import sync as S
from parcelspark.schemas import FEED_PAGES
from parcelspark.session import written
from tests.fixtures import page, record, square_archive, stored_permit, write_tables


@pytest.fixture()
def service(spark, tmp_path):
    """Stored tables, options for the stand-in, a way to change what it holds, and a way to see what it was asked."""
    root = write_tables(spark, str(tmp_path / "tables"), [], [stored_permit(1, 1, "P1", "R1")], [], square_archive())
    data, log = tmp_path / "feed.json", tmp_path / "asked.jsonl"

    def holds(records, **more):
        data.write_text(json.dumps({"records": records, "path": str(data), "log": str(log), **more}))

    options = {
        "transport": "tests.fake_feed:FakeTransport", "fake_data": str(data), "url": "http://feed.invalid/dossiers",
        "login_url": "http://feed.invalid/login", "client_id": "c", "login": "u", "password": "made-up",
        "page_size": "2", "readers": "2", "retry_pause": "0", "filed_from": "2020-01-01",
    }
    return J.Inputs(spark, root), options, holds, lambda: [json.loads(x) for x in log.read_text().splitlines()]


def test_imports_of_landed_answers(spark, tmp_path, monkeypatch):
    """The second scan lacks a page; stopping between imports changes nothing."""
    scans = [
        page(1, 1, 0, 5, [record(1, "P1", "R3", modified="2024-02-01"), record(2, "P2", "R1,R4", modified="2024-01-20")]),
        page(2, 2, 1, 5, [record(5, "P5")]),
        page(3, 3, 0, 5, [record(2, "P2", "R4", modified="2024-01-30"), record(None, "no id")]),
    ]
    root = write_tables(spark, str(tmp_path / "tables"), [], [stored_permit(1, 1, "P1", "R1")], [(1, 1, "P1", "R1", None)], square_archive())
    path = str(tmp_path / "tables" / "feed_landings.parquet")
    store = S.RunStore(str(tmp_path / "store"))
    spark.createDataFrame(scans[:1], FEED_PAGES).write.parquet(path)
    J.import_from_service(spark, root, store)
    spark.createDataFrame(scans[1:], FEED_PAGES).write.mode("append").parquet(path)
    day = dt.date(2024, 2, 1)
    expected = [(1, None, day, 2, 0, 2, 1, 1, 0, 3, 2), (3, day, day, 2, 1, 1, 1, 0, 0, 2, 2)]
    assert [tuple(r) for r in J.import_from_service(spark, root, store).collect()] == expected
    kept = []
    monkeypatch.setattr(M, "written", lambda df, name: kept.append(name) or written(df, name))
    assert [tuple(r) for r in J.import_from_service(spark, root).collect()] == expected
    assert kept.count("current-ids") == 1    # the parcels are read once for all imports
