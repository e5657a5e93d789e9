"""The live feed source, run against an in-process stand-in transport (no server, made-up data)."""

import json
import os
import sys

from parcelspark.sources import feed_http as H
from parcelspark.sources import feed_pages as FP
from parcelspark.schemas import FEED_PAGES
from tests.fixtures import record


def test_land_scan_in_waves_with_a_retry(spark, tmp_path):
    data_path = str(tmp_path / "feed.json")
    records = [record(i, f"PC-{i:03d}", modified=f"2024-01-{1 + i % 28:02d}") for i in range(23)]
    with open(data_path, "w") as f:
        json.dump({"records": records, "flaky_offsets": [10], "path": data_path}, f)
    options = {
        "transport": "tests.fake_feed:FakeTransport", "fake_data": data_path, "url": "http://feed.invalid/dossiers",
        "login_url": "http://feed.invalid/login", "client_id": "c", "login": "u", "password": "made-up",
        "page_size": "5", "scan_id": "7", "retry_pause": "0",
    }
    landing = str(tmp_path / "landing")
    status = H.land_scan(spark, options, landing, wave=2).collect()[0]
    assert (status["pages"], status["records"], status["complete"]) == (5, 23, True)
    pages = spark.read.schema(FEED_PAGES).parquet(landing)
    assert pages.where("http_status = 503").count() == 1
    decoded = FP.decode_pages(pages)
    assert decoded.count() == 23 and decoded.select("NomDossier").distinct().count() == 23
