"""Feed pages: fetch choice, scan completeness, decoding, normalising and rejects."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from parcelspark.operators import normalize as N
from parcelspark.plans import feed_import as FI
from parcelspark.schemas import FEED_PAGES
from parcelspark.sources import feed_pages as FP
from tests.fixtures import feed_rows, page, record


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(feed_rows(), FEED_PAGES)


def test_scan_status(pages):
    got = {r["scan_id"]: (r["pages"], r["records"], r["complete"]) for r in FP.scan_status(pages).collect()}
    assert got == {1: (2, 3, True), 2: (1, 2, False), 3: (1, 0, True), 4: (0, 0, False)}


def test_decode_keeps_text_and_arrival_order(pages):
    rows = FP.decode_pages(pages).where("scan_id = 1").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [0, 1, 2]
    assert rows[0]["IdDossier"] == "10" and rows[0]["AdresseTerrain"] == " rue de l'Église "
    assert rows[2]["DateDepot"] == "2024-01-03T10:00:00"
    assert rows[1]["UrlDossier"] is None


def test_normalise_rules(spark):
    recs = [
        record(1, "OK", Stade="  ", AdresseTerrain=None, NVoirieTerrain=None),
        record(2, "", parcels="R1"),
        record("x3", "BAD-ID"),
        record(4, "BAD-DEPOT", DateDepot="05/01/2024"),
        record(5, "BAD-OPT", DateDecisionSignataire="2024-02-30"),
        record(6, "BLANK-OPT", DateDecisionSignataire="", DecisionSignataire="\tRefus "),
        record(7, "NO-YEAR", Annee=None),
        record(8, "TIME", DateModificationDossier="2024-01-05 08:00"),
        record(9, "BAD-MOD", DateModificationDossier="2024-01-0"),
    ]
    pages = spark.createDataFrame([page(1, 1, 0, 50, recs)], FEED_PAGES)
    classified = N.classify(FP.decode_pages(pages))
    ok = {r["permit_name"]: r for r in N.accepted(classified).collect()}
    rej = {r["seq"]: (r["field"], r["value"]) for r in N.rejected(classified).collect()}
    assert set(ok) == {"OK", "BLANK-OPT", "TIME"}
    assert ok["OK"]["stage"] == "" and ok["OK"]["address"] == " " and ok["OK"]["applicant"] == "Ana O'Neil"
    assert ok["BLANK-OPT"]["decided_on"] is None and ok["BLANK-OPT"]["decision"] == "Refus"
    assert ok["TIME"]["modified_on"] == dt.date(2024, 1, 5)
    assert ok["OK"]["permit_id"] == 1 and ok["OK"]["year"] == 2024
    assert rej == {
        1: ("NomDossier", ""), 2: ("IdDossier", "x3"), 3: ("DateDepot", "05/01/2024"),
        4: ("DateDecisionSignataire", "2024-02-30"), 6: ("Annee", None), 8: ("DateModificationDossier", "2024-01-0"),
    }


def test_import_replaces_staging_and_refuses_broken_scan(spark, pages, tmp_path):
    store = FI.FeedStore(str(tmp_path / "store"))
    first = FI.import_scan(spark, pages, 1, store)
    assert sorted(r["permit_name"] for r in first.collect()) == ["PC-A", "PC-B", "PC-C"]
    with pytest.raises(FI.BrokenScanError):
        FI.import_scan(spark, pages, 2, store)
    assert spark.read.parquet(store.current_staging(spark)).count() == 3
    empty = FI.import_scan(spark, pages, 3, store)
    assert empty.count() == 0


def test_trailing_line_break_is_malformed(spark):
    recs = [record("12\n", "NL-ID"), record(2, "NL-DATE", DateDepot="2024-01-02\n"), record(3, "T-TIME", DateDepot="2024-01-02T\n09:00")]
    pages = spark.createDataFrame([page(1, 1, 0, 50, recs)], FEED_PAGES)
    classified = N.classify(FP.decode_pages(pages))
    assert {r["seq"]: r["field"] for r in N.rejected(classified).collect()} == {0: "IdDossier", 1: "DateDepot"}
    assert [r["filed_on"] for r in N.accepted(classified).collect()] == [dt.date(2024, 1, 2)]


def test_elements_that_are_no_objects_keep_their_row(spark):
    # Deliberately odd page: a number, a text and a null between two records.
    body = '[{"IdDossier": 1}, 7, "x", null, {"IdDossier": 2}]'
    pages = spark.createDataFrame([page(1, 1, 0, 10, None, body=body)], FEED_PAGES)
    rows = {r["seq"]: r["IdDossier"] for r in FP.decode_pages(pages).collect()}
    assert rows == {0: "1", 1: None, 2: None, 3: None, 4: "2"}
    assert FP.scan_status(pages).first()["records"] == 5
