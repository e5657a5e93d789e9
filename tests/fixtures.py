"""Small made-up feed pages and stored tables for feed and sync tests (invented permits, not real)."""

from __future__ import annotations

import datetime as dt
import json
import os

from parcelspark.schemas import FEED_PAGES, PARCEL_ARCHIVE, PARCELS, PERMIT_LINKS, PERMIT_STORE
from tests.helpers import rect

T0 = dt.datetime(2024, 1, 8, 6, 0, 0)


def record(i, name, parcels="", modified="2024-01-05", **extra):
    r = {
        "IdDossier": i, "NomDossier": name, "CoCommune": "00001", "NCommune": "1",
        "NVoirieTerrain": "3", "AdresseTerrain": " rue de l'Église ", "Parcelles": parcels,
        "CoTypeDossier": "PC", "Annee": "2024", "DateDepot": "2024-01-02",
        "DateModificationDossier": modified, "Stade": " Instruction ", "PrenomDemandeur": "Ana",
        "NomDemandeur": "O'Neil",
    }
    r.update(extra)
    return r


def page(fetch_id, scan_id, page_no, limit, records, attempt=1, status=200, ctype="application/json", body=None, minutes=0):
    return (
        fetch_id, scan_id, page_no, page_no * limit, limit, attempt, T0 + dt.timedelta(days=14 * (scan_id - 1), minutes=minutes),
        None, None, None, status, ctype, json.dumps(records) if body is None else body,
    )


def feed_rows():
    """Scan 1: retry of page 1, complete. Scan 2: page 1 never fetched, so broken. Scan 3: empty."""
    return [
        page(1, 1, 0, 2, [record(10, "PC-A", "R1, R2"), record(11, "PC-B", "R3", Extra="x")]),
        page(2, 1, 1, 2, None, status=503, ctype="text/plain", body="unavailable", minutes=1),
        page(3, 1, 1, 2, [record(12, "PC-C", "R1,,R4", DateDepot="2024-01-03T10:00:00")], attempt=2, minutes=2),
        page(4, 2, 0, 2, [record(13, "PC-D"), record(14, "PC-E")]),
        page(5, 2, 2, 2, [record(15, "PC-F")], minutes=2),
        page(6, 3, 0, 5, []),
        page(7, 4, 0, 5, None, status=200, ctype="text/html", body="<html>busy</html>"),
    ]


def write_tables(spark, root: str, feed=None, stored=None, links=None, archive=None, parcels=None) -> str:
    """Writes the five tables a sync reads below ``root`` and returns it."""
    spark.createDataFrame(feed if feed is not None else feed_rows(), FEED_PAGES).write.parquet(os.path.join(root, "feed_pages.parquet"))
    spark.createDataFrame(stored or [], PERMIT_STORE).write.parquet(os.path.join(root, "permit_store.parquet"))
    spark.createDataFrame(links or [], PERMIT_LINKS).write.parquet(os.path.join(root, "permit_links.parquet"))
    spark.createDataFrame(archive or [], PARCEL_ARCHIVE).write.parquet(os.path.join(root, "parcel_archive.parquet"))
    spark.createDataFrame(parcels or [], PARCELS).write.parquet(os.path.join(root, "parcels.parquet"))
    return root


def stored_permit(sk, pid, name, parcels, modified=dt.date(2023, 12, 1)):
    return (sk, pid, name, "00001", 1, "3 rue", parcels, "PC", 2023, dt.date(2023, 11, 1), None, modified,
            None, None, None, None, None, None, None, None, None, "Ana O", None)


def square_archive():
    """R1..R4 are unit squares side by side; R3 is stored twice; R2 is a bow-tie (invalid)."""
    bow = b"".join([])
    from tests.helpers import polygon_wkb
    bow = polygon_wkb([[(1, 0), (2, 1), (2, 0), (1, 1)]])
    return [
        (1, "G1", "R1", None, None, rect(0, 0, 1, 1)),
        (2, "G2", "R2", None, None, bow),
        (3, "G3", "R3", None, None, rect(2, 0, 3, 1)),
        (4, "G3", "R3", None, None, rect(2, 0, 3, 1)),
        (5, "G4", "R4", None, None, rect(3, 0, 4, 1)),
    ]
