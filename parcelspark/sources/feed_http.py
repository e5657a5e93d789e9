"""The live permit feed as a Spark data source, landing raw pages.

The feed is paged with ``limit``/``offset`` and ends with a page shorter than its limit; the server
gives no total. ``land_scan`` logs in once on the driver, then reads the feed in waves of pages: each
wave is a Python data source whose partitions are page numbers, so pages are fetched in parallel on
executors. Every HTTP attempt, failed ones included, is landed as one ``feed_pages`` row, so a scan
can be re-read from the landing table without refetching. Waves continue until a short page or a page
with no good fetch; the landed rows then go through the same page reader as any landed scan.

The password is sent as its SHA-256 hex digest; the token travels only as a data source option named
``token``, which Spark redacts from plans. Fetches have a timeout, a bounded number of retries and a
pause between retries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from parcelspark.schemas import FEED_PAGES
from parcelspark.session import ship_package
from parcelspark.sources import feed_pages as FP

FORMAT = "permitfeed"


class HttpTransport:
    """urllib transport: JSON login returning a token, then bearer-authenticated GETs."""

    def __init__(self, options: dict):
        self.timeout = float(options.get("timeout", "60"))

    def login(self, url: str, client_id: str, login: str, password_sha256: str) -> str:
        body = json.dumps({"clientId": client_id, "login": login, "password": password_sha256}).encode()
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as r:
            return json.loads(r.read().decode("utf-8"))["Token"]

    def get(self, url: str, params: dict, token: str) -> tuple[int, str, str]:
        full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
        req = urllib.request.Request(full, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return r.status, r.headers.get("Content-Type", ""), r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type", "") if e.headers else "", e.read().decode("utf-8", "replace")


def make_transport(options: dict):
    """The transport named by option ``transport`` ("module:Class"), or the HTTP one."""
    spec = options.get("transport")
    if not spec:
        return HttpTransport(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


def _good(status: int, ctype: str, body: str) -> bool:
    if status != 200 or not (ctype or "").lower().startswith("application/json"):
        return False
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


def fetch_page(o: dict, page_no: int) -> Iterator[tuple]:
    """Every attempt to fetch one page, as a feed_pages row; the last one is good unless all failed."""
    transport = make_transport(o)
    limit = int(o.get("page_size", "5000"))
    params = {"limit": limit, "offset": page_no * limit}
    for key, name in (("modified_since", "dateModification"), ("filed_from", "dateDepotDebut"), ("filed_to", "dateDepotFin")):
        if o.get(key):
            params[name] = o[key]
    scan_id = int(o["scan_id"])
    dates = [dt.date.fromisoformat(o[k]) if o.get(k) else None for k in ("modified_since", "filed_from", "filed_to")]
    for attempt in range(1, int(o.get("retries", "3")) + 1):
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            status, ctype, body = transport.get(o["url"], params, o["token"])
        except OSError as e:
            status, ctype, body = 0, "", str(e)
        fetch_id = int.from_bytes(hashlib.sha256(f"{scan_id}:{page_no}:{attempt}".encode()).digest()[:8]) >> 1
        yield (fetch_id, scan_id, page_no, page_no * limit, limit, attempt, at, *dates, status, ctype, body)
        if _good(status, ctype, body):
            return
        time.sleep(float(o.get("retry_pause", "1")))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        first = int(self.options.get("first_page", "0"))
        return [InputPartition(p) for p in range(first, first + int(self.options.get("pages", "8")))]

    def read(self, partition):
        yield from fetch_page(self.options, int(partition.value))


class _Polls(DataSourceStreamReader):
    """Polls the feed again and again. A micro-batch is one whole scan, numbered by the time of its poll.

    The offset is the day and number of the last poll. A poll asks for what was modified since the day of the
    poll before, and Spark's checkpoint keeps that day, so a restarted stream goes on from it. ``readers``
    tasks share a scan: each takes every so-manieth page until one is short, so no one needs to know their number.
    """

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"day": self.options.get("modified_since", ""), "poll": 0}

    def latestOffset(self) -> dict:
        return {"day": dt.date.today().isoformat(), "poll": time.time_ns() // 1_000_000}

    def partitions(self, start: dict, end: dict):
        token = self.options.get("token") or login(self.options)
        asked = {"modified_since": start["day"], "scan_id": str(end["poll"]), "token": token}
        return [InputPartition((asked, page)) for page in range(int(self.options.get("readers", "8")))]

    def read(self, partition):
        asked, page_no = partition.value
        options = {**{k: v for k, v in self.options.items() if k != "password"}, **asked}
        while True:
            row = None
            for row in fetch_page(options, page_no):
                yield row
            if row is None or not _good(*row[-3:]) or len(json.loads(row[-1])) < row[4]:
                return
            page_no += int(self.options.get("readers", "8"))


class PermitFeedSource(DataSource):
    """``format("permitfeed")``: one row per HTTP attempt. Read, it is one wave of pages; as a stream, one scan after the other."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return _PageReader(dict(self.options))

    def streamReader(self, schema):
        return _Polls(dict(self.options))


def login(options: dict) -> str:
    """Logs in once and returns the bearer token; the password is sent as its SHA-256 hex digest."""
    digest = hashlib.sha256(options["password"].encode("utf-8")).hexdigest()
    return make_transport(options).login(options["login_url"], options["client_id"], options["login"], digest)


def land_scan(spark: SparkSession, options: dict, landing: str, wave: int = 8) -> DataFrame:
    """Fetches one whole scan in waves of ``wave`` parallel pages and appends every attempt to
    ``landing`` (a feed_pages table). Returns the scan's status from the landed pages."""
    ship_package(spark)
    spark.dataSource.register(PermitFeedSource)
    token = login(options)
    read_opts = {k: v for k, v in options.items() if k not in ("password", "client_id", "login")}
    read_opts["token"] = token
    first = 0
    scan_id = int(options["scan_id"])
    while True:
        batch = spark.read.format(FORMAT).options(**read_opts, first_page=str(first), pages=str(wave)).load()
        batch.write.mode("append").parquet(landing)
        landed = spark.read.schema(FEED_PAGES).parquet(landing).where(
            (F.col("scan_id") == scan_id) & F.col("page_no").between(first, first + wave - 1)
        )
        good = FP.chosen_pages(landed)
        seen = good.agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(F.col("n_records") < F.col("page_limit"), 1)).alias("short"),
        ).collect()[0]
        if seen["short"] > 0 or seen["pages"] < wave:
            break
        first += wave
    return FP.scan_status(spark.read.schema(FEED_PAGES).parquet(landing).where(F.col("scan_id") == scan_id))
