"""Shared test helpers: WKB builders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct

import duckdb

from parcelspark.schemas import TABLES


def ring(points):
    pts = list(points)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return pts


def polygon_wkb(rings, srid=2154, little=True, multi=False):
    """(E)WKB of a Polygon (or a one-part MultiPolygon) with the given rings."""
    e = "<" if little else ">"
    order = b"\x01" if little else b"\x00"

    def poly_body(rs):
        out = struct.pack(e + "I", len(rs))
        for r in rs:
            r = ring(r)
            out += struct.pack(e + "I", len(r))
            for x, y in r:
                out += struct.pack(e + "dd", x, y)
        return out

    def header(kind, with_srid):
        code = kind | (0x20000000 if with_srid else 0)
        h = order + struct.pack(e + "I", code)
        if with_srid:
            h += struct.pack(e + "I", srid)
        return h

    if multi:
        inner = header(3, False) + poly_body(rings)
        return header(6, srid is not None) + struct.pack(e + "I", 1) + inner
    return header(3, srid is not None) + poly_body(rings)


def rect(x0, y0, x1, y1, **kw):
    return polygon_wkb([[(x0, y0), (x1, y0), (x1, y1), (x0, y1)]], **kw)


def duck(root: str, names=None):
    con = duckdb.connect()
    for n in names or TABLES:
        path = os.path.join(root, f"{n}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(seq):
    out = [tuple(norm(v) for v in r) for r in seq]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows):
    a, b = rows(spark_rows), rows(duck_rows)
    assert len(a) == len(b), (len(a), len(b), a[:5], b[:5])
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(float(u), float(v), rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
