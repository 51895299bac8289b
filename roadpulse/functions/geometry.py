"""Planar geometry on plain Spark columns.

Points are ``struct<x: double, y: double>`` with x the longitude. Road geometries are
``array<array<struct<x, y>>>``: parts, then vertices. Everything except WKB decoding is a built-in
Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import struct as _struct
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.parse import col_of

# The WKB decoder travels to executors by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRES_PER_DEGREE = 111320.0
DEFAULT_RADIUS_M = 75.0

_WKB_LINESTRING = 2
_WKB_MULTILINESTRING = 5
_EWKB_SRID_FLAG = 0x20000000


def make_point(longitude: str | Column, latitude: str | Column) -> Column:
    """Longitude-first point; NULL when a coordinate is NULL or out of WGS84 range."""
    lon, lat = col_of(longitude), col_of(latitude)
    ok = lon.isNotNull() & lat.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(ok, F.struct(lon.alias("x"), lat.alias("y")))


def _read_line(buf: bytes, offset: int, order: str) -> tuple[list[float], int]:
    (n,) = _struct.unpack_from(order + "I", buf, offset)
    offset += 4
    coords = np.frombuffer(buf, dtype=np.dtype(order + "f8"), count=2 * n, offset=offset)
    return coords.astype(np.float64).tolist(), offset + 16 * n


def _read_header(buf: bytes, offset: int) -> tuple[str, int, int]:
    order = "<" if buf[offset] == 1 else ">"
    (gtype,) = _struct.unpack_from(order + "I", buf, offset + 1)
    offset += 5
    if gtype & _EWKB_SRID_FLAG:
        offset += 4
    return order, gtype & 0xFFFF, offset


def decode_wkb_lines(buf: bytes | None) -> list[list[float]] | None:
    """WKB LineString or MultiLineString as parts of interleaved x, y coordinates.

    Both byte orders are accepted. Any other geometry type, or bytes that do not parse,
    gives None.
    """
    if buf is None:
        return None
    try:
        buf = bytes(buf)
        order, gtype, offset = _read_header(buf, 0)
        if gtype == _WKB_LINESTRING:
            coords, _ = _read_line(buf, offset, order)
            return [coords]
        if gtype == _WKB_MULTILINESTRING:
            (n_parts,) = _struct.unpack_from(order + "I", buf, offset)
            offset += 4
            parts = []
            for _ in range(n_parts):
                part_order, part_type, offset = _read_header(buf, offset)
                if part_type != _WKB_LINESTRING:
                    return None
                coords, offset = _read_line(buf, offset, part_order)
                parts.append(coords)
            return parts
    except (_struct.error, ValueError, IndexError):
        return None
    return None


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _wkb_to_coord_parts(wkb: pd.Series) -> pd.Series:
    return wkb.map(decode_wkb_lines)


def wkb_to_parts(wkb: str | Column) -> Column:
    """Decode a WKB line or multi-line column to ``array<array<struct<x, y>>>``.

    Byte parsing runs in an Arrow-batched UDF; turning the flat coordinates into vertex structs
    is a built-in higher-order expression.
    """
    flat = _wkb_to_coord_parts(col_of(wkb))
    return F.transform(
        flat,
        lambda p: F.transform(
            F.when(F.size(p) >= 2, F.sequence(F.lit(0), F.floor(F.size(p) / 2).cast("int") - 1)).otherwise(
                F.array().cast("array<int>")
            ),
            lambda i: F.struct(p[i * 2].alias("x"), p[i * 2 + 1].alias("y")),
        ),
    )


def all_vertices(parts: str | Column) -> Column:
    return F.flatten(col_of(parts))


def lat_pad(radius_m: float) -> Column:
    return F.lit(radius_m / METRES_PER_DEGREE)


def lon_pad(abs_lat_deg: Column, radius_m: float) -> Column:
    return F.lit(radius_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(abs_lat_deg)))


def point_box(point: str | Column, radius_m: float = DEFAULT_RADIUS_M) -> Column:
    """A point's box padded by the radius: r/111320 degrees in latitude, scaled by cos φ in longitude."""
    p = col_of(point)
    dx = lon_pad(F.abs(p["y"]), radius_m)
    dy = lat_pad(radius_m)
    return F.struct(
        (p["x"] - dx).alias("xmin"),
        (p["y"] - dy).alias("ymin"),
        (p["x"] + dx).alias("xmax"),
        (p["y"] + dy).alias("ymax"),
    )


def parts_box(parts: str | Column, radius_m: float = DEFAULT_RADIUS_M) -> Column:
    """Box spanning all vertices, padded by the radius with φ the greatest absolute vertex latitude."""
    verts = all_vertices(parts)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    phi = F.array_max(F.transform(verts, lambda v: F.abs(v["y"])))
    dx = lon_pad(phi, radius_m)
    dy = lat_pad(radius_m)
    return F.struct(
        (F.array_min(xs) - dx).alias("xmin"),
        (F.array_min(ys) - dy).alias("ymin"),
        (F.array_max(xs) + dx).alias("xmax"),
        (F.array_max(ys) + dy).alias("ymax"),
    )


def boxes_overlap(a: Column, b: Column) -> Column:
    """Inclusive overlap of two boxes: touching edges count."""
    return (a["xmin"] <= b["xmax"]) & (a["xmax"] >= b["xmin"]) & (a["ymin"] <= b["ymax"]) & (a["ymax"] >= b["ymin"])


def _ordered_edge(p: Column, q: Column) -> Column:
    a = F.least(p, q)
    b = F.greatest(p, q)
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    return F.struct(
        a["x"].alias("ax"),
        a["y"].alias("ay"),
        dx.alias("dx"),
        dy.alias("dy"),
        (dx * dx + dy * dy).alias("l2"),
    )


def edges(parts: str | Column) -> Column:
    """Edges joining consecutive vertices within each part, never across parts.

    Each edge's endpoints are put in (x, y) order first, so a line and its reversed copy give
    bit-identical distances. A part with a single vertex yields one zero-length edge.
    """
    return F.flatten(
        F.transform(
            col_of(parts),
            lambda p: F.when(F.size(p) == 1, F.array(_ordered_edge(p[0], p[0]))).otherwise(
                F.transform(
                    F.when(F.size(p) >= 2, F.sequence(F.lit(0), F.size(p) - 2)).otherwise(F.array().cast("array<int>")),
                    lambda i: _ordered_edge(p[i], p[i + 1]),
                )
            ),
        )
    )


def point_edges_distance(point: str | Column, edge_array: str | Column) -> Column:
    """Least planar distance, in degrees, from a point to any edge of the array.

    Each edge A→B is measured by clamping the projection t = (P−A)·(B−A)/|B−A|² to [0, 1] and
    taking |(P−A) − t(B−A)|; a zero-length edge uses t = 0.
    """
    p = col_of(point)
    px, py = p["x"], p["y"]

    def squared(e: Column) -> Column:
        rx = px - e["ax"]
        ry = py - e["ay"]
        t = F.when(e["l2"] == 0, F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), (rx * e["dx"] + ry * e["dy"]) / e["l2"]))
        )
        ex = rx - t * e["dx"]
        ey = ry - t * e["dy"]
        return ex * ex + ey * ey

    return F.sqrt(F.array_min(F.transform(col_of(edge_array), squared)))
