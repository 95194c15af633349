"""Shapes as two-dimensional well-known binary, the form map tools exchange."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapsheets.operators.cut import batch_points, geom_array, row_polygons
from mapsheets.schema import GEOM
from mapsheets.session import ship_code

POLYGON, MULTIPOLYGON = 3, 6
# set in the type number when a projection number follows it
WITH_SRID = 0x20000000


def polygon_bytes(rings: list, order: str = "<") -> bytes:
    """One polygon of closed rings; ``order`` is "<" for little-endian and ">" for big-endian."""
    body = b"".join(struct.pack(order + "I", len(r)) + np.asarray(r).astype(order + "f8").tobytes() for r in rings)
    return bytes([order == "<"]) + struct.pack(order + "II", POLYGON, len(rings)) + body


def multipolygon_bytes(polygons: list, order: str = "<") -> bytes:
    head = bytes([order == "<"]) + struct.pack(order + "II", MULTIPOLYGON, len(polygons))
    return head + b"".join(polygon_bytes(p, order) for p in polygons)


def read_polygons(data: bytes) -> list:
    """The polygons of a Polygon or MultiPolygon in either byte order, rings left open."""

    def header(at):
        order = "<" if data[at] else ">"
        kind, = struct.unpack_from(order + "I", data, at + 1)
        at += 9 if kind & WITH_SRID else 5
        n, = struct.unpack_from(order + "I", data, at)
        return order, kind & ~WITH_SRID, n, at + 4

    def polygon(at):
        order, kind, n_rings, at = header(at)
        if kind != POLYGON:
            raise ValueError(f"not a two-dimensional polygon: type {kind}")
        rings = []
        for _ in range(n_rings):
            n, = struct.unpack_from(order + "I", data, at)
            ring = np.frombuffer(data, order + "f8", 2 * n, at + 4).astype("f8").reshape(-1, 2)
            at += 4 + 16 * n
            if n:
                rings.append(ring[:-1] if n > 1 and (ring[0] == ring[-1]).all() else ring)
        return rings, at

    _, kind, n, at = header(0)
    if kind != MULTIPOLYGON:
        rings, _ = polygon(0)
        return [rings] if rings else []
    polygons = []
    for _ in range(n):
        rings, at = polygon(at)
        if rings:
            polygons.append(rings)
    return polygons


def from_wkb(column: str) -> Column:
    """A column of well-known binary as shapes; null stays null."""
    ship_code()

    @F.arrow_udf(GEOM)
    def decode(binary: pa.Array) -> pa.Array:
        return geom_array([read_polygons(b) if b else [] for b in binary.to_pylist()])

    return F.when(F.col(column).isNotNull(), decode(F.col(column)))


def to_wkb(column: str) -> Column:
    """Shapes as little-endian MultiPolygons without a projection number; null stays null."""
    ship_code()

    @F.arrow_udf("binary")
    def encode(geom: pa.Array) -> pa.Array:
        arrays = batch_points(geom)
        return pa.array([multipolygon_bytes(row_polygons(*arrays, i)) for i in range(len(geom))], pa.binary())

    return F.when(F.col(column).isNotNull(), encode(F.col(column)))
