"""Column expressions over geometry columns, evaluated inside the JVM.

They are built from Spark's higher-order array functions, so they need no Python
worker: bounding boxes, point and ring counts, areas and footprint rectangles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def points(geom) -> Column:
    """All points of all rings, closing points included."""
    return F.flatten(F.flatten(_c(geom)))


def bbox(geom="geom") -> dict:
    """``xmin, ymin, xmax, ymax`` over all points; null for a null or empty geometry."""
    pts = points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def ring_area2(ring: Column) -> Column:
    """Twice the signed (shoelace) area of a ring, fanned from its first point.

    Walks point indexes instead of building shifted copies of the ring.
    """
    n = F.size(ring)
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]

    def term(acc, i):
        a, b = ring[i], ring[i + 1]
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    return F.when(n >= 3, F.aggregate(F.sequence(F.lit(1), n - 2), F.lit(0.0), term)).otherwise(F.lit(0.0))


def _sum(arr: Column, zero) -> Column:
    return F.aggregate(arr, F.lit(zero), lambda acc, v: acc + v)


def area(geom="geom") -> Column:
    """Shell areas minus hole areas, ring direction ignored; null for a null geometry."""
    g = _c(geom)
    per_poly = F.transform(g, lambda poly: _sum(F.transform(
        poly, lambda r, i: F.when(i == 0, F.abs(ring_area2(r))).otherwise(-F.abs(ring_area2(r)))), 0.0))
    return F.when(g.isNotNull(), _sum(per_poly, 0.0) / 2.0)


def n_polygons(geom="geom") -> Column:
    g = _c(geom)
    return F.when(g.isNotNull(), F.size(g))


def n_rings(geom="geom") -> Column:
    g = _c(geom)
    return F.when(g.isNotNull(), F.size(F.flatten(g)))


def n_holes(geom="geom") -> Column:
    g = _c(geom)
    return F.when(g.isNotNull(), _sum(F.transform(g, lambda p: F.greatest(F.size(p) - 1, F.lit(0))), 0))


def n_points(geom="geom") -> Column:
    g = _c(geom)
    return F.when(g.isNotNull(), F.size(points(g)).cast("long"))


def repeated_points(geom="geom") -> Column:
    """Consecutive equal points within each ring, over the ring as stored."""
    g = _c(geom)

    def per_ring(r):
        n = F.size(r)
        eq = F.zip_with(F.slice(r, 1, F.greatest(n - 1, F.lit(0))), F.slice(r, 2, F.greatest(n - 1, F.lit(0))),
                        lambda a, b: F.when((a["x"] == b["x"]) & (a["y"] == b["y"]), 1).otherwise(0))
        return F.when(n >= 2, _sum(eq, 0)).otherwise(F.lit(0))

    return F.when(g.isNotNull(), _sum(F.transform(F.flatten(g), per_ring), 0))


def clockwise_shells(geom="geom") -> Column:
    """Shells whose shoelace area is negative."""
    g = _c(geom)
    return F.when(g.isNotNull(), _sum(F.transform(
        g, lambda p: F.when((F.size(p) > 0) & (ring_area2(F.element_at(p, 1)) < 0), 1).otherwise(0)), 0))


def footprint_box(xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax", half_w=None, half_h=None) -> dict:
    """The frame-sized rectangle centred on a box's centre, as ``fxmin .. fymax``."""
    cx = (_c(xmin) + _c(xmax)) / 2
    cy = (_c(ymin) + _c(ymax)) / 2
    return {
        "fxmin": cx - F.lit(half_w),
        "fymin": cy - F.lit(half_h),
        "fxmax": cx + F.lit(half_w),
        "fymax": cy + F.lit(half_h),
    }


def box_ring(xmin="fxmin", ymin="fymin", xmax="fxmax", ymax="fymax") -> Column:
    """Closed ring of a box: south-west, north-west, north-east, south-east, south-west."""
    def pt(x, y):
        return F.struct(_c(x).alias("x"), _c(y).alias("y"))

    return F.array(pt(xmin, ymin), pt(xmin, ymax), pt(xmax, ymax), pt(xmax, ymin), pt(xmin, ymin))
