"""Questions about the ground that shapes cover: which boxes show it, and whether two shapes cover the same."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapsheets.functions.clip import band_stats, prepare, split_bands
from mapsheets.operators.cut import batch_points, row_polygons
from mapsheets.session import ship_code

# Less shared ground than this (in square metres) is rounding along a common border.
LEAST_AREA = 1e-4
# Outlines closer than this (in metres) are the same line.
TOLERANCE = 1e-3


def shared_area(polygons: list, box: tuple) -> float:
    """Area of prepared polygons inside a box ``(xmin, ymin, xmax, ymax)``."""
    points = np.concatenate([ring for rings in polygons for ring in rings])
    low, high = points.min(axis=0) - 1, points.max(axis=0) + 1

    def edges(axis):
        return [min(low[axis], box[axis] - 1), box[axis], box[axis + 2], max(high[axis], box[axis + 2] + 1)]

    row = dict(split_bands(polygons, 1, edges(1), only={2})).get(2)
    return dict(band_stats(row, 0, edges(0))).get(2, (0.0,))[-1] if row else 0.0


def showing(geom: str, boxes: Column) -> Column:
    """The ``num`` of those ``boxes`` (structs of num, xmin, ymin, xmax, ymax) that share ground with a shape.

    Holes are not part of the shape, and touching it is not enough. The boxes keep their order.
    """
    ship_code()

    @F.arrow_udf("array<bigint>")
    def shown(shapes: pa.Array, candidates: pa.Array) -> pa.Array:
        arrays = batch_points(shapes)
        out = []
        for i, found in enumerate(candidates.to_pylist()):
            polygons = prepare(row_polygons(*arrays, i)) if found else []
            out.append([b["num"] for b in found or [] if polygons and shared_area(
                polygons, (b["xmin"], b["ymin"], b["xmax"], b["ymax"])) > LEAST_AREA])
        return pa.array(out, pa.list_(pa.int64()))

    return shown(F.col(geom), boxes)


def _on_outline(points: np.ndarray, start: np.ndarray, along: np.ndarray) -> bool:
    """Whether every point lies on one of the segments ``start .. start + along``."""
    length2 = np.maximum((along ** 2).sum(axis=1), 1e-300)
    for some in np.array_split(points, len(points) // 256 + 1):
        off = some[:, None, :] - start
        t = np.clip((off * along).sum(axis=2) / length2, 0, 1)
        nearest = ((off - t[..., None] * along) ** 2).sum(axis=2).min(axis=1)
        if (nearest > TOLERANCE ** 2).any():
            return False
    return True


def same_outline(a: list, b: list) -> bool:
    """Whether two shapes have one outline, wherever their rings start, run or have extra vertices."""
    sides = []
    for polygons in (a, b):
        rings = [ring for rings in prepare(polygons) for ring in rings]
        if not rings:
            return False
        start = np.concatenate(rings)
        sides.append((start, np.concatenate([np.roll(ring, -1, axis=0) for ring in rings]) - start))
    return all(_on_outline(np.concatenate([start, start + along / 2]), *other)
               for (start, along), other in zip(sides, reversed(sides)))


def covers_same(a: str, b: str) -> Column:
    """Whether two shapes, both present, cover the same ground up to rounding.

    Boxes and areas settle most pairs; only shapes that agree in both but are stored
    differently have their outlines compared.
    """
    ship_code()

    @F.arrow_udf("boolean")
    def same(left: pa.Array, right: pa.Array) -> pa.Array:
        ours, theirs = batch_points(left), batch_points(right)
        both = left.is_valid().to_numpy(zero_copy_only=False) & right.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([bool(ok) and same_outline(row_polygons(*ours, i), row_polygons(*theirs, i))
                         for i, ok in enumerate(both)], pa.bool_())

    close = F.abs(F.col(f"{a}_area") - F.col(f"{b}_area")) <= 0.01
    for side in ("xmin", "ymin", "xmax", "ymax"):
        close = close & (F.abs(F.col(f"{a}_{side}") - F.col(f"{b}_{side}")) <= TOLERANCE)
    equal = F.col(f"{a}_geom") == F.col(f"{b}_geom")
    doubtful = close & ~equal
    return equal | (close & same(F.when(doubtful, F.col(f"{a}_geom")), F.when(doubtful, F.col(f"{b}_geom"))))
