"""Finds outlines that cross themselves, before a grid is cut from them.

Edges are dealt out to square cells of about their own length, and only edges that meet in a
cell are compared. So the work follows the number of edges, and one long track spreads over
many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapsheets.session import ship_code

# Beyond this share of its terms, the sign of a two-by-two determinant in doubles is right.
_SURE = 4 * 2.0**-53
# Cells that an area's edges lie in at most, on average.
_CELLS = 64


def edges(areas: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """``id, edge, ax, ay, bx, by``: the edges of all rings, numbered in stored order per area."""
    rings = areas.select(F.col(id_col).alias("id"), F.posexplode(F.flatten(geom_col)).alias("ring", "points"))
    n = F.size("points") - 1
    pairs = F.arrays_zip(F.slice("points", 1, n).alias("a"), F.slice("points", 2, n).alias("b"))
    return (rings.where(n > 0).select("id", "ring", F.posexplode(pairs).alias("nth", "edge"))
            .select("id", (F.shiftleft(F.col("ring").cast("long"), 32) + F.col("nth")).alias("edge"),
                    F.col("edge.a.x").alias("ax"), F.col("edge.a.y").alias("ay"), F.col("edge.b.x").alias("bx"), F.col("edge.b.y").alias("by"))
            .where("ax <> bx OR ay <> by"))


def _in_cells(lines: DataFrame) -> DataFrame:
    """Each edge once for every cell that it runs through: columns ``i`` of its area's cell size, then rows ``j``."""
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    sizes = lines.groupBy(F.col("id").alias("of")).agg(F.greatest(2 * F.percentile_approx(length, 0.5), F.avg(length) / _CELLS).alias("size"))
    left, right = F.least("ax", "bx"), F.greatest("ax", "bx")

    def cell(at: Column) -> Column:
        return F.floor(at / F.col("size"))

    columns = lines.join(sizes, F.col("id") == F.col("of")).select("*", F.explode(F.sequence(cell(left), cell(right))).alias("i"))
    slope = F.when(F.col("ax") == F.col("bx"), 0.0).otherwise((F.col("by") - F.col("ay")) / (F.col("bx") - F.col("ax")))

    def height(x: Column) -> Column:
        return F.col("ay") + slope * (x - F.col("ax"))

    enters, leaves = height(F.greatest(left, F.col("i") * F.col("size"))), height(F.least(right, (F.col("i") + 1) * F.col("size")))
    upright = F.col("ax") == F.col("bx")
    low = F.when(upright, F.least("ay", "by")).otherwise(F.least(enters, leaves))
    high = F.when(upright, F.greatest("ay", "by")).otherwise(F.greatest(enters, leaves))
    # a little more than the edge itself, as heights are rounded
    slack = F.col("size") / 1024
    return columns.select("id", "edge", "ax", "ay", "bx", "by", "i", F.explode(F.sequence(cell(low - slack), cell(high + slack))).alias("j"))


def turns(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """On which side of the line a-b each point c lies (1 left, -1 right, 0 on it), exactly."""
    one, two = (a[0] - c[0]) * (b[1] - c[1]), (a[1] - c[1]) * (b[0] - c[0])
    out = np.sign(one - two)
    for k in np.flatnonzero(np.abs(one - two) < _SURE * (np.abs(one) + np.abs(two))):
        ax, ay, bx, by, cx, cy = (Fraction(float(v[k])) for p in (a, b, c) for v in p)
        exact = (ax - cx) * (by - cy) - (ay - cy) * (bx - cx)
        out[k] = (exact > 0) - (exact < 0)
    return out


def _crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs of edges, those that cross inside both, with the point."""
    for batch in batches:
        a, b, c, d = (np.array([batch[p + "x"].to_numpy(), batch[p + "y"].to_numpy()]) for p in "abcd")
        crosses = (turns(a, b, c) * turns(a, b, d) < 0) & (turns(c, d, a) * turns(c, d, b) < 0)
        a, b, c, d = (p[:, crosses] for p in (a, b, c, d))
        (ux, uy), (vx, vy), (wx, wy) = b - a, d - c, c - a
        across = ux * vy - uy * vx
        share = np.divide(wx * vy - wy * vx, across, out=np.zeros_like(across), where=across != 0)
        some = batch.filter(pa.array(crosses))
        yield pa.RecordBatch.from_arrays([some["id"], some["edge"], some["other"], pa.array(a[0] + share * ux), pa.array(a[1] + share * uy)],
                                         ["id", "edge", "other", "x", "y"])


def crossings(areas: DataFrame, id_col: str, geom_col: str = "geom") -> DataFrame:
    """Areas whose edges cross: ``id``, ``n_crossings`` and where the first pair crosses, ``x, y``.

    Two edges of an area cross when they share exactly one point and it is an end of neither,
    as stored to the last bit. The first pair has the lowest edge in stored order. ``id_col``
    must be unique; null and empty geometries give no row.
    """
    ship_code(areas.sparkSession)
    cells = _in_cells(edges(areas, id_col, geom_col))
    others = cells.select("id", "i", "j", F.col("edge").alias("other"), F.col("ax").alias("cx"), F.col("ay").alias("cy"),
                          F.col("bx").alias("dx"), F.col("by").alias("dy"))
    # boxes that lie apart cannot cross
    meet = ((F.greatest("ax", "bx") >= F.least("cx", "dx")) & (F.greatest("cx", "dx") >= F.least("ax", "bx"))
            & (F.greatest("ay", "by") >= F.least("cy", "dy")) & (F.greatest("cy", "dy") >= F.least("ay", "by")))
    pairs = cells.join(others, ["id", "i", "j"]).where((F.col("edge") < F.col("other")) & meet).drop("i", "j")
    kind = areas.schema[id_col].dataType.simpleString()
    found = pairs.mapInArrow(_crossing, f"id {kind}, edge long, other long, x double, y double")
    once = found.groupBy("id", "edge", "other").agg(F.min(F.struct("x", "y")).alias("at"))
    return once.groupBy("id").agg(F.count("*").alias("n_crossings"), F.min(F.struct("edge", "other", "at")).alias("first")).select(
        "id", "n_crossings", F.col("first.at.x").alias("x"), F.col("first.at.y").alias("y"))
