"""Crossing outlines against exact arithmetic over all pairs of edges."""

import random
from fractions import Fraction

from pyspark.sql import types as T

from mapsheets.operators.crossings import crossings
from mapsheets.schema import GEOM

SCHEMA = T.StructType([T.StructField("area_id", T.LongType()), T.StructField("geom", GEOM)])


def side(a, b, c):
    (ax, ay), (bx, by), (cx, cy) = (tuple(map(Fraction, p)) for p in (a, b, c))
    turn = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (turn > 0) - (turn < 0)


def brute_force(polygons):
    """Number of crossing pairs, and the first pair's edges."""
    edges = [(a, b) for polygon in polygons for ring in polygon for a, b in zip(ring, ring[1:])]
    found = [(i, j) for j, (c, d) in enumerate(edges) for i, (a, b) in enumerate(edges[:j])
             if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0]
    return (len(found), [edges[k] for k in min(found)]) if found else None


def test_crossings_equal_all_pairs(spark):
    draw = random.Random(9)
    areas = {0: None, 1: [], 2: [[[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]]}
    # a near miss and a crossing by the last bit of a coordinate
    tip = [(0.0, 1.0), (3.0, 1.0)]
    for k, y in enumerate((1.0, 1.0 + 2**-52, 1.0 - 2**-52)):
        areas[3 + k] = [[[*tip, (3.0, 5.0), (1.0, y), (0.0, 5.0), tip[0]]]]
    for k in range(6, 60):  # few different coordinates, so that edges touch, overlap and repeat points
        size = draw.choice([4, 30, 1000])
        rings = [[(float(draw.randint(0, size)), float(draw.randint(0, size)) / 10) for _ in range(draw.randint(3, 25))] for _ in range(3)]
        areas[k] = [[r + r[:1] for r in rings[:2]], [rings[2] + rings[2][:1]]]
    # a long track of short steps that crosses itself once
    track = [(float(i), float(i % 7) / 10) for i in range(3000)] + [(3000.0, 50.0), (1500.5, -50.0)]
    areas[60] = [[track + track[:1]]]
    got = {r.id: r for r in crossings(spark.createDataFrame(list(areas.items()), SCHEMA), "area_id").collect()}
    for k, polygons in areas.items():
        want = brute_force(polygons or []) if k < 60 else (1, [(track[2253], track[2254]), (track[3000], track[3001])])
        if want is None:
            assert k not in got
            continue
        assert got[k].n_crossings == want[0]
        for (ax, ay), (bx, by) in want[1]:  # the point lies on both edges
            length = ((bx - ax) ** 2 + (by - ay) ** 2) ** 0.5
            assert abs((bx - ax) * (got[k].y - ay) - (by - ay) * (got[k].x - ax)) <= 1e-6 * length
