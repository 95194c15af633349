"""Random unions of grid cells, cut and compared with JTS piece by piece.

The unions have holes, parts touching at corners, and (with half-step cells) edges
lying exactly on cut lines.
"""

import math
import random

import numpy as np
import pytest

from mapsheets.functions.clip import centred_edges, prepare, sheet_pieces_of, sheet_stats, stats

W, H = 5425.0, 4078.125


def _jts_union(spark, cells, size):
    jvm = spark.sparkContext._jvm
    gf = jvm.org.locationtech.jts.geom.GeometryFactory()
    reader = jvm.org.locationtech.jts.io.WKTReader(gf)
    boxes = ",".join(f"(({x * size} {y * size},{(x + 1) * size} {y * size},{(x + 1) * size} {(y + 1) * size},"
                     f"{x * size} {(y + 1) * size},{x * size} {y * size}))" for x, y in cells)
    return jvm, gf, reader.read(f"MULTIPOLYGON({boxes})").union()


def _rings(g):
    polys = []
    for i in range(g.getNumGeometries()):
        p = g.getGeometryN(i)
        rings = [p.getExteriorRing()] + [p.getInteriorRingN(k) for k in range(p.getNumInteriorRing())]
        polys.append([np.array([[c.getX(), c.getY()] for c in r.getCoordinates()]) for r in rings])
    return polys


def _expected(jvm, gf, g):
    def box(x0, y0, x1, y1):
        return gf.toGeometry(jvm.org.locationtech.jts.geom.Envelope(x0, x1, y0, y1))

    def areal(x):
        parts = [x.getGeometryN(i) for i in range(x.getNumGeometries())]
        parts = [p for p in parts if p.getDimension() == 2 and p.getArea() > 0]
        if not parts:
            return None
        envs = [p.getEnvelopeInternal() for p in parts]
        return (min(e.getMinX() for e in envs), min(e.getMinY() for e in envs),
                max(e.getMaxX() for e in envs), max(e.getMaxY() for e in envs), sum(p.getArea() for p in parts))

    e = g.getEnvelopeInternal()
    out = {}
    for i, (lo, hi) in enumerate(zip(*(lambda ed: (ed[:-1], ed[1:]))(centred_edges(e.getMinY(), e.getMaxY(), H))), 1):
        row = g.intersection(box(e.getMinX() - 1, lo, e.getMaxX() + 1, hi))
        b = areal(row)
        if b is None:
            continue
        if b[2] - b[0] <= W:
            out[(i, 1)] = b
            continue
        ed = centred_edges(b[0], b[2], W)
        for j, (l2, h2) in enumerate(zip(ed[:-1], ed[1:]), 1):
            c = areal(row.intersection(box(l2, b[1] - 1, h2, b[3] + 1)))
            if c is not None:
                out[(i, j)] = c
    return out


@pytest.mark.parametrize("seed", range(40))
def test_random_cell_unions_match_jts(spark, seed):
    rnd = random.Random(seed)
    size = H / 2 if seed % 2 else 1000.0
    cells = {(rnd.randrange(12), rnd.randrange(12)) for _ in range(rnd.randrange(10, 80))}
    jvm, gf, g = _jts_union(spark, sorted(cells), size)
    polys = prepare(_rings(g))
    b = stats(polys)
    if b[2] - b[0] <= W and b[3] - b[1] <= H:
        pytest.skip("fits one sheet")
    expected = _expected(jvm, gf, g)
    edges = centred_edges(b[1], b[3], H)
    built = {(r, c): stats(p) for r, c, p in sheet_pieces_of(polys, edges, W)}
    measured = {(r, c): s for r, c, s in sheet_stats(polys, edges, W)}
    for got in (built, measured):
        assert set(got) == set(expected)
        for k, exp in expected.items():
            assert max(abs(u - v) for u, v in zip(got[k][:4], exp[:4])) <= 1e-6, k
            assert math.isclose(got[k][4], exp[4], rel_tol=1e-9), k
