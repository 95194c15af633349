"""The grid against an independent geometry engine: JTS, which ships with Spark.

For every accepted area the cutting rule is replayed with JTS box intersections, and
each piece's key, bounding box and area must agree.
"""

import math

import pytest

from mapsheets.operators import grid as G
from mapsheets.operators.validate import accepted
from mapsheets.plans.grids import region_grid, region_perimeters
from mapsheets.sources.tables import as_perimeters, read_table

W, H = 5425.0, 4078.125


def _jts(spark):
    jvm = spark.sparkContext._jvm
    gf = jvm.org.locationtech.jts.geom.GeometryFactory()
    return jvm, gf, jvm.org.locationtech.jts.io.WKTReader(gf)


def _wkt(mp):
    polys = ["(" + ",".join("(" + ",".join(f"{p['x']!r} {p['y']!r}" for p in r) + ")" for r in poly) + ")"
             for poly in mp]
    return "MULTIPOLYGON(" + ",".join(polys) + ")"


def _areal(g):
    boxes, area = [], 0.0
    for i in range(g.getNumGeometries()):
        c = g.getGeometryN(i)
        if c.getDimension() == 2 and c.getArea() > 0:
            e = c.getEnvelopeInternal()
            boxes.append((e.getMinX(), e.getMinY(), e.getMaxX(), e.getMaxY()))
            area += c.getArea()
    if not boxes:
        return None, 0.0
    return (min(b[0] for b in boxes), min(b[1] for b in boxes), max(b[2] for b in boxes),
            max(b[3] for b in boxes)), area


def expected_pieces(spark, perimeters):
    jvm, gf, reader = _jts(spark)

    def box(x0, y0, x1, y1):
        return gf.toGeometry(jvm.org.locationtech.jts.geom.Envelope(x0, x1, y0, y1))

    out = {}
    for row in perimeters.select("perimeter_id", "geom").toLocalIterator():
        g = reader.read(_wkt(row["geom"]))
        if not g.isValid():
            g = g.buffer(0.0)
        e = g.getEnvelopeInternal()
        xmin, ymin, xmax, ymax = e.getMinX(), e.getMinY(), e.getMaxX(), e.getMaxY()
        if xmax - xmin <= W and ymax - ymin <= H:
            if g.getArea() > 0:
                out[(row["perimeter_id"], 1, 1)] = ((xmin, ymin, xmax, ymax), g.getArea())
            continue
        n = math.floor((ymax - ymin) / H) + 1
        cy = (ymin + ymax) / 2
        for i in range(1, n + 1):
            rp = g.intersection(box(xmin - 10, cy + (i - 1 - n / 2) * H, xmax + 10, cy + (i - n / 2) * H))
            bb, a = _areal(rp)
            if bb is None:
                continue
            if bb[2] - bb[0] <= W:
                out[(row["perimeter_id"], i, 1)] = (bb, a)
                continue
            m = math.floor((bb[2] - bb[0]) / W) + 1
            cx = (bb[0] + bb[2]) / 2
            for j in range(1, m + 1):
                cell = rp.intersection(box(cx + (j - 1 - m / 2) * W, bb[1] - 10, cx + (j - m / 2) * W, bb[3] + 10))
                b2, a2 = _areal(cell)
                if b2 is not None:
                    out[(row["perimeter_id"], i, j)] = (b2, a2)
    return out


def _check(grid_pdf, expected):
    got = {(r.perimeter_id, r.band_row, r.band_col): ((r.xmin, r.ymin, r.xmax, r.ymax), r.area)
           for r in grid_pdf.itertuples()}
    assert set(got) == set(expected)
    for k, (bb, area) in expected.items():
        gb, ga = got[k]
        assert max(abs(u - v) for u, v in zip(bb, gb)) <= 1e-6, k
        assert ga == pytest.approx(area, rel=1e-9, abs=1e-6), k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_national_grid_matches_jts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    grid = region_grid(spark, folder, None).drop("geom").toPandas()
    _check(grid, expected_pieces(spark, region_perimeters(spark, folder, None)))


def test_departement_grid_matches_jts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    layer = accepted(as_perimeters(read_table(spark, folder, "departements"), "insee_dep", "nom_dep"))
    layer = layer.where("perimeter_id < '20'")
    grid = G.sheet_grid(layer, gid=False).drop("geom").toPandas()
    _check(grid, expected_pieces(spark, layer))


def test_measured_and_built_pieces_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["perimeter_id", "num", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area"]
    built = region_grid(spark, folder, None, geometry=True).select(*cols).toPandas().sort_values(cols[:2])
    measured = region_grid(spark, folder, None, geometry=False).select(*cols).toPandas().sort_values(cols[:2])
    assert built[cols[:4]].values.tolist() == measured[cols[:4]].values.tolist()
    assert abs(built[cols[4:8]].values - measured[cols[4:8]].values).max() <= 1e-6
    assert ((built.area.values - measured.area.values) / built.area.values).__abs__().max() <= 1e-9
