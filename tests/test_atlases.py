import numpy as np
import pytest
from pyspark.sql import functions as F

from mapsheets.layout import DEFAULT
from mapsheets.operators.wkb import from_wkb, multipolygon_bytes, polygon_bytes, read_polygons, to_wkb
from mapsheets.plans import annotations, atlases, files, grids, national, steps
from mapsheets.schema import COMMUNES, GEOM
from mapsheets.sources.tables import read_table
from tests.shapes import CASES, as_rows, box, shifted


def pairs_by_definition(spark, folder):
    """Neighbours from the row pieces' own boxes and column counts, every pair of an area compared."""
    rows = {(r.perimeter_id, r.band_row): ((r.xmin + r.xmax) / 2, r.n_cols)
            for r in steps.row_pieces(spark, folder).collect()}
    areas = {}
    for s in grids.region_grid(spark, folder).collect():
        if (s.perimeter_id, s.band_row) in rows:
            centre, n = rows[s.perimeter_id, s.band_row]
            areas.setdefault(s.perimeter_id, []).append((s.num, s.band_row, centre + (s.band_col - 1 - n / 2) * DEFAULT.step_w))
    found = set()
    for area, sheets in areas.items():
        for a, row, x in sheets:
            for b, other_row, other_x in sheets:
                if row == other_row and abs(abs(x - other_x) - DEFAULT.step_w) < 1e-3:
                    found.add((area, a, b, "east" if other_x > x else "west"))
                elif abs(row - other_row) == 1 and DEFAULT.step_w - abs(x - other_x) > 1e-3:
                    found.add((area, a, b, "north" if other_row > row else "south"))
    return found


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_neighbours_match_every_pair_compared(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = [tuple(r) for r in annotations.sheet_neighbours(spark, folder).collect()]
    assert len(rows) == len(set(rows)) > 50
    assert set(rows) == pairs_by_definition(spark, folder)


def clipped_area(ring, low, high):
    """Area of a ring inside a box, by clipping it to one side after the other."""
    points = [tuple(p) for p in ring[:-1]]
    for axis, limit, sign in ((0, low[0], 1), (0, high[0], -1), (1, low[1], 1), (1, high[1], -1)):
        kept = []
        for p, q in zip(points, points[1:] + points[:1]):
            inside, next_inside = sign * (p[axis] - limit) >= 0, sign * (q[axis] - limit) >= 0
            if inside:
                kept.append(p)
            if inside != next_inside:
                t = (limit - p[axis]) / (q[axis] - p[axis])
                kept.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        points = kept
    if not points:
        return 0.0
    x, y = (np.array(points) - low).T
    return abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2


def test_place_index_lists_the_sheets_that_show_a_commune(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    sheets = {}
    for s in grids.departement_sheet_grid(spark, folder).select("perimeter_id", "num", "xmin", "ymin", "xmax", "ymax").collect():
        centre = np.array([(s.xmin + s.xmax) / 2, (s.ymin + s.ymax) / 2])
        half = np.array([DEFAULT.foot_w, DEFAULT.foot_h]) / 2
        sheets.setdefault(s.perimeter_id, []).append((s.num, centre - half, centre + half))
    shapes = {r.insee_com: r.geom for r in read_table(spark, folder, "communes").collect()}
    index = atlases.atlas_place_index(spark, folder).collect()
    assert len(index) == grids.region_perimeters(spark, folder, None).count()
    for row in index:
        expected = []
        for num, low, high in sheets[row.insee_dep]:
            parts = [[clipped_area(r, low, high) for r in polygon] for polygon in shapes[row.perimeter_id]]
            if sum(p[0] - sum(p[1:]) for p in parts) > 1e-3:
                expected.append(num)
        assert row.sheets == sorted(expected), row.perimeter_id


def test_binary_shapes_in_either_order_come_back(spark):
    shapes = [as_rows(shifted(case[0])) for case in CASES.values()] + [None, []]
    df = spark.createDataFrame(list(enumerate(shapes)), f"id int, geom {GEOM.simpleString()}")
    back = df.withColumn("wkb", to_wkb("geom")).withColumn("back", from_wkb("wkb"))
    assert back.where(~F.col("geom").eqNullSafe(F.col("back"))).count() == 0
    rings = [np.array(r) for r in CASES["donut"][0][0]]
    for data in (polygon_bytes(rings, ">"), multipolygon_bytes([rings], ">"), multipolygon_bytes([rings])):
        assert [[r.tolist() for r in p] for p in read_polygons(data)] == [[r[:-1].tolist() for r in rings]]


def test_update_plan_lists_only_real_changes(spark):
    hole = box(500, 500, 900, 900)
    square, wide = box(0, 0, 3000, 3000), box(0, 0, 12000, 3000)
    # the same square: other start, other direction, one more vertex
    redrawn = [[3000, 0], [0, 0], [0, 1000], [0, 3000], [3000, 3000], [3000, 0]]
    old = {"same1": ("A", [[square]]), "named": ("B", [[square]]), "holes": ("C", [[square, hole]]), "gone1": ("D", [[wide]]),
           "less1": ("E", [[wide]]), "null1": (None, [[square]]), "moved": ("F", [[square, hole]])}
    new = {"same1": ("A", [[redrawn]]), "named": ("B2", [[square]]), "holes": ("C", [[square]]), "fresh": ("G", [[square]]),
           "less1": ("E", [[square]]), "null1": (None, [[redrawn]]),
           "moved": ("F", [[square, [[x + 1000, y] for x, y in hole]]])}

    def edition(areas):
        return spark.createDataFrame([(i, code, name, "01", "28", None, as_rows(shape))
                                      for i, (code, (name, shape)) in enumerate(areas.items())], COMMUNES)

    plan = {(r.perimeter_id, r.num): r.action for r in atlases.boundary_update_plan(edition(old), edition(new)).collect()}
    assert plan == {("named", 1): "export", ("holes", 1): "export", ("moved", 1): "export", ("fresh", 1): "export",
                    ("gone1", 1): "delete", ("gone1", 2): "delete", ("gone1", 3): "delete",
                    ("less1", 1): "export", ("less1", 2): "delete", ("less1", 3): "delete"}


def test_atlases_of_other_layers_and_layouts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    default = atlases.Atlas("plain", "communes", "insee_com", "nom_com", "insee_reg = '28'")
    unknown = atlases.Atlas("unknown", "epci", "siren_epci", "nom_epci", layout_id="no such layout")
    made = atlases.custom_atlases(spark, folder, (default, unknown))
    columns = ["perimeter_id", "num", "sheet_count", "title", "file_name", "fxmin", "fymax"]
    expected = annotations.annotated_sheets(spark, folder).select(columns)
    assert sorted(map(str, made.select(columns).collect())) == sorted(map(str, expected.collect()))
    assert {r.atlas for r in made.select("atlas").collect()} == {"plain"}


def test_grid_sizes_agree_with_layout_totals(spark, data_dir):
    folder = f"{data_dir}/odd"
    sizes = national.layout_region_grid_sizes(spark, folder).collect()
    totals = {(r.layout_id, r.insee_reg): r.n_sheets for r in national.layout_sheet_totals(spark, folder).collect()}
    assert {(r.layout_id, r.insee_reg): r.n_sheets for r in sizes if r.layer == "communes"} == totals
    assert any(r.n_without for r in sizes) and all((r.n_sheets == 0) == (r.max_sheets == 0) for r in sizes)


def test_merges_a_real_folder(spark, tmp_path):
    contents = {"14027_10.pdf": b"ten", "14027_2.pdf": b"two", "14027_x.pdf": b"", "_1.pdf": b"low", ".14027_3.pdf": b"no",
                "14027_4.PDF": b"no", "notes.txt": b"no", "output/14027ZNS.pdf": b"old", "output/kept.pdf": b"kept"}
    (tmp_path / "output").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = {r.group_key: r for r in files.export_folder_merge(spark, str(tmp_path), "ZNS", 5).collect()}
    assert rows["14027"].files == ["14027_2.pdf", "14027_10.pdf", "14027_x.pdf"] and rows["14027"].total_bytes == 6
    assert rows["_1.pd"].output_name == "_1.pdZNS.pdf" and len(rows) == 2
    assert {p.name: p.read_bytes() for p in (tmp_path / "output").iterdir()} == {
        "14027ZNS.pdf": b"twoten", "_1.pdZNS.pdf": b"low", "kept.pdf": b"kept"}


def test_an_empty_folder_merges_nothing(spark, tmp_path):
    assert files.export_folder_merge(spark, str(tmp_path)).count() == 0
