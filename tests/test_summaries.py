"""Summaries, extents and export checks on a small made-up atlas whose sheets can be counted by hand."""

import datetime as dt

import pytest

from mapsheets import schema
from mapsheets.operators.assemble import EXPORT_FOLDER
from mapsheets.plans import annotations, files, national, steps
from mapsheets.streaming import incremental
from tests.shapes import as_rows, box

# The default layout's ground step, and half of what its frame shows beyond it on each side.
W, H, RIM = 5425.0, 4078.125, 125.0


def area(columns, rows, x=0.0, y=0.0):
    """A box that takes ``columns`` by ``rows`` sheets."""
    return as_rows([[box(x, y, x + (columns - 0.5) * W, y + (rows - 0.5) * H)]])


@pytest.fixture(scope="module")
def atlas(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("atlas"))
    flat = as_rows([[box(0, 0, 100, 0)]])  # without ground; it fits one sheet as it is
    communes = [("a", "Aville", "14", "28", "E1", area(3, 2)), ("b", "Bville", "14", "28", "E1", area(1, 1)), ("c", None, "61", "28", None, area(2, 3)),
                ("d", "Dville", "61", "11", "E2", area(1, 1, 9e5)), ("e", "Eville", None, None, "E2", area(2, 1)), ("f", "Fville", "14", "28", "E1", None)]
    # f has no shape; g stands twice, so neither of its rows counts
    communes += [("g", "Gville", "14", "28", "E1", area(1, 1))] * 2
    moment = dt.datetime(2026, 10, 1)
    names = [*(f"a_{n}.pdf" for n in (1, 2, 3, 4, 5, 6, 7)), "b_1.pdf", "c_2.pdf", "c_x.pdf", "z_1.pdf"]
    tables = {
        "communes": [(n, *c) for n, c in enumerate(communes)],
        "departements": [("14", "Calvados", "28", area(4, 4)), ("61", None, "28", None), ("99", "Nowhere", "28", flat)],
        "epci": [("E1", "One", "CC", "14", area(3, 3)), ("E2", None, "CC", "61", area(2, 2)), ("E3", "Three", "CC", "61", area(1, 1)), ("E4", "Four", "CC", "61", None)],
        # "fine" has half the step of the default, "same" equals the default at another id, "broken" is not usable
        "map_layouts": [("default", 227.0, 173.125, 10.0, 25000.0), ("same", 227.0, 173.125, 10.0, 25000.0), ("fine", 227.0, 173.125, 10.0, 12500.0),
                        ("coarse", 227.0, 173.125, 10.0, 250000.0), ("broken", 227.0, 173.125, 180.0, 25000.0)],
        "sheet_files": [(EXPORT_FOLDER + n, moment, 1, b"x") for n in names],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_largest_atlases(spark, atlas):
    # ties go to the smaller id
    assert [tuple(r) for r in national.largest_atlases(spark, atlas).orderBy("rank").collect()] == [
        (1, "a", "Aville", "28", 6), (2, "c", None, "28", 6), (3, "e", "Eville", None, 2), (4, "b", "Bville", "28", 1), (5, "d", "Dville", "11", 1)]


def test_best_layout(spark, atlas):
    # the coarse layout shows each area on one sheet; where others do too, the most detailed scale wins, then the smaller id
    assert rows(national.best_layout_per_perimeter(spark, atlas)) == [
        ("a", "coarse", 1), ("b", "fine", 1), ("c", "coarse", 1), ("d", "fine", 1), ("e", "coarse", 1)]


def test_departments_and_bodies_against_their_communes(spark, atlas):
    assert rows(national.departement_sheet_summary(spark, atlas)) == [("14", 2, 7, 16), ("61", 2, 7, 0), ("99", 0, 0, 1)]
    assert rows(national.epci_vs_commune_pages(spark, atlas)) == [("E1", 9, 2, 7), ("E2", 4, 2, 3), ("E3", 1, 0, 0)]


def test_extent_and_fill(spark, atlas):
    got = {r[0]: tuple(r)[1:] for r in annotations.atlas_extent(spark, atlas).collect()}
    assert set(got) == {"a", "b", "c"}
    # the outer sheets are centred on pieces of three quarters of a step, or on the whole area
    assert got["b"] == pytest.approx((1, -W / 4 - RIM, -H / 4 - RIM, 0.75 * W + RIM, 0.75 * H + RIM))
    assert got["a"] == pytest.approx((6, -W / 8 - RIM, -H / 8 - RIM, 2.625 * W + RIM, 1.625 * H + RIM))
    fill = {(r.perimeter_id, r.num): r.fill for r in annotations.sheet_fill_ratio(spark, atlas).collect()}
    assert len(fill) == 13 and fill["b", 1] == pytest.approx(0.25)
    assert [fill["a", n] for n in range(1, 7)] == pytest.approx([0.75 * 0.75, 0.75, 0.75 * 0.75] * 2)


def test_column_pieces(spark, atlas):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in steps.column_pieces(spark, atlas).collect()}
    assert set(got) == {("a", r, c) for r in (1, 2) for c in (1, 2, 3)} | {("c", r, c) for r in (1, 2, 3) for c in (1, 2)}
    assert got["a", 1, 2] == pytest.approx((0.75 * W, 0, 1.75 * W, 0.75 * H, 0.75 * W * H))
    assert got["c", 2, 1] == pytest.approx((0, 0.75 * H, 0.75 * W, 1.75 * H, 0.75 * W * H))


def test_exports_against_expected_sheets(spark, atlas):
    # unnumbered names and areas of no atlas are not this check's business
    assert rows(files.export_reconciliation(spark, atlas)) == sorted(
        [("a_7.pdf", "a", "unexpected"), *((f"c_{n}.pdf", "c", "missing") for n in (1, 3, 4, 5, 6))])
    assert rows(incremental.assembly_readiness(spark, atlas)) == [("a", 6, 6, True), ("b", 1, 1, True), ("c", 6, 1, False)]
