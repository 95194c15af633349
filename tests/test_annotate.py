import struct
import unicodedata

import pytest

from mapsheets.layout import DEFAULT
from mapsheets.operators import annotate as A
from mapsheets.operators import grid as G
from tests.shapes import CASES, as_rows
from tests.test_grid import SCHEMA


@pytest.fixture(scope="module")
def sheets(spark):
    rows = [("00013", "Vire", as_rows(CASES["fifteen"][0])), ("07041", None, as_rows(CASES["small"][0]))]
    return G.sheet_grid(spark.createDataFrame(rows, SCHEMA), DEFAULT, keep=("name",), gid=False, counts=True)


def test_labels_and_file_names(sheets):
    df = A.with_label(sheets.withColumnRenamed("name", "title"))
    got = {(r["perimeter_id"], r["num"]): (r["label"], r["file_name"]) for r in df.collect()}
    assert got[("00013", 1)] == ("Vire (1/15)", "00013_1.pdf")
    assert got[("00013", 12)] == ("Vire (12/15)", "00013_12.pdf")
    assert got[("07041", 1)] == (None, "07041_1.pdf")


def test_footprint_is_frame_centred_on_piece(sheets):
    r = A.with_footprint(sheets.where("perimeter_id = '07041'"), DEFAULT, ring=True).first()
    assert (r["fxmin"], r["fymin"], r["fxmax"], r["fymax"]) == (-1337.5, -1164.0625, 4337.5, 3164.0625)
    ring = [(p["x"], p["y"]) for p in r["footprint"]]
    assert ring == [(-1337.5, -1164.0625), (-1337.5, 3164.0625), (4337.5, 3164.0625), (4337.5, -1164.0625),
                    (-1337.5, -1164.0625)]


def test_wkb_layout(sheets):
    r = A.with_footprint(sheets.where("perimeter_id = '07041'"), DEFAULT).select(A.box_wkb().alias("w")).first()
    w = bytes(r["w"])
    assert len(w) == 93
    assert struct.unpack("<bIII", w[:13]) == (1, 3, 1, 5)
    pts = struct.unpack("<10d", w[13:])
    assert pts[:4] == (-1337.5, -1164.0625, -1337.5, 3164.0625)


def test_locator_has_n_squared_rows(sheets):
    loc = A.locator(sheets, DEFAULT)
    assert loc.where("perimeter_id = '00013'").count() == 225
    assert loc.where("is_current").count() == sheets.count()


def test_ambiguous_titles_normalise_form_and_spaces(spark):
    # made-up names: the same title in composed and decomposed form, one with spaces, one in capitals
    composed = "Saint-Étienne"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [("a", composed), ("b", decomposed), ("c", "  " + composed + " "), ("d", composed.upper()), ("e", None)]
    df = spark.createDataFrame(rows, "perimeter_id string, title string")
    got = [tuple(r) for r in A.ambiguous_titles(df).collect()]
    assert got == [(composed, 3, ["a", "b", "c"])]


def test_work_orders_hold_what_the_single_jobs_give(sheets):
    titled = sheets.withColumnRenamed("name", "title")
    orders = {r.perimeter_id: r for r in A.work_orders(titled, "Atlas").collect()}
    footprints = {(r.perimeter_id, r.num): (r.fxmin, r.fymin, r.fxmax, r.fymax) for r in A.with_footprint(sheets).collect()}
    beside = {}
    for r in A.neighbours(sheets).collect():
        beside.setdefault((r.perimeter_id, r.num, r.side), []).append(r.neighbour_num)
    assert {k: len(r.sheets) for k, r in orders.items()} == {"00013": 15, "07041": 1}
    for area, order in orders.items():
        assert order.document_name == area + "Atlas.pdf" and [s.num for s in order.sheets] == list(range(1, order.sheet_count + 1))
        own = [footprints[area, s.num] for s in order.sheets]
        assert [(s.fxmin, s.fymin, s.fxmax, s.fymax) for s in order.sheets] == own
        lows, highs = zip(*((f[:2], f[2:]) for f in own))
        assert (order.exmin, order.eymin) == tuple(map(min, zip(*lows))) and (order.exmax, order.eymax) == tuple(map(max, zip(*highs)))
        for s in order.sheets:
            for side in ("north", "south", "east", "west"):
                assert getattr(s, side) == sorted(beside.get((area, s.num, side), []))
    assert orders["07041"].title is None and orders["07041"].sheets[0].label is None
