import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapsheets.functions.clip import prepare, ring_area2, split_bands, stats
from tests.shapes import CASES, as_arrays, reversed_rings, shifted

W, H = 5425.0, 4078.125


def grid(mp):
    """The cutting rule on plain arrays: (row, col) -> (bbox, area, polygons)."""
    polys = prepare(as_arrays(mp))
    xmin, ymin, xmax, ymax, area = stats(polys)
    if xmax - xmin <= W and ymax - ymin <= H:
        return {(1, 1): ((xmin, ymin, xmax, ymax), area, polys)}
    n = math.floor((ymax - ymin) / H) + 1
    cy = (ymin + ymax) / 2
    out = {}
    for i, piece in split_bands(polys, 1, [cy + (k - n / 2) * H for k in range(n + 1)]):
        b = stats(piece)
        if b[2] - b[0] <= W:
            out[(i, 1)] = (b[:4], b[4], piece)
            continue
        m = math.floor((b[2] - b[0]) / W) + 1
        cx = (b[0] + b[2]) / 2
        for j, cell in split_bands(piece, 0, [cx + (k - m / 2) * W for k in range(m + 1)]):
            s = stats(cell)
            out[(i, j)] = (s[:4], s[4], cell)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("variant", ["plain", "shifted", "reversed"])
def test_hand_cases(name, variant):
    mp, cells, area = CASES[name]
    if variant == "shifted":
        mp = shifted(mp)
    elif variant == "reversed":
        mp = reversed_rings(mp)
    got = grid(mp)
    assert sorted(got) == cells
    assert sum(v[1] for v in got.values()) == pytest.approx(area, rel=1e-12)


def test_cut_positions():
    assert [b[0][2] for k, b in sorted(grid(CASES["wide"][0]).items())][:2] == [3287.5, 8712.5]
    assert [b[0][3] for k, b in sorted(grid(CASES["tall"][0]).items())][:2] == [2460.9375, 6539.0625]
    cells = grid(CASES["u_shape"][0])
    assert cells[(2, 1)][0] == (0.0, 2460.9375, 2000.0, 6539.0625)
    tri = grid(CASES["triangle"][0])
    assert tri[(2, 1)][0][2] == 4359.375


def test_pieces_stay_separate():
    cells = grid(CASES["two_prongs"][0])
    assert len(cells[(2, 1)][2]) == 2
    assert cells[(2, 1)][1] == pytest.approx(6e6)


def test_no_line_residue():
    cells = grid(CASES["edge_contact"][0])
    assert cells[(2, 1)][0] == (0.0, 3000.0, 2000.0, 6000.0)


def test_orientation_and_repeats_are_normalised():
    # a clockwise shell with a repeated vertex and an unclosed ring
    polys = prepare([[np.array([[0, 0], [0, 10], [0, 10], [10, 10], [10, 0]], float)]])
    assert len(polys[0][0]) == 4
    assert ring_area2(polys[0][0]) == 200.0


def test_touching_vertex_keeps_both_sides():
    # an M shape whose notch touches the cut line at one point
    m = [np.array([[-2, -1], [2, -1], [2, 2], [0, 0], [-2, 2]], float)]
    above = next((p for _, p in split_bands(prepare([m]), 1, [0.0, 1e9])), [])
    assert len(above) == 2
    assert sum(ring_area2(p[0]) for p in above) / 2 == pytest.approx(4.0)


@st.composite
def star(draw):
    """A star-shaped polygon around a random centre with random radii."""
    n = draw(st.integers(5, 40))
    cx = draw(st.floats(-1e6, 1e6))
    cy = draw(st.floats(6e6, 7e6))
    radii = draw(st.lists(st.floats(100, 20000), min_size=n, max_size=n))
    angles = np.linspace(0, 2 * np.pi, n, endpoint=False)
    pts = np.column_stack([cx + np.array(radii) * np.cos(angles), cy + np.array(radii) * np.sin(angles)])
    return [[pts]]


@settings(max_examples=60, deadline=None)
@given(star())
def test_cut_conserves_area_and_fits(mp):
    polys = prepare(mp)
    total = stats(polys)[4]
    cells = grid(mp)
    assert sum(v[1] for v in cells.values()) == pytest.approx(total, rel=1e-9)
    for (bbox, area, _) in cells.values():
        assert area > 0
        assert bbox[2] - bbox[0] <= W * (1 + 1e-12)
        assert bbox[3] - bbox[1] <= H * (1 + 1e-12)


@pytest.mark.parametrize("first", range(3))
def test_hole_touching_its_shell_is_kept(first):
    # two prongs joined below the cut; the hole in the right one touches the shell at a vertex
    shell = [(0, 0), (5000, 0), (5000, 6000), (3000, 6000), (3000, 2000), (1000, 2000), (1000, 6000), (0, 6000)]
    hole = [(5000, 4000), (4000, 3500), (4000, 4500)]
    hole = hole[first:] + hole[:first]
    polys = prepare([[np.array(shell + shell[:1], float), np.array(hole + hole[:1], float)]])
    pieces = dict(split_bands(polys, 1, [0, 3000, 6000]))
    assert sum(stats(p)[4] for p in pieces.values()) == pytest.approx(stats(polys)[4])
    assert stats(pieces[2])[4] == 9e6 - 5e5
