"""Hand-made shapes for the grid tests, with the sheets the cutting rule gives them."""

import numpy as np


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def ring(*pts):
    pts = [list(p) for p in pts]
    return pts + [pts[0]]


# name -> (multipolygon as nested lists, expected (band_row, band_col) cells in num order, total area)
CASES = {
    "small": ([[box(0, 0, 3000, 2000)]], [(1, 1)], 6e6),
    "exact_fit": ([[box(0, 0, 5425, 4078.125)]], [(1, 1)], 5425 * 4078.125),
    "wide": ([[box(0, 0, 12000, 3000)]], [(1, 1), (1, 2), (1, 3)], 36e6),
    "tall": ([[box(0, 0, 3000, 9000)]], [(1, 1), (2, 1), (3, 1)], 27e6),
    "both": ([[box(0, 0, 12000, 9000)]], [(r, c) for r in (1, 2, 3) for c in (1, 2, 3)], 108e6),
    "exact_two_wide": ([[box(0, 0, 10850, 3000)]], [(1, 1), (1, 2), (1, 3)], 32.55e6),
    "exact_one_high": ([[box(0, 0, 6000, 4078.125)]], [(1, 1), (1, 2), (2, 1), (2, 2)], 6000 * 4078.125),
    "l_shape": ([[ring((0, 0), (12000, 0), (12000, 2000), (2000, 2000), (2000, 9000), (0, 9000))]],
                [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)], 38e6),
    "u_shape": ([[ring((0, 0), (12000, 0), (12000, 9000), (10000, 9000), (10000, 2000), (2000, 2000),
                       (2000, 9000), (0, 9000))]],
                [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 3)], 52e6),
    "donut": ([[box(0, 0, 12000, 9000), box(2000, 2000, 10000, 7000)[::-1]]],
              [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3)], 68e6),
    "islands": ([[box(0, 0, 1000, 1000)], [box(11000, 8000, 12000, 9000)]], [(1, 1), (3, 1)], 2e6),
    "two_prongs": ([[ring((0, 0), (5000, 0), (5000, 6000), (4000, 6000), (4000, 2000), (1000, 2000),
                          (1000, 6000), (0, 6000))]], [(1, 1), (2, 1)], 18e6),
    "edge_contact": ([[ring((0, 0), (12000, 0), (12000, 3000), (2000, 3000), (2000, 6000), (0, 6000))]],
                     [(1, 1), (1, 2), (1, 3), (2, 1)], 42e6),
    "triangle": ([[ring((0, 0), (12000, 0), (0, 9000))]],
                 [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)], 54e6),
    "fifteen": ([[box(0, 0, 12000, 18000)]], [(r, c) for r in range(1, 6) for c in (1, 2, 3)], 216e6),
}


def shifted(mp, dx=500000.0, dy=6900000.0):
    return [[[[x + dx, y + dy] for x, y in r] for r in poly] for poly in mp]


def reversed_rings(mp):
    return [[r[::-1] for r in poly] for poly in mp]


def as_arrays(mp):
    return [[np.asarray(r, dtype=float) for r in poly] for poly in mp]


def as_rows(mp):
    return [[[{"x": float(x), "y": float(y)} for x, y in r] for r in poly] for poly in mp]
