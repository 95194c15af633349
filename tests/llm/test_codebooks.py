"""Vector codes against Lloyd's rounds in plain Python."""

import random

import numpy as np
import pytest

from mapsheets.llm import codebooks


def brute_force(rows):
    """The codes and errors of (id, vector) rows of one width, and the codebooks, by plain loops."""
    rows = sorted((i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // 4
    books, codes = [], {i: ["", 0] for i, _ in rows}
    for at in range(0, 4 * width, width):
        parts = [(i, v[at:at + width]) for i, v in rows]
        book = [p for _, p in parts[:256]]

        def nearest(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, entry)), k) for k, entry in enumerate(book))

        for _ in range(4):
            of = [nearest(p)[1] for _, p in parts]
            for k in set(of):
                own = [p for (_, p), entry in zip(parts, of) if entry == k]
                book[k] = [sum(c) // len(own) for c in zip(*own)]
        for i, p in parts:
            far, k = nearest(p)
            codes[i] = [codes[i][0] + f"{k:02x}", codes[i][1] + far]
        books.append(book)
    return {i: tuple(c) for i, c in codes.items()}, books


def test_codes_equal_plain_rounds(spark):
    draw = random.Random(3)
    hot = [draw.gauss(0, 1) for _ in range(8)]
    rows = [(i, hot if i % 3 == 0 else [draw.gauss(0, 1) for _ in range(8)]) for i in range(900)]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, None if i % 5 == 0 else i % 4, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, label int, code string")
    out, books = codebooks.compress(table.repartition(5))
    want, want_books = brute_force(rows)
    assert {r.id: (r.code, r.error) for r in out.collect()} == want
    assert books.tolist() == want_books
    assert codebooks.digest(books) == codebooks.digest(np.array(want_books))


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none, books = codebooks.compress(spark.createDataFrame([], schema))
    assert none.count() == 0 and books.shape[1] == 0
    # repeated rows, a null id, an empty and a short vector
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [5.0] * 5, None), (2, [], 1)]
    out, _ = codebooks.compress(spark.createDataFrame(rows, schema))
    assert sorted((r.id or 0, r.error) for r in out.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    with pytest.raises(ValueError, match="too large"):
        codebooks.compress(spark.createDataFrame([(1, [3e38], 1)], schema))


def test_large_components_keep_exact_distances():
    parts = np.array([[2**29, -2**29], [2**29 - 1, 3]])
    best, far = codebooks.nearest(parts, np.array([[2**29, 3], [0, 0]]))
    assert best.tolist() == [0, 0] and far.tolist() == [(2**29 + 3) ** 2, 1]
