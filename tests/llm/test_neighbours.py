"""Tree search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from mapsheets.llm import neighbours


def true_neighbours(vectors, k):
    """Per query the best k of all other rows, from id to vector."""
    ids = np.array(sorted(vectors))
    all_rows = np.array([vectors[i] for i in ids])
    out = {}
    for i in ids[ids % 20 == 0]:
        scores = (all_rows * vectors[i]).sum(1)
        others = ids != i
        order = np.lexsort((ids[others], -scores[others]))[:k]
        out[int(i)] = [(int(a), float(s)) for a, s in zip(ids[others][order], scores[others][order])]
    return out


def test_recall_against_all_rows(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 24))
    rows = centres[draw.integers(0, 12, 6000)] + draw.normal(size=(6000, 24)) * 0.8
    rows[:2000] = rows[0]  # a third of all rows are copies of one vector
    vectors = dict(enumerate(rows))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, leaf int")
    found = {}
    for r in neighbours.nearest(table.repartition(7), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    want = true_neighbours(vectors, 20)
    assert found.keys() == want.keys()
    hits = 0
    for query, rows in found.items():
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 21))
        assert all(score == (vectors[query] * vectors[i]).sum() for _, i, score in rows)
        assert [(-s, i) for _, i, s in sorted(rows)] == sorted((-s, i) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & {i for i, _ in want[query]})
    assert hits >= 0.9 * 20 * len(want)
    assert [(i, s) for _, i, s in sorted(found[0])] == want[0]  # ties go to the smallest ids


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.nearest(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (None, [0.5, 3.0]),
            (20, [None, 1.0]), (5, [])]
    out = neighbours.nearest(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0).collect()
    each = [(0, 1, 1, 2.0), (0, 2, 0, 1.0), (0, 3, None, 0.5)]
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in out) == sorted(each * 2)
