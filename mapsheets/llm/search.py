"""Exact top-k inner products with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapsheets.llm.common import map_batches, stored

# Queries that are answered together; their vectors and cutoffs are what is broadcast.
ASKED = 8192
# Consecutive components that make up one score list.
SEGMENTS = 4
# Scores that a task holds at once.
CELLS = 1 << 20
# Below every score.
LEAST = -2**63


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``id, vector``: each component x becomes floor(scale * x), packed as 64-bit integers.

    Rows whose vector is null or holds a null, infinite or undefined component are left out, as
    are rows without an id. A finite component that gives 2^62 or more ends the job with an error.
    """
    def rows(ids: list, values: list) -> Iterator[tuple]:
        for i, v in zip(ids, values):
            if v is None or None in v:
                continue
            v = np.array(v, np.float64)
            if np.isfinite(v).all():
                v = np.floor(scale * v)
                if (np.abs(v) >= 2.0**62).any():
                    raise ValueError(f"vector {i} has a component too large to search for: {np.abs(v).max() / scale}")
                yield i, v.astype("<i8").tobytes()

    slim = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
    return map_batches(slim, rows, "id long, vector binary")


def _matrix(vectors: list[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as rows, padded with zeros to the longest of them or ``width``, and to one component at least."""
    width = max([width, 1, *(len(v) // 8 for v in vectors)])
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), "<i8").reshape(-1, width)


def _kind(a: np.ndarray, b: np.ndarray) -> type:
    """The shortest number type that holds every partial sum of a @ b.T exactly; Python's own integers beyond 64 bits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64 if most < 2**62 else object


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores, ties to the first; all columns if fewer."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    edge = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > edge, scores == edge
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= room))[1].reshape(-1, k)


class Asked:
    """A block of queries and the best candidates that one task has found for them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, segments: int, cutoff: np.ndarray | None):
        self.ids, self.vectors, self.k, self.segments, self.cutoff = ids, vectors, k, segments, cutoff
        self.scores = np.full((len(ids), k), LEAST)
        self.found = np.full((len(ids), k), LEAST)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scores a batch of candidates, in slices of at most ``CELLS`` scores."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        asked = np.pad(self.vectors, ((0, 0), (0, max(0, vectors.shape[1] - self.vectors.shape[1]))))
        kind = _kind(asked, vectors)
        edges = [asked.shape[1] * i // self.segments for i in range(self.segments + 1)]
        vectors = vectors.astype(kind)
        for at in range(0, len(asked), max(1, CELLS // len(ids))):
            mine = slice(at, at + max(1, CELLS // len(ids)))
            part = asked[mine].astype(kind)
            lists = [part[:, a:b] @ vectors[:, a:b].T for a, b in zip(edges, edges[1:]) if a < b]
            own = self.ids[mine, None] == ids
            rows, columns, scores = (self._sampled if self.cutoff is None else self._sufficient)(lists, own, mine)
            self._keep(mine.start + rows, ids[columns], scores)

    def _sampled(self, lists: list, own: np.ndarray, mine: slice) -> tuple:
        """Whole scores of the candidates that lead one of the lists."""
        leads = np.sort(np.hstack([_best(x, self.k + 1) for x in lists]), axis=1)  # one may be the query itself
        fresh = np.diff(leads, axis=1, prepend=-1) > 0
        rows, at = np.nonzero(fresh & ~np.take_along_axis(own, leads, 1))
        columns = leads[rows, at]
        return rows, columns, sum(x[rows, columns] for x in lists)

    def _sufficient(self, lists: list, own: np.ndarray, mine: slice) -> tuple:
        """Whole scores of the entries that reach the cutoff's share in one of the lists."""
        share = (self.cutoff[mine] // len(lists))[:, None]
        enough = np.logical_or.reduce([x >= share for x in lists]) & ~own
        some = np.flatnonzero(enough.any(axis=1))
        if not len(some):
            return some, some, some
        whole = np.where(enough[some], sum(x[some] for x in lists), lists[0].dtype.type(LEAST))
        best = _best(whole, self.k)
        rows, at = np.nonzero(np.take_along_axis(enough[some], best, 1))
        columns = best[rows, at]
        return some[rows], columns, whole[rows, columns]

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merges candidates into the k best per query."""
        touched = np.unique(rows)
        kept, at = np.nonzero(self.scores[touched] > LEAST)
        kept = touched[kept]
        all_rows = np.concatenate([kept, rows])
        all_ids = np.concatenate([self.found[touched][self.scores[touched] > LEAST], ids])
        all_scores = np.concatenate([self.scores[touched][self.scores[touched] > LEAST], scores.astype(np.int64)])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        all_rows, all_ids, all_scores = all_rows[order], all_ids[order], all_scores[order]
        nth = np.arange(len(all_rows)) - np.searchsorted(all_rows, all_rows)
        top = nth < self.k
        self.scores[touched] = LEAST
        self.scores[all_rows[top], nth[top]] = all_scores[top]
        self.found[all_rows[top], nth[top]] = all_ids[top]

    def rows(self) -> pa.RecordBatch:
        row, nth = np.nonzero(self.scores > LEAST)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.found[row, nth]), pa.array(self.scores[row, nth])],
            ["query_id", "vec_id", "score"])


def _entries(vectors: DataFrame, *block) -> DataFrame:
    """Runs one phase for a block of queries: up to k candidates per query and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Asked(*block)
        for batch in batches:
            if batch.num_rows:
                asked.meet(batch["id"].to_numpy(), _matrix(batch["vector"].to_pylist(), asked.vectors.shape[1]))
        yield asked.rows()

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, segments: int = SEGMENTS) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` and ``vector`` as :func:`integer_vectors` makes them. Every row of
    ``vectors`` is a candidate but those with the query's own id; ties go to the smaller id. A
    shorter vector counts as padded with zeros. A query id that occurs twice is asked once.

    A score is the sum over ``segments`` stretches of the components, and each stretch has its
    own score list. First, every task takes the leaders of each of its lists and works out
    their whole scores; the k-th best of these over all tasks is a cutoff that k candidates
    reach. The cutoffs are broadcast. A vector that reaches one has, in at least one stretch,
    the cutoff's uniform share, so every task collects the entries above that share and
    resolves just those exactly. Only a task's own k best can matter, which bounds what it
    passes on, however many candidates tie.

    Queries are answered in blocks of ``ASKED``, so what is broadcast stays bounded.
    """
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector")).toLocalIterator()
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = []
    while block := list(islice(asked, ASKED)):
        ids, wanted = np.array([r.id for r in block]), _matrix([r.vector for r in block])
        sampled = _entries(vectors, ids, wanted, k, segments, None).withColumn("nth", nth).where(F.col("nth") == k)
        reached = {r.query_id: r.score for r in sampled.collect()}
        cutoff = np.array([reached.get(i, LEAST) for i in ids.tolist()], np.int64)
        entries = _entries(vectors, ids, wanted, k, segments, cutoff)
        found.append(stored(entries.withColumn("rank", nth).where(F.col("rank") <= k)
                            .select("query_id", "rank", "vec_id", "score")))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, found)
