"""Finds nearest neighbours by inner product with a k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapsheets.llm.common import is_finite, matrix, stored
from mapsheets.session import ship_code

# The tree is fitted on a sample of at most so many components (65,536 vectors of 64).
SAMPLE = 2**22
BRANCHES = 16
# Sampled vectors below which a node is not split.
LEAST = 32
# Queries whose true neighbours tell how many leaves must be visited.
CALIBRATED = 256
RECALL = 0.95
# Components in one block of vectors.
BLOCK = 2**18


@dataclass
class Tree:
    """Nodes of a hierarchical k-means tree: children of node i are ``first[i]`` to ``last[i] - 1``."""

    centres: np.ndarray
    spread: np.ndarray  # root mean square distance of a node's vectors from its centre
    first: np.ndarray
    last: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at each level."""
        at, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.last[node] == self.first[node]:
                at[rows] = node
                continue
            child = _closest(vectors[rows], self.centres[self.first[node]:self.last[node]])
            todo += [(self.first[node] + c, rows[child == c]) for c in np.unique(child)]
        return at

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, all leaves in the order of a best-bin-first search.

        A priority queue holds the open nodes; the next one is that with the highest inner
        product to be hoped for: the centre's, and the query's length times the node's spread.
        """
        hoped = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.spread
        first, last = self.first.tolist(), self.last.tolist()

        def one(hope: np.ndarray) -> Iterator[int]:
            hope, queue = (-hope).tolist(), [(0.0, 0)]
            while queue:
                _, node = heapq.heappop(queue)
                if first[node] == last[node]:
                    yield node
                for child in range(first[node], last[node]):
                    heapq.heappush(queue, (hope[child], child))

        return map(one, hoped)


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * (vectors @ centres.T)).argmin(1)


def grow(vectors: np.ndarray, least: int = LEAST, branches: int = BRANCHES, rounds: int = 10) -> Tree:
    """A tree whose nodes are split by k-means until they hold fewer than ``2 * least`` vectors or equal ones only."""
    draw = np.random.default_rng(0)
    groups, centres, first, last = [vectors], [vectors.mean(0)], [], []
    for node in range(2**62):
        if node == len(groups):
            break
        own, parts = groups[node], []
        if len(own) >= 2 * least:
            k = min(branches, len(own) // least)
            means = own[draw.choice(len(own), k, replace=False)]
            for _ in range(rounds):
                near = _closest(own, means)
                used = np.unique(near)
                means = np.array([own[near == c].mean(0) for c in used])
            near = _closest(own, means)
            parts = [own[near == c] for c in np.unique(near)]
        if len(parts) < 2:
            parts = []
        first.append(len(groups))
        groups += parts
        centres += [p.mean(0) for p in parts]
        last.append(len(groups))
    spread = [np.sqrt(((g - c) ** 2).sum(1).mean()) for g, c in zip(groups, centres)]
    return Tree(np.array(centres), np.array(spread), np.array(first), np.array(last))


def best(queries: np.ndarray, of: np.ndarray, vectors: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query (its number, the vectors' numbers and their scores): the best ``k``, ties to the earlier vector.

    A matrix product finds candidates. Their scores are then summed in one fixed order, so that
    equal vectors have equal scores wherever they lie.
    """
    rough = queries @ vectors.T
    rough[of[:, None] == rows] = -np.inf  # a query's own row
    for i, line in enumerate(rough):
        limit = -np.inf if len(line) <= k else np.partition(line, len(line) - k)[-k]
        slack = 1e-12 * np.abs(queries[i]).sum() * np.abs(vectors).max(initial=0)
        near = np.flatnonzero((line >= limit - slack) & (of[i] != rows))
        scores = (queries[i] * vectors[near]).sum(1)
        first = np.argsort(-scores, kind="stable")[:k]
        yield i, near[first], scores[first]


def nearest(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds, itself excepted.

    Returns ``query_id, rank, id, score``, nearest first, ties to the smaller id. Scores are
    exact, in double precision. The search is approximate: queries visit as many leaves of the
    tree as ``CALIBRATED`` of them needed to find the share ``recall`` of their true neighbours
    among all rows, and go on until they have seen ``k`` candidates.

    Vectors that are null or zero or hold null or non-finite components take no part. Shorter
    vectors count as filled up with zeros. Repeated rows and ids are rows of their own. The tree
    is fitted on a bounded sample (``SAMPLE``), but every row is indexed. Rows of a leaf are
    stored in blocks of bounded size, so a leaf that holds much of the table is no single task.
    """
    spark = df.sparkSession
    ship_code(spark)
    usable = is_finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = stored(df.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    id_type = rows.schema["id"].dataType.simpleString()
    if not size.n:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score double")
    width, per_block = size.width, max(1, BLOCK // size.width)
    sampled = min(size.n, max(1, SAMPLE // width))
    # few leaves, as each query is sent to all that it visits: about the cube root of the table's size
    least = max(LEAST, int(sampled / size.n ** (1 / 3)))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = grow(np.concatenate([matrix(b["vector"], width) for b in batches]), least)
        yield pa.RecordBatch.from_pydict({"centre": list(tree.centres), "spread": tree.spread, "first": tree.first, "last": tree.last})

    nodes = rows.select("vector", F.xxhash64("row").alias("draw"), "row").orderBy("draw", "row").limit(sampled).select("vector") \
        .mapInArrow(fit, "centre array<double>, spread double, first long, last long").toArrow()
    tree = Tree(matrix(nodes["centre"].combine_chunks(), width), *(nodes[c].to_numpy() for c in ("spread", "first", "last")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("leaf", pa.array(tree.leaves(matrix(b["vector"], width))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = b["leaf"].to_numpy()
            for run in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
                for at in range(0, len(run), per_block):
                    some = b.slice(run[at] if len(run) else 0, min(per_block, len(run) - at))
                    if some.num_rows:
                        yield _packed(leaf[run[at]], some, width)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_leaves = rows.select("row", "id", "vector").mapInArrow(place, f"row long, id {id_type}, vector array<double>, leaf long")
    block = f"leaf long, rows array<long>, ids array<{id_type}>, vectors binary"
    # no task gets less than a block, so that small tables aren't split into crumbs
    ranged = in_leaves.repartitionByRange(partitions, "leaf", "row").coalesce(min(partitions, -(-size.n // per_block)))
    blocks = stored(ranged.sortWithinPartitions("leaf", "row").mapInArrow(pack, block))
    held = {r.leaf: r.n for r in blocks.groupBy("leaf").agg(F.sum(F.size("rows")).alias("n")).collect()}
    queries = rows.where("asks").select("row", "id", "vector")

    # true neighbours of some queries, from all rows, and how many leaves it takes to find them
    known = queries.orderBy(F.xxhash64("row", F.lit(1)), "row").limit(CALIBRATED).toArrow()
    if not len(known):
        return spark.createDataFrame([], f"query_id {id_type}, rank int, id {id_type}, score double")
    asked, of = matrix(known["vector"].combine_chunks(), width), known["row"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, home = np.full((len(of), k), -np.inf), np.zeros((len(of), k), np.int64)
        for b in batches:
            for leaf, numbers, data in zip(*(b[c] for c in ("leaf", "rows", "vectors"))):
                scores = asked @ np.frombuffer(data.as_py()).reshape(-1, width).T
                scores[of[:, None] == numbers.values.to_numpy()] = -np.inf
                top, home = np.hstack([top, scores]), np.hstack([home, np.full(scores.shape, leaf.as_py())])
                high = np.argpartition(-top, k - 1)[:, :k]
                top, home = np.take_along_axis(top, high, 1), np.take_along_axis(home, high, 1)
        query, place = np.nonzero(top > -np.inf)
        yield pa.RecordBatch.from_pydict({"query": query, "leaf": home[query, place], "score": top[query, place]})

    near = blocks.mapInArrow(compare, "query long, leaf long, score double").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))).where(F.col("rank") <= k)
    place_of = [{leaf: i for i, leaf in enumerate(order)} for order in tree.visits(asked)]
    needed = np.sort([place_of[r.query][r.leaf] for r in near.collect()])
    visited = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            going: dict[int, list[int]] = {}
            for i, order in enumerate(tree.visits(matrix(b["vector"], width))):
                seen = 0
                for n, leaf in enumerate(order):
                    if n >= visited and seen > k:
                        break
                    if leaf in held:
                        going.setdefault(leaf, []).append(i)
                        seen += held[leaf]
            for leaf, some in going.items():
                for at in range(0, len(some), per_block):
                    yield _packed(leaf, b.take(pa.array(some[at:at + per_block])), width)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a leaf's small blocks, which came from many tasks, meet the same queries one after the other
        asked, waiting, size = None, [], 0
        for *questions, numbers, ids, data in (row for b in batches for row in zip(*b.columns)):
            if waiting and (size >= per_block or not questions[0].values.equals(asked[0].values)):
                yield _scores(*asked, waiting, k)
                waiting, size = [], 0
            asked = questions
            waiting.append((numbers.values, ids.values, np.frombuffer(data.as_py()).reshape(-1, width)))
            size += len(numbers.values)
        if waiting:
            yield _scores(*asked, waiting, k)

    going = queries.mapInArrow(ask, block).select("leaf", F.col("rows").alias("asking"), F.col("ids").alias("asking_ids"),
                                                  F.col("vectors").alias("questions"))
    pairs = going.join(blocks, "leaf").select("asking", "asking_ids", "questions", "rows", "ids", "vectors")
    found = pairs.mapInArrow(answer, f"query long, query_id {id_type}, row long, id {id_type}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last(), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _packed(leaf: int, some: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Vectors of one leaf as a single row."""
    ends = pa.array([0, some.num_rows], pa.int32())
    return pa.RecordBatch.from_pydict({
        "leaf": pa.array([leaf], pa.int64()), "rows": pa.ListArray.from_arrays(ends, some["row"]),
        "ids": pa.ListArray.from_arrays(ends, some["id"]), "vectors": [matrix(some["vector"], width).tobytes()]})


def _scores(asking: pa.Scalar, names: pa.Scalar, questions: pa.Scalar, blocks: list[tuple], k: int) -> pa.RecordBatch:
    """The best rows of some blocks for each of some queries."""
    rows, ids = (pa.concat_arrays(some) for some in list(zip(*blocks))[:2])
    order = pc.sort_indices(pa.table({"id": ids, "row": rows}), [("id", "ascending"), ("row", "ascending")], null_placement="at_end")
    vectors = np.concatenate([data for *_, data in blocks])[order.to_numpy()]
    rows, ids, of = rows.take(order).to_numpy(), ids.take(order), asking.values.to_numpy()
    hits = list(best(np.frombuffer(questions.as_py()).reshape(len(of), -1), of, vectors, rows, k))
    query = np.repeat([i for i, _, _ in hits], [len(near) for _, near, _ in hits]).astype(np.int64)
    near = np.concatenate([near for _, near, _ in hits]).astype(np.int64)
    return pa.RecordBatch.from_pydict({"query": of[query], "query_id": names.values.take(pa.array(query)), "row": rows[near],
                                       "id": ids.take(pa.array(near)), "score": np.concatenate([s for _, _, s in hits])})
