"""Compresses vectors to one byte a part: codebooks fitted by Lloyd's rounds over resident members.

The parts of all vectors are dealt out by (position, entry, salt). The task that holds some
members adds them up where they lie, and only members whose nearest entry changes move to
another partition in the next shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import is_finite, matrix, stored
from mapsheets.session import ship_code

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
# Homes that share the members of one entry, so that a popular entry is no single task.
SALTS = 64
# Members that are handled at once.
BLOCK = 4096

# Members of one position, as arrays of their row numbers, their entries and their components.
Members = tuple[np.ndarray, np.ndarray, np.ndarray]
Keyed = tuple[int, tuple[int, Members]]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the lower index, and its exact squared distance."""
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # floats hold these whole numbers exactly up to 2^53, and multiply matrices faster
    kind = np.float64 if 4 * parts.shape[1] * most**2 < 2**53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    beyond = (c * c).sum(1) - 2 * (x @ c.T)  # the distance less the part's own square
    best = beyond.argmin(1)
    return best, (beyond[np.arange(len(x)), best] + (x * x).sum(1)).astype(np.int64)


def _home(number: int) -> int:
    return number


def _split(position: int, members: Members, homes: int) -> Iterator[Keyed]:
    """Members by the partition that is home to their entry."""
    rows, entries, parts = members
    home = ((position * ENTRIES + entries) * SALTS + rows % SALTS) % homes
    order = np.argsort(home, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        yield int(home[at[0]]), (position, (rows[at], entries[at], parts[at]))


def _blocks(records: Iterable[Keyed]) -> Iterator[tuple[int, Members]]:
    """Joins small groups of members, as they come from many tasks, into blocks of one position."""
    waiting, held = defaultdict(list), defaultdict(int)
    for _, (position, members) in records:
        waiting[position].append(members)
        held[position] += len(members[0])
        if held[position] >= BLOCK:
            yield position, _joined(waiting.pop(position))
            held[position] = 0
    for position, some in waiting.items():
        yield position, _joined(some)


def _joined(some: list[Members]) -> Members:
    return tuple(np.concatenate(arrays) for arrays in zip(*some))


def _assign(codebooks: np.ndarray, homes: int) -> Callable[[Iterable[Keyed]], Iterator[Keyed]]:
    def run(records: Iterable[Keyed]) -> Iterator[Keyed]:
        for position, (rows, _, parts) in _blocks(records):
            yield from _split(position, (rows, nearest(parts, codebooks[position])[0], parts), homes)
    return run


def _updated(members: RDD, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of its members; entries without any stay.

    One sum per entry comes to the driver, whatever the number of vectors.
    """
    shape = codebooks.shape

    def sums(records: Iterable[Keyed]) -> Iterator[tuple]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for _, (position, (_, entries, parts)) in records:
            np.add.at(total[position], entries, parts)
            count[position] += np.bincount(entries, minlength=shape[1])
        for key in zip(*map(np.ndarray.tolist, np.nonzero(count))):
            yield key, (int(count[key]), total[key].astype(object))  # Python integers, which never overflow

    out = codebooks.copy()
    for key, (n, total) in members.mapPartitions(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect():
        out[key] = total // n
    return out


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """The usable vectors in whole numbers, ``floor(1024 * x)``, as a stored table ``row, id, label, vector``."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    # floor() saturates beyond 64 bits, so the bound is checked before it
    most = F.array_max(F.transform(vector_col, lambda x: F.abs(x.cast("double")) * SCALE))
    usable = df.where(is_finite(vector_col))
    size = usable.agg(F.max(F.size(vector_col)).alias("width"), F.max(most).alias("most")).first()
    if size.width and size.width * (2 * (size.most or 0) + 2) ** 2 >= 2**63:
        raise ValueError(f"components up to {size.most / SCALE:g} are too large for squared distances in 64 bits")
    return stored(usable.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                F.col(label_col).alias("label"), scaled.alias("vector")))


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) that decode them.

    Returns one row per vector: ``id``, ``label``, ``code`` (two hex digits a part) and
    ``error``, the squared distance between the vector and what its code stands for, both in
    units of 1/1024. The first codebooks are the parts of the 256 smallest ids.

    Vectors that are null or hold null or non-finite components are left out. Vectors shorter
    than the longest one, or than a multiple of four, count as filled up with zeros. Repeated
    rows and ids stay rows of their own; null ids come last. Components so large that a
    distance would not fit 64 bits stop the job. An empty table gives an empty result.
    """
    spark = df.sparkSession
    ship_code(spark)
    vectors = whole_vectors(df, id_col, vector_col, label_col)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "row").limit(ENTRIES).select("vector").toArrow()["vector"]
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))

    def in_parts(some: pa.ListArray) -> np.ndarray:
        return matrix(some, PARTS * width).reshape(len(some), PARTS, width).transpose(1, 0, 2)

    codebooks = in_parts(first.combine_chunks()).copy()
    if not len(first):
        none = vectors.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, codebooks

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                parts = in_parts(some["vector"])
                rows = some["row"].to_numpy().tobytes()
                yield pa.RecordBatch.from_pydict({"position": pa.array(range(PARTS), pa.int32()), "rows": [rows] * PARTS,
                                                  "parts": [p.tobytes() for p in parts]})

    def members(r) -> Keyed:
        rows = np.frombuffer(r.rows, np.int64)
        return 0, (r.position, (rows, np.zeros(len(rows), np.int64), np.frombuffer(r.parts, np.int64).reshape(-1, width)))

    homes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loaded = vectors.select("row", "vector").mapInArrow(load, "position int, rows binary, parts binary").rdd.map(members)
    # the same function deals out every shuffle, so Spark unites the results without moving them
    resident = loaded.mapPartitions(_assign(codebooks, homes)).partitionBy(homes, _home)
    cached = []
    for turn in range(ROUNDS):
        codebooks = _updated(resident, codebooks)
        for old in cached[:-1]:
            old.unpersist()
        if turn < ROUNDS - 1:
            assigned = resident.mapPartitions(_assign(codebooks, homes), True).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(assigned)
            stay = assigned.mapPartitionsWithIndex(lambda i, records: (r for r in records if r[0] == i), True)
            move = assigned.mapPartitionsWithIndex(lambda i, records: (r for r in records if r[0] != i), True)
            resident = stay.union(move.partitionBy(homes, _home))

    def coded(records: Iterable[Keyed]) -> Iterator[tuple]:
        for position, (rows, _, parts) in _blocks(records):
            entries, errors = nearest(parts, codebooks[position])
            yield position, rows.tobytes(), entries.astype(np.int64).tobytes(), errors.tobytes()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, *arrays in zip(*(c.to_pylist() for c in batch.columns)):
                rows, entries, errors = (np.frombuffer(a, np.int64) for a in arrays)
                yield pa.RecordBatch.from_pydict({"row": rows, "entry": entries, "error": errors,
                                                  "position": np.full(len(rows), position, np.int32)})

    packed = spark.createDataFrame(resident.mapPartitions(coded), "position int, rows binary, entries binary, errors binary")
    places = packed.mapInArrow(unpack, "row long, entry long, error long, position int")
    digits = F.lower(F.lpad(F.hex("entry"), 2, "0"))
    codes = places.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("position", digits.alias("hex")))).alias("parts"),
                                      F.sum("error").alias("error"))
    out = stored(vectors.select("row", "id", "label").join(codes, "row").select(
        "id", "label", F.array_join(F.col("parts.hex"), "").alias("code"), "error"))
    for old in cached:
        old.unpersist()
    return out, codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
