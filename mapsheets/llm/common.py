"""What the corpus operators share: stored intermediates, column names and connected classes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mapsheets.session import checkpoint_dir, ship_code

T = TypeVar("T")

# White space as the operators define it: the blank and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def new_folder(df: DataFrame) -> str:
    """A fresh path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"


# The folders of the tables that this run has written, as long as the tables are in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back.

    Later steps then start from files that outlive any executor, and Spark plans them from
    the table's real size. :func:`discard` removes the files once nothing reads them any more.
    """
    path = new_folder(df)
    df.write.partitionBy(*partition_by).parquet(path)
    return in_folder(df.sparkSession.read.schema(df.schema).parquet(path), path)


def in_folder(table: DataFrame, path: str) -> DataFrame:
    """The table, with a note that it was written to ``path``, a folder from :func:`new_folder`."""
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes the files of stored tables, so that they take no room while later steps run.

    All that was derived from the tables must be stored or collected by then. Tables that this
    run has not written itself are left alone.
    """
    for table in tables:
        if path := _folders.pop(table, None):
            sc = table.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until it is not a column of ``df`` (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


_held: dict = {}


def kept(key: object, make: Callable[[], T]) -> T:
    """What a Python worker keeps from task to task: made once, and freed when it is asked for another key."""
    if _held.get("key") != key:
        _held.clear()
        _held.update(key=key, value=make())
    return _held["value"]


def map_batches(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str, most: int = 20_000) -> DataFrame:
    """Sends ``df``'s columns, as lists, through ``rows`` batch by batch.

    ``rows`` gets one list per column and yields one tuple per output row. Output batches
    hold ``most`` rows at most.
    """
    ship_code(df.sparkSession)
    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in rows(*(c.to_pylist() for c in batch.columns)):
                out.append(row)
                if len(out) == most:
                    yield _as_batch(out, wanted)
                    out = []
            if out:
                yield _as_batch(out, wanted)

    return df.mapInArrow(run, schema)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# Entries that :func:`sums_before` adds up in one go; each addition copies those before it.
STRETCH = 256


def sums_before(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each entry of an array, the sum of all entries before it.

    ``add`` is any operation that does not depend on how sums are grouped, and ``zero`` adds
    nothing. Stretches are summed apart and then shifted, so the time stays close to linear.
    """
    def run(some: Column) -> Column:  # with the sum of all at the end
        return F.aggregate(some, F.array(zero), lambda so_far, x: F.concat(so_far, F.array(add(F.element_at(so_far, -1), x))))

    def parts(all_: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(all_) - 1) / STRETCH).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda n: run(F.slice(all_, n * STRETCH + 1, F.lit(STRETCH))))

    def shifted(sums: Column) -> Column:
        return bound(run(F.transform(sums, lambda s: F.element_at(s, -1))), lambda before: F.flatten(F.transform(
            sums, lambda s, n: F.transform(F.slice(s, F.lit(1), F.size(s) - 1), lambda x: add(F.get(before, n), x)))))

    return bound(bound(values, parts), shifted)


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors without nulls as the rows of a matrix, shorter ones filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), values.dtype)
    out[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = values
    return out


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)


def components(links: DataFrame) -> DataFrame:
    """The connected classes of an undirected graph given as rows ``a, b`` of integers.

    Returns ``node, root`` for every node that is not the smallest of its class. Each pass
    first ties all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, and stores the result; it stops when a pass changes nothing. Only minima are
    grouped, so a node with very many neighbours is pre-aggregated and never gathered.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct())
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = stored(both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                       .distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).where("hi <> lo")
        old, pairs = pairs, stored(small.union(least.select("hi", F.col("m").alias("lo"))).distinct())
        discard(old, large)
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _signature(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a pass changed the links."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.hash("lo", "hi"))).first())
