"""Folders of files, on mounted disks or on any storage that pyarrow reaches by its address."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from mapsheets.session import local_path, ship_code

_NAMES = "path string, length long, modificationTime timestamp"
# Names that a task passes on at once.
_SOME = 10_000


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path there."""
    path = local_path(path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    # Spark and pyarrow name one object store differently
    return fs.FileSystem.from_uri("s3" + path[3:] if path.startswith(("s3a:", "s3n:")) else path)


@contextmanager
def new_file(path: str, stamp: int | None = None) -> Iterator:
    """A file to write from start to end, which gets its name only once it is complete.

    A file that has the name already is replaced then. After an error nothing is left behind.
    With ``stamp``, microseconds since 1970, the file gets that modification time where the
    storage lets it be set, on mounted disks.
    """
    files, path = storage(path)
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    files.create_dir(folder, recursive=True)
    try:
        with files.open_output_stream(unfinished) as file:
            yield file
        if stamp is not None and isinstance(files, fs.LocalFileSystem):
            os.utime(unfinished, ns=(stamp * 1000, stamp * 1000))
        files.move(unfinished, path)
    except BaseException:
        if files.get_file_info(unfinished).type == fs.FileType.File:
            files.delete_file(unfinished)
        raise


def has_stamp(paths: list[str], stamps: list[int]) -> list[bool]:
    """Whether each file is there as :func:`new_file` wrote it with its stamp.

    Where the storage sets the times itself, a file counts that was written at the stamp or later.
    """
    if not paths:
        return []
    files = storage(paths[0])[0]
    exact = isinstance(files, fs.LocalFileSystem)
    times = [i.mtime_ns // 1000 if i.type == fs.FileType.File else None for i in files.get_file_info([storage(p)[1] for p in paths])]
    return [t is not None and (t == s if exact else t >= s) for t, s in zip(times, stamps)]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files lying directly in a folder, as ``path, modificationTime, length``.

    Spark's own file sources skip names that start with "_", which an export may hold. One task
    lists the names. On mounted disks, where each file must be asked for its size and time, all tasks share that.
    """
    ship_code(spark)
    folder = local_path(folder).rstrip("/")
    mounted = "://" not in folder

    def some(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], []]
        for row in rows:
            for column, value in zip(columns, row):
                column.append(value)
            if len(columns[0]) == _SOME:
                yield _listed(*columns)
                columns = [[], [], []]
        yield _listed(*columns)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            if mounted:
                with os.scandir(folder) as entries:
                    yield from some((e.path, 0, 0) for e in entries if e.is_file())
            else:
                files, root = storage(folder)
                yield from some((f"{folder}/{i.base_name}", i.size, i.mtime_ns // 1000)
                                for i in files.get_file_info(fs.FileSelector(root)) if i.type == fs.FileType.File)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fs.LocalFileSystem().get_file_info(batch["path"].to_pylist())
            yield _listed(batch["path"].to_pylist(), [i.size for i in found], [i.mtime_ns // 1000 for i in found])

    listed = spark.range(0, 1, 1, 1).mapInArrow(names, _NAMES)
    return listed.repartition(4 * spark.sparkContext.defaultParallelism, "path").mapInArrow(sizes, _NAMES) if mounted else listed


def _listed(paths: list, lengths: list, times: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(lengths, pa.int64()), pa.array(times, pa.timestamp("us", "UTC"))],
                                      ["path", "length", "modificationTime"])
