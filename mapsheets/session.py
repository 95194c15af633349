"""Where jobs keep the tables they write: under the session's checkpoint folder.

A cluster names one shared folder in ``spark.checkpoint.dir``; written tables and
lineage cuts go below it so that they survive the loss of any executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    When ``spark.checkpoint.dir`` is unset, a folder below the session's warehouse
    (``spark.sql.warehouse.dir``) is used.

    Spark checkpoints into a fresh sub-folder of it per application; stored tables go
    directly below the named folder, so a later run finds them again.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not named:
            # no folder named: fall back to one below the session's table warehouse
            named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(named)
    if named:
        return named.rstrip("/")
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a job's stored table inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/atlas/{name}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths and URIs as they are."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises a DataFrame in the reliable checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set[str] = set()
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_code(spark: SparkSession | None = None) -> None:
    """Lets Python workers import this package where it is not installed on the executors.

    The package is zipped once per application and added to its Python files. Workers then
    import its modules like any others, and what a module remembers lasts as long as they do.
    Long texts and shapes reach them in batches of 16 MB, unless the session names another size.
    """
    spark = spark or SparkSession.getActiveSession()
    sc = spark.sparkContext
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 16 << 20)
    package = Path(__file__).resolve().parent
    if sc.applicationId in _shipped or not package.is_dir():
        return
    folder = os.path.realpath(tempfile.mkdtemp(prefix="code-"))
    sc.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
    _shipped.add(sc.applicationId)
