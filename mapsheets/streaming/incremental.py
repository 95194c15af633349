"""Streams of appended rows: communes to cut, sheet files to group.

Each micro-batch writes its rows to a folder named by its batch id, replacing that
folder, so a batch replayed after a stop rewrites the same files instead of adding
copies; the query's checkpoint records which batches are done. The current result is
a batch query over everything written so far.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.layout import DEFAULT, Layout
from mapsheets.operators import assemble as S
from mapsheets.operators import grid as G
from mapsheets.operators.validate import repeated_ids
from mapsheets.schema import COMMUNES, SHEET_FILES
from mapsheets.session import table_path
from mapsheets.sources.sinks import path_exists
from mapsheets.sources.tables import as_perimeters


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A job's stream state for one source: checkpoint and written batches."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return table_path(spark, f"streams/{job}/{digest}")


def table_stream(spark: SparkSession, folder: str, table: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """``<folder>/<table>.parquet`` as a stream: a single file, or the part files of a folder and
    those added to it later. Tables of like names beside it are left alone."""
    # as a pattern, the path may be a file too
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{table}.parque[t]"))


def _run(stream: DataFrame, state: str, write_batch) -> None:
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


PIECES = ("insee_reg string, perimeter_id string, num bigint, band_row int, band_col int, xmin double, "
          "ymin double, xmax double, ymax double, area double, batch_id long")


def cut_stream(spark: SparkSession, communes: DataFrame, state: str, layout: Layout = DEFAULT) -> None:
    """Cuts each arriving batch of communes and records every code seen."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        per = as_perimeters(batch, "insee_com", "nom_com", extra=("insee_reg",))
        per.select("perimeter_id").write.mode("overwrite").parquet(f"{state}/codes/batch_id={batch_id}")
        ok = per.where(F.col("perimeter_id").isNotNull() & F.col("geom").isNotNull() & (F.size("geom") > 0))
        pieces = G.sheet_grid(ok, layout, keep=("insee_reg",), gid=False, geometry=False)
        pieces.write.mode("overwrite").parquet(f"{state}/pieces/batch_id={batch_id}")

    _run(communes, state, write_batch)


def current_grid(spark: SparkSession, state: str) -> DataFrame:
    """The grid of every code seen exactly once so far."""
    codes = _read(spark, f"{state}/codes", "perimeter_id string, batch_id long")
    pieces = _read(spark, f"{state}/pieces", PIECES)
    return pieces.join(repeated_ids(codes), "perimeter_id", "left_anti").select(
        "insee_reg", "perimeter_id", "num", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area")


def streaming_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the national grid current while commune rows arrive as a stream."""
    state = state_folder(spark, "sheet_grid", folder)
    cut_stream(spark, table_stream(spark, folder, "communes", COMMUNES), state)
    return current_grid(spark, state)


KEPT = "file_name string, group_key string, sheet_no bigint, length bigint, modificationTime timestamp, batch_id long"


def collect_files(spark: SparkSession, listing: DataFrame, root: str, state: str, id_length: int = 5) -> None:
    """Records the kept sheet files of each arriving batch of the folder listing."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        S.scan(batch, root, id_length).write.mode("overwrite").parquet(f"{state}/files/batch_id={batch_id}")

    _run(listing, state, write_batch)


def current_files(spark: SparkSession, state: str) -> DataFrame:
    files = _read(spark, f"{state}/files", KEPT)
    return files.dropDuplicates(["file_name"]).drop("batch_id")


def _listed(spark: SparkSession, folder: str, job: str, exported: str = S.EXPORT_FOLDER):
    state = state_folder(spark, job, folder)
    collect_files(spark, table_stream(spark, folder, "sheet_files", SHEET_FILES), exported, state)
    return current_files(spark, state)


def streaming_merge_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the merge manifest current while sheet files arrive."""
    return S.merge_manifest(_listed(spark, folder, "merge_manifest"))


def assembly_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per region-28 area, how many of its expected sheet files have arrived."""
    from mapsheets.plans.annotations import annotated_sheets

    files = _listed(spark, folder, "readiness").select("file_name", F.lit(1).alias("arrived"))
    expected = annotated_sheets(spark, folder).select("perimeter_id", "file_name", "sheet_count")
    areas = expected.join(files, "file_name", "left").groupBy("perimeter_id").agg(
        F.max("sheet_count").alias("expected"), F.count("arrived").alias("present"))
    return areas.withColumn("ready", F.col("present") == F.col("expected"))
