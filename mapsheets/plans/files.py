"""Jobs over the export folder's listing: scan, group, order, check and merge.

The listing is the table a binaryFile read of the export folder returns. Each job takes that
folder as ``exported``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.operators import assemble as S
from mapsheets.plans.annotations import annotated_sheets
from mapsheets.session import cut_lineage, local_path, table_path
from mapsheets.sources.folders import list_files
from mapsheets.sources.sinks import path_exists, write_table
from mapsheets.sources.tables import read_table

_PROGRESS = "group_key string, output_name string, files string, stamp long"


def _kept(spark: SparkSession, folder: str, exported: str, id_length: int = 5, content: bool = False) -> DataFrame:
    return S.scan(read_table(spark, folder, "sheet_files"), exported, id_length, content)


def sheet_file_scan(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """The export folder's kept sheet files, with area key and sheet number parsed from the name."""
    return _kept(spark, folder, exported)


def file_groups(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """The areas present in the export folder, by fixed-length name prefix, with their file counts."""
    return S.file_groups(_kept(spark, folder, exported))


def merge_manifest(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Per area, the merged document's name and its files in sheet-number order."""
    return S.merge_manifest(_kept(spark, folder, exported))


def merge_manifest_name_order(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """The merge manifest with files in plain name order."""
    return S.merge_manifest(_kept(spark, folder, exported), order="name")


def document_page_order_check(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Per merged document, whether its sheet numbers run 1 to N in the manifest's order."""
    return S.page_order(S.merge_manifest(_kept(spark, folder, exported)))


def epci_merge_manifest(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """The merge manifest for nine-character inter-municipal ids."""
    return S.merge_manifest(_kept(spark, folder, exported, id_length=9))


def misgrouped_files(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Kept files whose id (text before the last "_") differs from the key they are grouped under."""
    return S.misgrouped(_kept(spark, folder, exported))


def broken_sheet_files(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Kept files that are empty, lack the PDF header or lack an end-of-file marker."""
    return S.broken(_kept(spark, folder, exported, content=True)).select("file_name", "group_key", "length", "reason")


def file_number_gaps(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Areas whose exported sheet numbers have holes, with the missing numbers."""
    return S.number_gaps(_kept(spark, folder, exported))


def document_sizes(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Per merged document, how many files and bytes it will take in."""
    return S.document_sizes(_kept(spark, folder, exported))


def assembly_restart(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Areas whose merged document is missing or older than their newest sheet file.

    Only those areas are merged again (from their sound files) into the ``output``
    folder of the stored tables; up-to-date documents are left alone. A run after a stopped
    one goes on with the areas still unwritten, and lists only those. An area whose files have
    changed since is merged again. After a complete run the listing alone decides.
    """
    listing = read_table(spark, folder, "sheet_files")
    scanned = S.scan(listing, exported)
    files = scanned.groupBy("group_key").agg(F.sha2(F.to_json(F.sort_array(F.collect_list(
        F.struct("file_name", "length", "modificationTime")))), 256).alias("files"))
    now = time.time_ns() // 1000
    todo = (S.restart_list(scanned, listing, exported).join(files, "group_key")
            .withColumn("files", F.concat_ws(" ", F.lit(folder.rstrip("/")), F.lit(exported), "files")))
    out, progress = table_path(spark, "planches/output"), "assembly_progress"
    # the areas of a stopped run, each with the time that its document bears once written
    if path_exists(spark, table_path(spark, progress) + "/_SUCCESS"):
        before = spark.read.schema(_PROGRESS).parquet(table_path(spark, progress))
        done = S.still_stamped(before, out).select("group_key", "files", "stamp")
        todo = todo.join(done, ["group_key", "files"], "left")
    else:
        todo = todo.withColumn("stamp", F.lit(None).cast("long"))
    todo = cut_lineage(todo)
    unwritten = todo.where("stamp is null").select("group_key", "output_name", "reason")
    planned = todo.select("group_key", "output_name", "files", F.coalesce("stamp", F.lit(now)).alias("stamp"))
    write_table(planned, progress)
    kept = S.scan(listing, exported, content=True)
    sound = kept.join(S.broken(kept).select("file_name"), "file_name", "left_anti")
    S.assemble(sound.join(unwritten.select("group_key"), "group_key", "left_semi"), out, stamp=now).count()
    write_table(planned.limit(0), progress)
    return unwritten


def assembled_documents(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Merges each area's sound sheet files into ``<id>Territoire.pdf``; broken files are
    held back. Documents go to the ``output`` folder of the stored tables. They are written
    once, by this call; the rows returned are the stored list of what it wrote."""
    kept = _kept(spark, folder, exported, content=True)
    sound = kept.join(S.broken(kept).select("file_name"), "file_name", "left_anti")
    out = table_path(spark, "planches/output")
    return write_table(S.assemble(sound, out), "assembled_documents")


def export_folder_merge(spark: SparkSession, exported: str, theme: str = S.DEFAULT_THEME, id_length: int = 5) -> DataFrame:
    """Merges the sheet files lying in a real export folder: one that every executor mounts, or on shared storage.

    One document per area goes to the folder's ``output`` subfolder. Documents are written
    once, by this call; the rows returned are the stored list of what it wrote.
    """
    exported = local_path(exported).rstrip("/")
    manifest = S.merge_manifest(S.scan(list_files(spark, exported), exported, id_length), theme)
    written = S.write_documents(manifest, exported, f"{exported}/output")
    return write_table(written.select("group_key", "output_name", "files", "n_files", "total_bytes"), "folder_documents")


def export_reconciliation(spark: SparkSession, folder: str, exported: str = S.EXPORT_FOLDER) -> DataFrame:
    """Expected sheet files of the region-28 atlas against the files actually listed."""
    expected = cut_lineage(annotated_sheets(spark, folder).select("file_name", "perimeter_id"))
    listed = _kept(spark, folder, exported).select("file_name", "sheet_no", S.id_part().alias("id_part"))
    missing = expected.join(listed, "file_name", "left_anti").withColumn("status", F.lit("missing"))
    areas = expected.select(F.col("perimeter_id").alias("id_part")).distinct()
    unexpected = (listed.where(F.col("sheet_no").isNotNull())
                  .join(areas, "id_part", "left_semi")
                  .join(expected, "file_name", "left_anti")
                  .select("file_name", F.col("id_part").alias("perimeter_id"), F.lit("unexpected").alias("status")))
    return missing.select("file_name", "perimeter_id", "status").unionByName(unexpected)
