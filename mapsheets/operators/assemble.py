"""The export folder: find sheet files, group them by area and merge each group.

The folder listing is a DataFrame with the columns of Spark's binaryFile source
(``path, modificationTime, length, content``). Grouping and ordering never read
``content``; only validation and the merge do, on executors.
"""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapsheets.session import local_path, ship_code
from mapsheets.sources.folders import has_stamp, new_file, storage

# The merged document of an area is <id><theme>.pdf; the merge step's default theme.
DEFAULT_THEME = "Territoire"


# Where the renderer exports its sheets unless a job is told otherwise.
EXPORT_FOLDER = "/data/atlas/planches/"


def sheet_number(name):
    """The number in ``<id>_<number>.pdf``; null for other names."""
    digits = F.regexp_extract(name, r"_([0-9]+)\.pdf$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def scan(listing: DataFrame, folder: str, id_length: int = 5, content: bool = False) -> DataFrame:
    """Kept sheet files of ``folder``: its direct children named ``*.pdf`` (case counts)
    and not hidden (no leading '.'). Adds ``file_name``, ``group_key`` (the first
    ``id_length`` characters) and ``sheet_no`` (from a trailing ``_<digits>.pdf``)."""
    folder = folder if folder.endswith("/") else folder + "/"
    name = F.substring("path", len(folder) + 1, 1 << 30)
    cols = ["file_name", "group_key", "sheet_no", "length", "modificationTime"] + (["content"] if content else [])
    return (listing.where(F.col("path").startswith(folder))
            .withColumn("file_name", name)
            .where(~F.col("file_name").contains("/") & F.col("file_name").endswith(".pdf")
                   & ~F.col("file_name").startswith("."))
            .withColumns({
                "group_key": F.substring("file_name", 1, id_length),
                "sheet_no": sheet_number(F.col("file_name")),
            })
            .select(*cols))


def file_groups(kept: DataFrame) -> DataFrame:
    return kept.groupBy("group_key").agg(F.count("*").alias("n_files"))


def _sorted_names(order: str):
    if order == "number":
        key = F.struct(F.col("sheet_no").isNull().alias("unnumbered"), "sheet_no", "file_name")
    elif order == "name":
        key = F.struct("file_name")
    else:
        raise ValueError("order is 'number' or 'name'")
    return F.transform(F.array_sort(F.collect_list(key)), lambda s: s["file_name"])


def output_name(theme: str = DEFAULT_THEME):
    return F.concat(F.col("group_key"), F.lit(theme + ".pdf"))


def merge_manifest(kept: DataFrame, theme: str = DEFAULT_THEME, order: str = "number") -> DataFrame:
    """Per group: the merged document's name and its files in merge order.

    ``order="number"`` sorts by sheet number, unnumbered names last, then by name;
    ``order="name"`` sorts names as plain text, so ``_10`` precedes ``_2``.
    """
    return (kept.groupBy("group_key")
            .agg(_sorted_names(order).alias("files"))
            .select("group_key", output_name(theme).alias("output_name"), "files",
                    F.size("files").cast("long").alias("n_files")))


def page_order(manifest: DataFrame) -> DataFrame:
    """Whether each merged document takes in sheets 1 to N, each once and in order.

    Judges the manifest's file lists as they stand. A sheet missing after the highest number
    cannot be seen. ``in_sequence`` is false where no file has a number.
    """
    numbers = F.filter(F.transform("files", sheet_number), lambda n: n.isNotNull())
    ordered = F.array_sort("numbers")
    # the second of each run of equal numbers stands for the run
    seconds = F.filter(ordered, lambda n, i: (F.get(ordered, i - 1) == n) & ~F.get(ordered, i - 2).eqNullSafe(n))
    known = F.size(F.array_distinct(F.filter("numbers", lambda n: n >= 1)))
    in_place = F.forall(F.transform("numbers", lambda n, i: n == i + 1), lambda same: same)
    return (manifest.withColumn("numbers", numbers).withColumn("max_no", F.array_max("numbers"))
            .select("group_key", "output_name", "n_files", "max_no",
                    F.coalesce(F.col("max_no") - known, F.lit(0)).cast("long").alias("n_missing"),
                    F.size(seconds).cast("long").alias("n_repeated"),
                    (F.col("n_files") - F.size("numbers")).cast("long").alias("n_unnumbered"),
                    F.coalesce(in_place & (F.size("numbers") == F.col("max_no")), F.lit(False)).alias("in_sequence")))


def id_part():
    """The name's text before its last '_', or the name without '.pdf' if it has none."""
    return F.when(F.col("file_name").contains("_"), F.regexp_extract("file_name", r"(?s)^(.*)_", 1)) \
        .otherwise(F.regexp_replace("file_name", r"\.pdf$", ""))


def misgrouped(kept: DataFrame) -> DataFrame:
    return (kept.withColumn("id_part", id_part())
            .where(F.col("id_part") != F.col("group_key"))
            .select("file_name", "group_key", "id_part"))


def broken(kept_with_content: DataFrame) -> DataFrame:
    """Files that cannot be merged: 'empty', 'no_header' (no leading %PDF-) or
    'no_eof' (no %%EOF in the last 1024 bytes), with their reason."""
    c = F.col("content")
    tail = F.substring(c, F.greatest(F.length(c) - 1023, F.lit(1)), 1024)
    reason = (F.when(F.col("length") == 0, "empty")
              .when(~F.startswith(c, F.lit(b"%PDF-")), "no_header")
              .when(~F.contains(tail, F.lit(b"%%EOF")), "no_eof"))
    return kept_with_content.withColumn("reason", reason).where(F.col("reason").isNotNull())


# A higher number in a name is no sheet's but a date or the like.
LAST_SHEET = 1_000_000


def number_gaps(kept: DataFrame) -> DataFrame:
    """Groups whose sheet numbers 1..max have holes, with the missing numbers. Numbers above
    ``LAST_SHEET`` don't count."""
    agg = (kept.where(F.col("sheet_no") <= LAST_SHEET).groupBy("group_key")
           .agg(F.max("sheet_no").alias("max_no"), F.collect_set("sheet_no").alias("_have")))
    missing = F.when(F.col("max_no") >= 1,
                     F.array_except(F.sequence(F.lit(1).cast("long"), F.col("max_no")), F.col("_have"))) \
        .otherwise(F.array().cast("array<bigint>"))
    return (agg.withColumn("missing", missing)
            .withColumn("n_missing", F.size("missing"))
            .where(F.col("n_missing") > 0)
            .select("group_key", "max_no", "missing", "n_missing"))


def document_sizes(kept: DataFrame, theme: str = DEFAULT_THEME) -> DataFrame:
    return (kept.groupBy("group_key")
            .agg(F.count("*").alias("n_files"), F.sum("length").alias("total_bytes"),
                 F.max("length").alias("max_bytes"))
            .select("group_key", output_name(theme).alias("output_name"), "n_files", "total_bytes", "max_bytes"))


def restart_list(kept: DataFrame, listing: DataFrame, folder: str, theme: str = DEFAULT_THEME,
                 subfolder: str = "output/") -> DataFrame:
    """Groups whose merged document is 'missing' or 'stale' (older than its newest file)."""
    folder = folder if folder.endswith("/") else folder + "/"
    groups = (kept.groupBy("group_key").agg(F.max("modificationTime").alias("newest"))
              .withColumn("output_name", output_name(theme)))
    docs = listing.select(F.col("path").alias("doc_path"), F.col("modificationTime").alias("doc_time"))
    joined = groups.join(docs, F.concat(F.lit(folder + subfolder), F.col("output_name")) == F.col("doc_path"), "left")
    reason = F.when(F.col("doc_path").isNull(), "missing").when(F.col("doc_time") < F.col("newest"), "stale")
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("group_key", "output_name", "reason")


def concatenate(parts: Iterable[bytes], document: BinaryIO) -> None:
    """Writes the parts one after the other; a stand-in where no PDF codec is installed."""
    for part in parts:
        document.write(part)


def assemble(kept_with_content: DataFrame, out_folder: str, theme: str = DEFAULT_THEME,
             combine=concatenate, stamp: int | None = None) -> DataFrame:
    """Merges each group's files, in manifest order, into ``out_folder/<output_name>``.

    Files are shuffled by group and sorted, then handed one by one to the document codec,
    ``combine(parts, document)``, which reads the iterator ``parts`` and writes the open
    file ``document`` from start to end; so no group is held in memory. Each document is written to a unique
    temporary name and renamed into place, so a retried task never leaves a partial document.
    ``out_folder`` is a folder that every executor mounts, or the URI of one on shared storage.
    ``stamp`` is as for :func:`mapsheets.sources.folders.new_file`. Returns one row per written document.
    """
    ship_code()
    out_folder = local_path(out_folder).rstrip("/")

    def merge(key: str, files: Iterator[tuple]) -> tuple:
        name, n_files = key + theme + ".pdf", 0

        def parts() -> Iterator[bytes]:
            nonlocal n_files
            for _, content in files:
                n_files += 1
                yield bytes(content)

        with new_file(f"{out_folder}/{name}", stamp) as document:
            combine(parts(), document)
            n_bytes = document.tell()
        return key, name, n_files, n_bytes, f"{out_folder}/{name}"

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, files in groupby(rows, key=lambda r: r[0]):
            yield merge(key, files)

    # rows reach Python in batches bounded by bytes here, where Arrow batches are bounded by rows
    ordered = (kept_with_content.repartition("group_key")
               .sortWithinPartitions("group_key", F.col("sheet_no").asc_nulls_last(), "file_name")
               .select("group_key", "content"))
    return kept_with_content.sparkSession.createDataFrame(
        ordered.rdd.mapPartitions(run), "group_key string, output_name string, n_files long, n_bytes long, path string")


def still_stamped(documents: DataFrame, out_folder: str) -> DataFrame:
    """The rows whose document ``output_name`` lies in ``out_folder`` as it was written with ``stamp``."""
    ship_code()
    out_folder = local_path(out_folder).rstrip("/")

    def run(batches):
        for some in batches:
            yield some[has_stamp([f"{out_folder}/{n}" for n in some["output_name"]], some["stamp"].tolist())]

    return documents.mapInPandas(run, documents.schema)


def write_documents(manifest: DataFrame, folder: str, out_folder: str) -> DataFrame:
    """Joins each manifest row's ``files`` of ``folder``, in order, into ``out_folder/<output_name>``.

    Files are copied one after the other, so a task holds none of them whole. A document takes
    its name only once complete; other files in ``out_folder`` stay. Adds ``total_bytes``.
    """
    ship_code()
    folder, out_folder = local_path(folder).rstrip("/"), local_path(out_folder).rstrip("/")

    def write(name: str, files: list, source: fs.FileSystem, root: str) -> int:
        with new_file(f"{out_folder}/{name}") as document:
            for file in files:
                with source.open_input_stream(f"{root}/{file}") as sheet:
                    shutil.copyfileobj(sheet, document, 1 << 20)
            return document.tell()

    def run(batches):
        for some in batches:
            source, root = storage(folder)
            yield some.assign(total_bytes=[write(n, f, source, root) for n, f in zip(some["output_name"], some["files"])])

    return manifest.mapInPandas(run, T.StructType([*manifest.schema.fields, T.StructField("total_bytes", T.LongType())]))
