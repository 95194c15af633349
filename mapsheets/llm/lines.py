"""Line deduplication against levelled, sorted runs of line hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mapsheets.llm.common import discard, in_folder, map_batches, new_folder, stored, unused
from mapsheets.session import ship_code

SHORTEST = 10
BATCHES = 4


def line_hashes(text: bytes, shortest: int) -> list[bytes | None]:
    """Per line of a UTF-8 text, the 128-bit hash of its key, or None for a short key.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = (line.strip(b" \t\n\v\f\r").lower() for line in text.split(b"\n"))
    # a key of at least that many code points has at least as many bytes
    return [xxh3_128_digest(k) if len(k) >= shortest and (len(k) >= 4 * shortest or len(k.decode()) >= shortest)
            else None for k in keys]


class Runs:
    """Sorted runs of (hash, owner), merged two by two as they come to the same level.

    A run is a table bucketed and sorted by hash in the shared folder, so that a batch joins
    it without moving it.
    """

    def __init__(self, spark):
        self.spark, self.runs, self.names = spark, [], {}
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(self, rows: DataFrame) -> DataFrame:
        name = f"run_{uuid.uuid4().hex}"
        path = new_folder(rows)
        rows.write.format("parquet").option("path", path).bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(name)
        run = in_folder(self.spark.table(name), path)
        self.names[run] = name
        return run

    def remove(self, *runs: DataFrame) -> None:
        """Takes runs that nothing reads any more out of the catalog and the shared folder."""
        for run in runs:
            self.spark.sql(f"DROP TABLE {self.names.pop(run)}")
        discard(*runs)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose hash no run holds."""
        return reduce(lambda left, run: left.join(run[1], "hash", "left_anti"), self.runs, rows)

    def add(self, run: DataFrame) -> None:
        level = 0
        while self.runs and self.runs[-1][0] == level:
            parts = self.runs.pop()[1], run
            run = self.write(parts[0].union(parts[1]).repartition(self.buckets, "hash"))
            self.remove(*parts)
            level += 1
        self.runs.append((level, run))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, batches: int = BATCHES) -> DataFrame:
    """Removes every line that a document with a smaller ``doc_id`` already has.

    ``docs`` needs an integer ``doc_id`` and ``text``. Lines are split at ``\\n`` and compared
    by key (:func:`line_hashes`); keys under ``shortest`` code points are left alone. Repeats
    inside the document that owns a line stay. Documents are taken in ``batches`` of ascending
    ids: a batch's lines are anti-joined with the runs of all earlier batches, and those that
    are new become the next run, each owned by the smallest id that has it.

    Returns all columns of ``docs`` with the new ``text``, and ``n_lines`` (before) and
    ``n_dropped`` (these two names are lengthened by ``_`` if ``docs`` has them). A null or
    empty text is one empty line. Rows with the same id count as one document. Rows without an
    id keep all their lines and own none.
    """
    def hashes(ids: list, texts: list) -> Iterator[tuple]:
        for doc, text in zip(ids, texts):
            for h in set(line_hashes(text, shortest)) - {None}:
                yield doc, h

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    share = [i / batches for i in range(1, batches)]
    bounds = texts.agg(F.percentile_approx("doc_id", share)).first()[0] if share else []
    batch = sum((F.when(F.col("doc_id") > b, 1).otherwise(0) for b in bounds or []), F.lit(0))
    lines = map_batches(texts.where("text is not null"), hashes, "doc_id long, hash binary")
    lines = stored(lines.withColumn("batch", batch), "batch")

    runs, repeated = Runs(docs.sparkSession), []
    last = len(bounds or [])
    for i in range(last + 1):
        mine = lines.where(F.col("batch") == i).drop("batch")
        run = runs.write(runs.unseen(mine.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))))
        # joined by hash and document: a line that very many documents share stays spread out
        repeated.append(stored(mine.join(run, ["hash", "doc_id"], "left_anti")))
        if i < last:
            runs.add(run)
    lists = stored(reduce(DataFrame.union, repeated).groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")))
    # the hashes of all lines go before the documents themselves are moved
    runs.remove(*runs.names)
    discard(lines, *repeated)
    return _without(docs, lists, shortest)


def _without(docs: DataFrame, lists: DataFrame, shortest: int) -> DataFrame:
    """The documents without the lines whose ``hashes`` are listed for their ``doc_id``."""
    ship_code(docs.sparkSession)
    gone, n_lines = unused(docs, "gone"), unused(docs, "n_lines")
    n_dropped, owner = unused(docs, "n_dropped"), unused(docs, "owner")
    lists = lists.select(F.col("doc_id").alias(owner), F.col("hashes").alias(gone))
    joined = docs.join(lists, F.col("doc_id") == F.col(owner), "left").drop(owner)

    @F.udf(f"text string, {n_lines} long, {n_dropped} long", useArrow=True)
    def rewrite(text: str | None, gone: list | None) -> tuple:
        text = text or ""
        if not gone:
            return text, text.count("\n") + 1, 0
        lines, gone = text.split("\n"), set(gone)
        kept = [x for x, h in zip(lines, line_hashes(text.encode(), shortest)) if h not in gone]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    new = unused(docs, "new")
    return joined.withColumn(new, rewrite("text", gone)).select(
        *(F.col(f"{new}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
        f"{new}.{n_lines}", f"{new}.{n_dropped}")
