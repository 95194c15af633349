"""Exact duplicates by radix partitioning: texts are split by successive bytes until they part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import SPACES, stored

# Bytes compared on the first level; each further level compares twice as many.
FIRST_WIDTH = 64


def exact_copies(docs: DataFrame, first_width: int = FIRST_WIDTH) -> DataFrame:
    """Finds documents whose texts are equal once every run of white space is one blank.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A level groups the
    documents still undecided by their next bytes. A document alone in its group is unique, a
    group whose texts have ended is a set of copies, and all others go on to the next level
    with what is left of their text. Texts are compared byte by byte, never by a digest.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` with that
    text), ``group_size`` (rows with that text), ``kept`` (whether this row stays) and
    ``text_sha256`` of the text with single blanks. A null text counts as an empty one. Rows
    that repeat an id are told apart by nothing and so stay or go together; a null id is never
    the smallest, and a text held only by rows without an id keeps them all.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    active = docs.select(F.monotonically_increasing_id().alias("row"), F.lit(0).cast("long").alias("part"), "doc_id",
                         F.sha2(text, 256).alias("text_sha256"), text.cast("binary").alias("rest"))
    width, decided = first_width, []
    while True:
        level = stored(_split(active, width))
        decided.append(level.where("rest is null"))
        active = level.where("rest is not null").select("row", "part", "doc_id", "text_sha256", "rest")
        if active.isEmpty():
            break
        width *= 2
    return reduce(DataFrame.union, decided).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _split(active: DataFrame, width: int) -> DataFrame:
    """One level: parts are split by their next ``width`` bytes; ``rest`` is null once decided.

    Each new part is named by its smallest row number. The counts are aggregated before they
    are shuffled, and the join that hands them out is one that Spark can split when a part
    holds a large share of all rows.
    """
    head = F.expr(f"substring(rest, 1, {width})")
    parts = (active.groupBy("part", head.alias("head"))
             .agg(F.min("row").alias("first"), F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1"))
    rows = active.withColumn("head", head)
    left = rows.join(parts, ["part", "head"], "left")
    return left.select(
        "row", F.coalesce("first", "row").alias("part"), "doc_id", "text_sha256",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        # a head shorter than the width is the end of the text
        F.when(F.col("n").isNotNull() & (F.octet_length("head") == width),
               F.expr(f"substring(rest, {width + 1})")).alias("rest"))
