"""Turns raw documents into packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.llm import lines, mixing, packing, simhash, toxicity
from mapsheets.llm.common import discard, stored, unused


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a model fitted on the labelled ones takes for toxic."""
    weights = toxicity.fit(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    score = unused(docs, "score")
    return toxicity.score(docs, weights).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out every line that an earlier document has."""
    return lines.drop_repeated_lines(docs).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each near-duplicate class."""
    of = unused(docs, "of")
    copies = stored(simhash.near_copies(docs, words=3, radius=3).where("doc_id <> component_id")
                    .select(F.col("doc_id").alias(of)))
    return docs.join(copies, F.col("doc_id") == F.col(of), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources meet their target weights."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences; each piece has its token ids and its place."""
    return packing.pack(docs, ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each to what the one before it has written.

    What a stage has written goes once the next one is done, so the files of two stages at most
    take room at a time.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, sf_dir))
        discard(before)
    return docs
