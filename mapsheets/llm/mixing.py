"""Mixes sources to target weights by entropy balancing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapsheets.llm.common import SPACES, stored, unused

MOST = 3
# Documents of one source that are rounded together.
ROUNDED = 4096
TOLERANCE = 1e-6


def word_count(text: str) -> F.Column:
    """Number of runs of characters that are no ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = (1, 2, 3), most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size, n`` (n documents of that size).

    Sources in code point order, null last, take the weights in turn. They share the total
    size by weight, but none gets more than ``most`` times its own size: what is over goes to
    the others by weight, until no target is above its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = stored(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
                     .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, share = F.lit(False), 0.0
    while True:
        held, rest = sources.agg(F.sum(F.when(full, most * F.col("source_size"))),
                                 F.sum(F.when(~full, F.col("weight")))).first()
        if not rest:
            break
        before, share = share, (total - (held or 0)) / rest
        if share <= before:
            break
        full = F.col("weight") * F.lit(share) >= most * F.col("source_size")
    return sources.select("source", "source_size", F.least(F.col("weight") * F.lit(share),
                                                          (most * F.col("source_size")).cast("double")).alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame, most: int = MOST, steps: int = 60) -> DataFrame:
    """``source, source_size, target, longest, tilt``: the tilt makes each source meet its target.

    Among all rates between 0 and ``most``, those closest to one copy each in relative entropy
    are min(most, exp(tilt * size / longest)), with the source's longest document as unit. The
    tilt solves the convex dual: expected words = target. Each Newton step is one aggregation
    over the size histogram for all sources at once. The solution lies in a known bracket that
    every step narrows; a Newton step that would leave it goes to its middle instead.
    """
    longest = sizes.groupBy(F.col("source").alias("of")).agg(F.max("size").alias("longest"))
    state = (targets.join(longest, F.col("of").eqNullSafe(F.col("source"))).drop("of")
             .withColumn("ratio", F.col("target") / F.nullif("source_size", F.lit(0))))
    # no document is shorter than one word, so at these ends all rates are beyond the mean one needed
    state = stored(state.select(
        "source", "source_size", "target", "longest",
        F.when(F.col("ratio") >= most, F.log(F.lit(float(most))) * F.col("longest")).otherwise(0.0).alias("tilt"),
        F.least(F.lit(0.0), F.col("longest") * F.log("ratio")).alias("low"),
        F.when(F.col("ratio") > 1, F.log(F.lit(float(most))) * F.col("longest")).otherwise(0.0).alias("high"),
        F.col("ratio").isNull().alias("met")))
    for _ in range(steps):
        part = F.col("size") / F.col("longest")
        free = F.exp(F.least(F.col("tilt") * part, F.lit(50.0)))
        words = F.col("size") * F.col("n")
        sums = (sizes.withColumnRenamed("source", "of")
                .join(state.where("not met").select("source", "longest", "tilt"), F.col("of").eqNullSafe(F.col("source")))
                .groupBy("of").agg(F.sum(words * F.least(free, F.lit(float(most)))).alias("reached"),
                                   F.sum(F.when(free < most, words * part * free)).alias("slope")))
        short = F.col("reached") < F.col("target")
        low = F.when(short, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + (F.col("target") - F.col("reached")) / F.col("slope")
        met = F.col("met") | (F.abs(F.col("reached") - F.col("target")) <= TOLERANCE * F.col("target"))
        state = stored(state.join(sums, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "longest",
            F.when(met, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
            .alias("tilt"),
            F.when(met, F.col("low")).otherwise(low).alias("low"),
            F.when(met, F.col("high")).otherwise(high).alias("high"), met.alias("met")))
        if state.where("not met").isEmpty():
            break
    return state.select("source", "source_size", "target", "longest", "tilt")


def mixture(docs: DataFrame, weights: tuple = (1, 2, 3), most: int = MOST) -> DataFrame:
    """How often a mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. The size of
    a document is its number of words, 0 for a null text; a null source is a source of its own.
    A document's rate (:func:`tilts`) is rounded up or down to ``copies``; ``taken`` is
    copies * size. Rounding runs from long to short documents and passes the error on, so a
    source misses its target by about a short document per group of ``ROUNDED``. It depends on
    ids and sizes alone, so a rerun agrees. Documents without words are taken once.
    """
    source, size, weight = "source", "size", tuple(weights)
    measured = stored(docs.select("doc_id", source, word_count("text").alias(size)))
    sizes = stored(measured.groupBy(source, size).agg(F.count("*").alias("n")))
    solved = tilts(sizes, source_targets(sizes, weight, most), most)
    groups = sizes.groupBy(F.col("source").alias("of")).agg(F.ceil(F.sum("n") / ROUNDED).alias("groups"))
    solved = stored(solved.join(groups, F.col("of").eqNullSafe(F.col("source")))
                    .select("of", "source_size", "target", "longest", "tilt", "groups"))
    rated = measured.join(solved, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "of", F.pmod(F.xxhash64("doc_id", "size"), "groups").alias("part"),
        F.when(F.col("size") == 0, 1.0).otherwise(F.least(
            F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("longest"), F.lit(50.0)))))
        .alias("rate"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rated.groupBy("of", "part").applyInPandas(
        _rounded, f"doc_id {kind}, size long, source_size long, target double, copies int, taken long")


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Turns rates into copies, longest document first, always towards the words still owed."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True])
    owed, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        least = int(rate + 1e-9)
        owed += (rate - least) * size
        more = rate - least > 1e-9 and 2 * owed >= size
        owed -= more * size
        copies.append(least + more)
    group["copies"] = copies
    group["taken"] = group["copies"] * group["size"]
    return group[["doc_id", "size", "source_size", "target", "copies", "taken"]]


def mixed(docs: DataFrame, weights: tuple = (1, 2, 3), most: int = MOST) -> DataFrame:
    """The documents as the mix takes them: rows repeated by their copies, with all columns.

    Rows that share an id are repeated alike, by the most copies that one of them has. Rows
    without an id are taken once.
    """
    of, copies = unused(docs, "of"), unused(docs, "copies")
    times = stored(mixture(docs, weights, most).where("doc_id is not null").groupBy(F.col("doc_id").alias(of))
                   .agg(F.max("copies").alias(copies)))
    return (docs.join(times, F.col("doc_id") == F.col(of), "left")
            .withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col(copies), F.lit(1)))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
