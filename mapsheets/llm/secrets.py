"""Finds credentials in texts and tells widely copied examples from those that look live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import SPACES, bound, stored, sums_before

# Kind, pattern, the group that is the secret, and its shortest length. The last one, any long
# word that mixes digits, capitals and small letters, is less certain than the others.
KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("key", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}", 0, 20),
]
BASE = ("assign", "access", "hex")
# A value that so many different texts hold, of more than one owner, is a copied example.
WIDESPREAD = 10
_SPANS = "array<struct<start:int,kind:int,end:int,secret:string>>"


def spans_of(text: Column, kind: int) -> Column:
    """All matches of one kind: start, kind, end (code points, end exclusive) and secret.

    The text between the matches gives their places: each starts where the lengths of all
    matches and gaps before it end.
    """
    _, pattern, group, shortest = KINDS[kind]
    gaps, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # the last gap has no match behind it, so its secret is null and is left out
    found = F.arrays_zip(gaps.alias("gap"), whole.alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["all"]), F.lit(0)))
        before = sums_before(lengths, F.lit(0), lambda a, b: a + b)
        spans = F.zip_with(found, before, lambda x, at: F.struct(
            (at + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
            (at + F.length(x["gap"]) + F.length(x["all"])).alias("end"), x["secret"].alias("secret")))
        return F.filter(spans, lambda s: F.length(s["secret"]) >= shortest)

    return F.when(text.rlike(pattern), bound(found, placed).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def apart(base: Column, more: Column) -> Column:
    """The spans of ``more`` that overlap none of ``base``."""
    key = F.lit(len(KINDS) - 1)

    def free(spans: Column) -> Column:
        # in order of their starts: how far the base spans before each one reach, and where the next one starts
        ends = F.transform(spans, lambda s: F.when(s["kind"] != key, s["end"]))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] != key, s["start"]))
        none = F.lit(None).cast("int")
        around = F.arrays_zip(spans.alias("span"), sums_before(ends, none, F.greatest).alias("reach"),
                              F.reverse(sums_before(starts, none, F.least)).alias("next"))
        alone = F.filter(around, lambda x: (x["span"]["kind"] == key) & (F.coalesce(x["reach"], F.lit(0)) <= x["span"]["start"])
                         & F.coalesce(x["next"] >= x["span"]["end"], F.lit(True)))
        return F.transform(alone, lambda x: x["span"])

    return F.when((F.size(base) == 0) | (F.size(more) == 0), more).otherwise(bound(F.array_sort(F.concat(base, more)), free))


def find_credentials(docs: DataFrame, widespread: int = WIDESPREAD) -> DataFrame:
    """Every credential in ``docs``, with how widely its value is spread.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the owner; other columns are ignored. A
    null text has none; a null source is an owner of its own. Returns a row per finding:
    ``doc_id``, ``kind``, ``start``, ``end``, ``secret_sha256``, the numbers of ``documents``,
    ``texts`` and ``owners`` that have the value, and ``live``. Documents whose texts differ in
    white space at most are one text, so copying a document does not make its credentials
    examples. A value in ``widespread`` texts or more of several owners is a copied example; any
    other looks live, also one that a single owner has in many documents. A repeated row repeats
    its findings and counts as one document. Words of kind ``key`` that overlap another finding are part of it and not
    reported again.
    """
    each = [spans_of(F.col("text"), k) for k in range(len(KINDS))]
    base = F.concat(*each[:-1])
    spans = docs.select("doc_id", "source", "text").where(F.col("text").rlike("|".join(k[1] for k in KINDS))).select(
        "doc_id", "source", F.sha2(F.regexp_replace("text", SPACES, " "), 256).alias("text_sha256"),
        base.alias("base"), each[-1].alias("more"))
    found = stored(spans.select("doc_id", "source", "text_sha256", F.explode(F.concat("base", apart(F.col("base"), F.col("more")))).alias("x")).select(
        "doc_id", "source", "text_sha256", F.element_at(F.array(*(F.lit(k[0]) for k in KINDS)), F.col("x.kind") + 1).alias("kind"),
        "x.start", "x.end", F.sha2("x.secret", 256).alias("secret_sha256")))
    # structs, so that nulls count as well
    spread = found.groupBy("secret_sha256").agg(
        F.count_distinct(F.struct("source", "doc_id")).alias("documents"), F.count_distinct("text_sha256").alias("texts"),
        F.count_distinct(F.struct("source")).alias("owners"))
    return (found.join(spread, "secret_sha256").withColumn("live", (F.col("owners") == 1) | (F.col("texts") < widespread))
            .select("doc_id", "kind", "start", "end", "secret_sha256", "documents", "texts", "owners", "live"))
