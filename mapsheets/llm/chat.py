"""Formats conversations for chat training with Spark expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapsheets.llm.common import bound, sums_before

# The marks of the template: <|turn|>role<|text|>text[<|text|>text ...]<|end|>
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What a model may read as control: an angle or square bracket before "|", "s>", "/s>", "INST]"
# or "/INST]". A backslash after the bracket makes it plain text; one more is added to those
# that a text has there already, so that taking one away gives the text back.
_TAIL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def format_chats(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans to train on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation's turns are collected and sorted by ``turn`` (null first, ties by role and
    text); adjacent turns of one role become one turn with several texts. A null text or role
    is empty; a null ``conv_id`` is a conversation of its own; repeated rows stay.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and end (code points, end
    exclusive) of each text that the ``trained`` role wrote, in order.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # each text with its mark: a turn's first text opens the turn, and its last one closes it
    def piece(x: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != x["role"])
        closes = F.coalesce(F.get("turns", i + 1)["role"] != x["role"], F.lit(True))
        return F.struct(
            F.concat(F.when(opens, F.concat(F.lit(TURN), escape(x["role"]))).otherwise(""), F.lit(TEXT)).alias("before"),
            escape(x["text"]).alias("text"), F.when(closes, END).otherwise("").alias("after"),
            (x["role"] == trained).alias("trained"))

    pieces = chats.select("conv_id", F.transform("turns", piece).alias("pieces"))
    lengths = F.transform("pieces", lambda x: F.length(x["before"]) + F.length(x["text"]) + F.length(x["after"]))

    def span(x: Column, at: Column) -> Column:
        begin = at + F.length(x["before"])
        return F.when(x["trained"], F.struct(begin.alias("start"), (begin + F.length(x["text"])).alias("end")))

    spans = F.zip_with("pieces", sums_before(lengths, F.lit(0), lambda a, b: a + b), span)
    joined = F.array_join(F.transform("pieces", lambda x: F.concat(x["before"], x["text"], x["after"])), "")
    return pieces.select("conv_id", joined.alias("formatted"), F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds: an array of (role, text), merged turns apart again."""
    def texts(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), lambda b: texts(F.substring(b, F.lit(1), F.length(b) - len(END)))))


# Characters of a slice of text. Reaching a place in a text means reading from its start.
SLICE = 1024


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    def cut(slices: Column) -> Column:
        def one(s: Column) -> Column:
            first, last = (F.floor(at / SLICE).cast("int") for at in (s["start"], s["end"]))
            near = F.array_join(F.slice(slices, first + 1, last - first + 1), "")
            return unescape(F.substring(near, s["start"] - first * SLICE + 1, s["end"] - s["start"]))

        return F.array_join(F.transform(spans, one), "")

    return bound(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{SLICE}}}"), F.lit(0)), cut)
