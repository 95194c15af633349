"""Repairs the structure of conversations with the fewest edits, by a checkpointed dynamic program.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn, or no turn at all. A turn can be kept, given another role or deleted, and empty turns can
be inserted. What it costs to finish from each state is worked out from the last turn back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mapsheets.llm.common import SPACES, map_batches, stored

RECAST, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # what an edit costs, and a truncated turn that stays
# Turns of one conversation that are handled at once, as a power of two.
SEGMENT = 16

# States are what the last turn was: none, system, user or assistant. The next turn to add is
# the user's, or the assistant's after a user.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it costs to finish in each state when no turn is left.
FINISH = (0.0, 4.0, 2.0, 0.0)

# A turn's code is 4 * (its role as a state, 0 for any other) + its fault.
SOUND, CUT_SHORT, REPEATED, BLANK = range(4)


def _ways(state: int, code: int) -> Iterator[tuple[str, float, int]]:
    """The edits that use up a turn, in ASCII order: its mark, its cost and the state after it."""
    role, fault = divmod(code, 4)
    yield "D.", DELETE, state
    if fault in (SOUND, CUT_SHORT):
        stays = TRUNCATED * (fault == CUT_SHORT)
        if role and (role == NEXT[state] or (state, role) == (START, SYSTEM)):
            yield "K.", stays, role
        yield "R" + ROLES[NEXT[state]][0], RECAST + stays, NEXT[state]


@cache
def before(after: tuple[float, ...], code: int) -> tuple[float, ...]:
    """The costs to finish from each state ahead of a turn, given those behind it."""
    costs = [min(cost + after[to] for _, cost, to in _ways(state, code)) for state in range(4)]
    for _ in range(2):  # two insertions lead from any state to any other that they can reach
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _level(costs: tuple[float, ...]) -> tuple[tuple[float, ...], float]:
    """Costs less their minimum, and that minimum; so few different tuples arise that steps are remembered."""
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _choose(state: int, code: int, after: tuple[float, ...]) -> tuple[str, int, int]:
    """The ASCII-least cheapest edits up to and with a turn: their marks, the state after them and their cost."""
    costs, marks, spent = before(after, code), "", 0
    while True:
        ways = {mark: (cost, to) for mark, cost, to in _ways(state, code) if cost + after[to] == costs[state]}
        if "D." not in ways and INSERT + costs[NEXT[state]] == costs[state]:
            state = NEXT[state]
            marks, spent = marks + "I" + ROLES[state][0], spent + INSERT
            continue
        mark = min(ways)
        return marks + mark, ways[mark][1], spent + ways[mark][0]


def transfer(codes: bytes) -> list[list[float]]:
    """The cost from each state ahead of some turns to each state behind them."""
    columns = []
    for end in range(4):
        costs, total = tuple(0.0 if s == end else inf for s in range(4)), 0.0
        for code in reversed(codes):
            costs, least = _level(before(costs, code))
            total += least
        columns.append([c + total for c in costs])
    return [list(row) for row in zip(*columns)]


def walk(codes: bytes, state: int, after: tuple[float, ...]) -> tuple[list[str], int, int]:
    """The edits' marks per turn, the state after the last one and the cost.

    ``after`` holds the costs to finish behind these turns. Going back, costs are kept only at
    every square root of the turns; going forward, each block between is worked out again.
    """
    size = isqrt(len(codes)) + 1
    kept, costs = {}, after
    for i in range(len(codes), 0, -1):
        if i % size == 0 or i == len(codes):
            kept[i] = costs
        costs = _level(before(costs, codes[i - 1]))[0]
    marks, spent = [], 0
    for at in range(0, len(codes), size):
        block = codes[at:at + size]
        behind = [kept[at + len(block)]]
        for code in reversed(block[1:]):
            behind.append(_level(before(behind[-1], code))[0])
        for code, costs in zip(block, reversed(behind)):
            mark, state, cost = _choose(state, code, costs)
            marks.append(mark)
            spent += cost
    return marks, state, spent


class Repaired(NamedTuple):
    """``edits``: ``conv_id, position, nth, edit, turn, role, text``, one row per edit in the order
    ``position, nth``; all but the deleted ones (``D``) make up the repaired conversation.
    ``report``: one row per conversation, with its faults, its edits and their cost."""

    edits: DataFrame
    report: DataFrame


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with a number ``position`` that ascends within each conversation, stored.

    The order is found by ranges, so a long conversation spreads over many tasks.
    """
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "nth"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                        F.monotonically_increasing_id().alias("nth"))
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).drop("nth")
                  .withColumn("position", F.monotonically_increasing_id()))


def _code(is_first: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    ends = F.substring(F.regexp_replace("text", SPACES + r"\z", ""), -1, 1)
    fault = (F.when(_is_blank(), BLANK).when(~is_first, REPEATED).when(~ends.isin(".", "!", "?"), CUT_SHORT).otherwise(SOUND))
    return role * 4 + fault


def _is_blank() -> Column:
    return ~F.col("text").rlike(r"[^\x20\x09-\x0D]")


def repair(turns: DataFrame) -> Repaired:
    """The cheapest edits that give each conversation a sound structure, and its faults.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns are taken in
    the order of ``turn``, null first, ties by role and text. Only the first letter of a role
    counts. A null role or text is a blank; a null ``conv_id`` is a conversation of its own.

    Each turn has one fault at most: blank, duplicate (role and text were there before) or
    truncated (it doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. Of
    equally cheap edits those whose initials (``D``, ``I``, ``K``, ``R``) come first in ASCII are taken.

    Conversations are split into segments of at most 2^16 turns. The driver only sees those of
    conversations that lie in several: a table of 4 x 4 costs for each.
    """
    rows = _in_order(turns)
    firsts = rows.where(~_is_blank()).groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position")) \
        .select("position", F.lit(True).alias("first"))
    coded = rows.join(firsts, "position", "left").select(
        "conv_id", "position", F.shiftright("position", SEGMENT).alias("segment"), _code(F.col("first").isNotNull()).alias("code"))
    segments = stored(coded.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(F.struct("position", "code"))).alias("turns"))
                      .select("conv_id", "segment", F.col("turns")[0]["position"].alias("position"), F.col("turns.code").alias("codes")))
    plan = _plan(segments)
    conv = segments.schema["conv_id"].dataType.simpleString()

    def edit(convs: list, numbers: list, positions: list, codes: list) -> Iterator[tuple]:
        for conv_id, number, position, own in zip(convs, numbers, positions, codes):
            state, after, previous, last = plan.get((conv_id, number), (START, FINISH, [], True))
            marks, state, cost = walk(bytes(own), state, after)
            while last and FINISH[state]:
                state, cost = NEXT[state], cost + INSERT
                marks[-1] += "I" + ROLES[state][0]
            roles = [c // 4 for c in previous + own]
            illegal = sum(not b or b == SYSTEM or b != NEXT[a] or not a for a, b in zip(roles, roles[1:]))
            faults = [c % 4 for c in own]
            yield conv_id, position, marks, cost, illegal, *(faults.count(f) for f in (BLANK, REPEATED, CUT_SHORT))

    done = stored(map_batches(segments, edit, f"conv_id {conv}, position long, marks array<string>, cost long, illegal long, "
                                              "blank long, duplicate long, truncated long"))
    counts = done.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.sort_array(F.collect_list(F.struct("position", F.array_join("marks", "").alias("marks")))).alias("parts"))
    audit = F.regexp_replace(F.array_join(F.col("parts.marks"), ""), "(.).", "$1")
    gaps = rows.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = counts.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit"))

    by_turn = done.select(F.posexplode("marks").alias("i", "marks"), (F.col("position") + F.col("i")).alias("position"))
    each = rows.join(by_turn.select("position", "marks"), "position").select(
        "*", F.posexplode(F.regexp_extract_all("marks", F.lit("(..)"), 1)).alias("nth", "mark"))
    kind, role = F.substring("mark", 1, 1), F.substring("mark", 2, 1)
    edits = each.select(
        "conv_id", "position", "nth", kind.alias("edit"), F.when(kind != "I", F.col("turn")).alias("turn"),
        F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(kind == "I", "").otherwise(F.col("text")).alias("text"))
    return Repaired(edits, report)


def text_digests(edits: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation: ``role:text`` lines joined by newlines.

    Texts stream through in order, so no conversation is held in memory.
    """
    lines = edits.where("edit <> 'D'").select("conv_id", "position", "nth", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "nth").select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((c.as_py(), line.as_py()) for b in batches for c, line in zip(b["conv_id"], b["line"]))
        for conv_id, own in groupby(turns, key=lambda t: t[0]):
            digest = sha256(next(own)[1].encode())
            for _, line in own:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = to_arrow_type(edits.schema["conv_id"].dataType)
    return ordered.mapInArrow(run, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _plan(segments: DataFrame) -> dict:
    """For conversations in several segments: each one's first state, the costs behind it, the code before it and whether it is the last."""
    several = segments.groupBy(F.col("conv_id").alias("of")).agg(F.count("*").alias("n")).where("n > 1")
    long = segments.join(several, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "segment", "codes")
    conv = segments.schema["conv_id"].dataType.simpleString()

    def costs(convs: list, numbers: list, codes: list) -> Iterator[tuple]:
        for conv_id, number, own in zip(convs, numbers, codes):
            yield conv_id, number, transfer(bytes(own)), own[-1]

    found = map_batches(long, costs, f"conv_id {conv}, segment long, costs array<array<double>>, last int").collect()
    found.sort(key=lambda r: (str(r.conv_id), r.segment))
    behind = {}
    for _, own in groupby(found, key=lambda r: r.conv_id):
        after = FINISH
        for r in reversed(list(own)):
            behind[r.conv_id, r.segment] = after
            after = _level(tuple(min(c + a for c, a in zip(row, after)) for row in r.costs))[0]

    def ends(convs: list, numbers: list, codes: list) -> Iterator[tuple]:
        for conv_id, number, own in zip(convs, numbers, codes):
            yield conv_id, number, [walk(bytes(own), state, behind[conv_id, number])[1] for state in range(4)]

    reached = {(r.conv_id, r.segment): r.states for r in map_batches(
        long, ends, f"conv_id {conv}, segment long, states array<int>").collect()} if found else {}
    plan = {}
    for _, own in groupby(found, key=lambda r: r.conv_id):
        state, previous, own = START, [], list(own)
        for r in own:
            key = r.conv_id, r.segment
            plan[key] = state, behind[key], previous, r is own[-1]
            state, previous = reached[key][state], [r.last]
    return plan
