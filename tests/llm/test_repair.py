"""Conversation repair against an exhaustive search over edits."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from mapsheets.llm import queries, repair

ROLES = ("system", "user", "assistant", "tool")


def cheapest(turns):
    """Cost and ASCII-least initials by a uniform-cost search over (cost, edits); and the repaired (role, text) rows."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if (i, roles[-1:], roles == "s") in done:
            continue
        done.add((i, roles[-1:], roles == "s"))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out), faults
        steps = [(2, "I", i, r, "") for r in ROLES[1:3]]
        if i < len(turns):
            role, text = turns[i]
            steps.append((3, "D", i + 1, None, ""))
            if faults[i] not in ("blank", "duplicate"):
                more = int(faults[i] == "truncated")
                steps += [(more, "K", i + 1, role, text)] + [(2 + more, "R", i + 1, r, text) for r in ROLES[1:3]]
        for price, initial, at, role, text in steps:
            now = roles + (role[:1] if role else "")
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, audit + initial, at, now, out + ((role, text),) if role else out))


def made_up(draw, n):
    """Turns made up for the test, with blanks, repeats and wrong roles."""
    return [(draw.choice(ROLES), draw.choice(["", " \t", "Yes.", "No!  ", "cut", f"text {draw.random()}."])) for _ in range(n)]


@pytest.mark.parametrize("segment", [16, 2])
def test_edits_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)  # 2: most conversations lie in several segments
    draw = random.Random(8)
    chats = {i: made_up(draw, draw.randint(1, 14)) for i in range(150)}
    rows = [(i, t, *turn, 0) for i, turns in chats.items() for t, turn in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    edits, report = repair.repair(table)
    texts = {}
    for r in sorted(edits.where("edit <> 'D'").collect(), key=lambda r: (r.position, r.nth)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: r for r in report.collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        cost, audit, repaired, faults = cheapest(turns)
        roles = [role[0] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert texts.get(i, []) == repaired
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (got[i].illegal, got[i].gaps) == (illegal, 0)


def test_odd_turns(spark):
    # made-up turns with nulls in every column, repeated turn numbers and repeated rows
    rows = [(None, 3, "user", "Hello."), (None, 7, "assistant", "Hi."), (1, None, None, None), (1, 2, "user", "Yes."), (1, 2, "user", "Yes."),
            (2, None, "user", "word " * 50_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    edits, report = repair.repair(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {None: (3, 0, 0, 0, 0, 0, "KK"), 1: (0, 1, 1, 0, 2, 8, "DKDI"), 2: (0, 0, 0, 0, 0, 2, "KI")}
    assert edits.where("conv_id = 2 and edit = 'I'").first().role == "assistant"
    edits, report = repair.repair(table.limit(0))
    assert edits.count() == report.count() == 0


def test_digests_of_repaired_texts(spark):
    # made-up turns; the third conversation has lost all of its turns
    table = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "tool", "Hi."), (2, 0, "user", " ")],
                                  "conv_id long, turn int, role string, text string")
    known = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in queries.repaired_chats(table, known).collect()}
    sums = {i: sha256(t.encode()).hexdigest() for i, t in {1: "user:Hello.\nassistant:Hi.", 2: "", 3: "", None: ""}.items()}
    assert {i: r.repaired_sha256 for i, r in got.items()} == sums
    assert tuple(got[3])[1:-1] == (0, 0, 0, 0, 0, 0, "") and got[1].audit == "KR" and got[2].audit == "D"
