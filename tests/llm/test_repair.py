"""Conversation repair against a search over all edit scripts, on made-up turns."""

from __future__ import annotations

import heapq
import random

import pytest

from fleetlens.llm import repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
TURNS = "conv_id long, turn long, role string, text string, step string, cost string"


def searched_script(rows):
    """Cheapest, then alphabetically first script, found by trying whole scripts in that order."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, script, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return script
        heapq.heappush(waiting, (cost + 2, script + "I", at, NEXT[last]))
        if at == len(rows):
            continue
        role, fault = rows[at]
        heapq.heappush(waiting, (cost + 3, script + "D", at + 1, last))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            heapq.heappush(waiting, (cost + 2 + extra, script + "R", at + 1, NEXT[last]))
            if (last, role[:1]) in MAY_FOLLOW:
                heapq.heappush(waiting, (cost + extra, script + "K", at + 1, role[:1]))


@pytest.mark.parametrize("prime", [repair.PRIME, 5])  # hashes modulo 5 collide all the time
def test_scripts_match_a_search_over_all_scripts(monkeypatch, prime):
    monkeypatch.setattr(repair, "PRIME", prime)
    draw = random.Random(1)
    for _ in range(1500):
        rows = [(draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 9))]
        assert repair.cheapest_script(rows) == searched_script(rows)


def test_repaired_turns_and_faults(spark):
    # Made-up turns: a good pair, a repeated answer, a blank turn, a lone answer, missing numbers and null columns.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 5, "user", " \n"),
        (2, 3, "assistant", "No end"), (2, None, "system", "Be kind."), (None, 0, None, "x!"), (3, 0, "user", None),
    ]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], TURNS)
    edits = repair.repair_conversations(table)
    kept = {}
    for r in sorted(edits.where("edit != 'D'").collect(), key=lambda r: r.step):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert kept == {
        1: [("user", "Hello."), ("assistant", "Yes?")],
        2: [("system", "Be kind."), ("user", ""), ("assistant", "No end")],
    }
    assert [(r.edit, r.cost) for r in edits.where("conv_id is null").collect()] == [("D", 3)]  # cheaper than a new role and an answer
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(edits).collect()}
    assert found[1] == (3, 1, 1, 0, 1, 6) and found[2] == (0, 0, 0, 1, 1, 3) and found[3] == (0, 1, 0, 0, 0, 3)


def test_no_conversations_need_no_edits(spark):
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
