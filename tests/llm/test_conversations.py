"""Repaired conversations against a search through all edits, on made-up turns."""

import heapq
import random
import re

from corpus_bayes.llm import conversations

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and repaired turns by trying edits in order of cost, then name."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        after = FOLLOWS[last]
        heapq.heappush(heap, (cost + 5, edits + "I", at, after, (*kept, (NAMES[after], ""))))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, kept))
        if faults[at] not in ("blank", "duplicate"):
            more = 5 if faults[at] else 0
            heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, after, (*kept, (NAMES[after], text))))
            if role[:1] == after or (role[:1] == "s" and last == ""):
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, role[:1], (*kept, (role, text))))


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for r in conversations.repair(turns.selectExpr("*", "1 as edit", "2 as place")).collect():
        found.setdefault(r.conv_id, []).append(r)
    return turns, found


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng, rows = random.Random(4), []
    for conv in range(400):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 30])):
            rows.append((conv, turn, rng.choice(["system", "user", "assistant", "tool", "user", "assistant"]), rng.choice(["", "a.", "b", f"c{turn}!", f"d{turn}?", f"e{turn}"])))
    turns, found = repaired(spark, rows)
    summary = {r.conv_id: r for r in conversations.summarise(conversations.repair(turns)).collect()}
    for conv in range(400):
        cost, edits, kept = cheapest([r[1:] for r in rows if r[0] == conv])
        assert "".join(r.edit for r in found[conv]) == edits == summary[conv].audit
        assert [(r.role, r.text) for r in found[conv] if r.edit != "D"] == kept
        assert summary[conv].cost == cost


def test_long_conversations_and_odd_turns(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(30_001)]
    odd = [(None, None, None, None), (None, 3, "user", "x."), (2, None, "user", "y."), (2, 7, "user", "y."), (2, 2**62, "", "z" * 100_000 + "."), (2, -(2**62), "assistant", "é!")]
    turns, found = repaired(spark, long + odd)
    assert "".join(r.edit for r in found[1]) == "K" * 30_000 + "D"
    assert "".join(r.edit for r in found[None]) == "DD"
    assert [(r.turn, r.edit) for r in found[2]] == [(None, "K"), (-(2**62), "K"), (7, "D"), (2**62, "D")]
    assert {r.conv_id: r.gaps for r in conversations.summarise(conversations.repair(turns)).collect()} == {1: 0, None: 0, 2: 2**63 - 1 - 1}


def test_no_turns_give_no_repairs(spark):
    turns, found = repaired(spark, [])
    assert found == {} and conversations.summarise(conversations.repair(turns)).count() == 0
