"""Repaired conversations against a search over all edit sequences.

All conversations are made up for the tests.
"""

import hashlib
import heapq
import random

from fairprice.llm import turns

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def cheapest(rows):
    """Edit sequences in the order of cost, then letters, until one is sound."""
    heap = [(0, "", 0, 0, ())]
    done = set()
    while True:
        cost, edits, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        role, text, fault = rows[at] if at < len(rows) else ("", "", "end")
        late, stays = int(fault == "truncated"), fault in (None, "truncated")
        for letter, to in NEXT[state].items():
            if letter != "s":
                new = {"u": "user", "a": "assistant"}[letter]
                heapq.heappush(heap, (cost + 2, edits + "I", at, to, (*out, f"{new}:")))
                if stays:
                    heapq.heappush(heap, (cost + 2 + late, edits + "R", at + 1, to, (*out, f"{new}:{text}")))
            if stays and role[:1] == letter:
                heapq.heappush(heap, (cost + late, edits + "K", at + 1, to, (*out, f"{role}:{text}")))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, out))


def told(rows):
    """Faults of rows that are in order."""
    seen = set()
    for role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")
        yield role, text, ("blank" if not end else "duplicate" if (role, text) in seen else
                           None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(5)
    talks = {k: [(pick.choice(["user", "assistant", "system", None, "tool", "user"]),
                  pick.choice([None, " \t", "yes.", "no", f"text {i}.", f"text {i}! ", f"text {i}"]))
                 for i in range(pick.randint(1, 12))] for k in range(80)}
    talks[None] = [("user", f"question {i}?") for i in range(30)]
    rows = [(k, i, role, text, "kept out") for k, talk in talks.items() for i, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    for block in (None, 3):  # short blocks: most conversations cross several
        found = {r.conv_id: r for r in turns.repair_report(table, block).collect()}
        assert found.keys() == talks.keys()
        for key, talk in talks.items():
            marked, got = list(told(talk)), found[key]
            cost, audit, lines = cheapest(marked)
            assert (got.cost, got.audit) == (cost, audit)
            assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
            assert [got.blank, got.duplicate, got.truncated] == [
                sum(f == fault for *_, f in marked) for fault in ("blank", "duplicate", "truncated")]
            assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))


def test_gaps_and_missing_turns(spark):
    rows = [(1, t, "user", "a.") for t in (None, 2, 2, 5)] + [(2, None, "user", "b.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.gaps for r in turns.repair_report(table).collect()} == {1: 2, 2: 0}
    assert turns.repair_report(table.where("false")).collect() == []
