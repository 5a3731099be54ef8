"""Repairs of made-up conversations against a plain shortest-path search."""

import hashlib
import heapq
import random

import pytest

from tripflow.llm import conversation_repair
from tripflow.llm.reports import conversation_repairs

WHITE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn int, role string, text string, state int, edits string, chunk int"


def _faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        blank, cut_off = not text.strip(WHITE), not text.rstrip(WHITE).endswith((".", "!", "?"))
        faults.append("b" if blank else "d" if (role, text) in seen else "t" if cut_off else "-")
        seen.add((role, text))
    return faults


def _cheapest(turns, faults):
    """Cost, edits and repaired turns: the least of all (cost, edits) by Dijkstra's algorithm."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(heap, (cost + 3, edits + "I", at, due, (*out, (name, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, due, (*out, (name, text))))
                if role[:1] == due or (last, role[:1]) == ("", "s"):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*out, (role, text))))


def _expected(turns):
    turns = sorted(((t, role or "", text or "") for t, role, text in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults, numbers = _faults(turns), {t for t, _, _ in turns if t is not None}
    cost, edits, repaired = _cheapest(turns, faults)
    initials = [role[:1] for _, role, _ in turns]
    lines = "\n".join(f"{role}:{text}" for role, text in repaired)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest(),
    }


def _conversations():
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "Well", "", None, " \n", "Ends here. \t", "a" * 30_000 + ".", *(f"Sentence {n}." for n in range(20))]
    roles = ["user", "assistant"] * 5 + ["system", None, "tool", "User", ""]
    made = {n: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for n in range(120)}
    made[500] = [(n, draw.choice(roles), draw.choice(texts) if n % 3 else f"Line {n}.") for n in range(150)]
    made[501] = [(1, "user", "Same.")] * 70
    made[502] = [(n, "user" if n % 2 == 0 else "assistant", f"Line {n}.") for n in range(61)]
    return made


@pytest.mark.parametrize("chunk_bits", [1, 3, 13])
def test_repairs_equal_a_shortest_path(spark, monkeypatch, chunk_bits):
    """Small chunks split the conversations, so costs and states have to pass from chunk to chunk."""
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", chunk_bits)
    made = _conversations()
    rows = [(conv_id, *turn, 1, "x", 2) for conv_id, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    wanted = spark.createDataFrame([(n,) for n in [*made, 999, 999]], "conv_id long")
    got = {row["conv_id"]: row.asDict() for row in conversation_repairs(turns, wanted).collect()}
    assert got.keys() == made.keys() | {999}
    for conv_id, found in got.items():
        assert found == {"conv_id": conv_id} | _expected(made.get(conv_id, []))


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(turns, turns.select("conv_id")).isEmpty()


def test_repaired_turns_keep_their_texts(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Because."), (2, 0, "assistant", "Hello.")],
                                  "conv_id long, turn int, role string, text string")
    ordered = conversation_repair.order_turns(turns)
    edited = conversation_repair.find_edits(conversation_repair.chunk_turns(ordered))
    repaired = conversation_repair.apply_edits(ordered, edited).orderBy("row_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in repaired] == [
        (1, "system", "Be brief."), (1, "user", "Why?"), (1, "assistant", "Because."), (2, "user", ""), (2, "assistant", "Hello."),
    ]


def test_recomputing_stops_where_costs_differ_by_a_constant(monkeypatch):
    """A chunk of ordinary turns forgets the costs behind it after a few turns."""
    turns, guess, real = ["u-", "a-"] * 500, conversation_repair.AT_END, (3, 0, 6, 1)
    leaving = conversation_repair.fix_up(turns, None, guess, None)
    calls, costs = [], conversation_repair.costs_before
    monkeypatch.setattr(conversation_repair, "costs_before", lambda *given: calls.append(given) or costs(*given))
    assert conversation_repair.fix_up(turns, guess, real, leaving) == leaving
    assert len(calls) < 20
