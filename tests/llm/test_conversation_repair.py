"""Conversation repair against trying every edit, and its summary against a plain walk through the turns."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchbook.llm import conversation_repair as cr


def cheapest_plainly(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the best repair: the least of all, then the first in alphabetical order."""
    best = {(0, 0): (0, "")}
    # Two inserts in a row suffice anywhere, as more only add cost.
    for place in range(len(turns) + 1):
        for _ in range(3):
            for last in range(4):
                if (place, last) in best:
                    cost, edits = best[place, last]
                    key, new = (place, cr.NEXT[last]), (cost + 3, edits + "I")
                    best[key] = min(best.get(key, new), new)
        if place == len(turns):
            break
        speaker, fault = divmod(turns[place], 4)
        for last in range(4):
            if (place, last) not in best:
                continue
            cost, edits = best[place, last]
            ways = [(4, "D", last)]
            if fault in (0, 3):
                if speaker == cr.NEXT[last] or (speaker == 1 and last == 0):
                    ways.append((fault, "K", speaker))
                ways.append((3 + fault, "R", cr.NEXT[last]))
            for more, edit, after in ways:
                new = (cost + more, edits + edit)
                best[place + 1, after] = min(best.get((place + 1, after), new), new)
    return min(best[key] for key in ((len(turns), 0), (len(turns), 3)) if key in best)


@pytest.mark.parametrize("piece", [1, 3, 32])
def test_edits_are_the_cheapest_and_first(piece, monkeypatch):
    monkeypatch.setattr(cr, "TURNS_AT_ONCE", piece)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.integers(0, 15), max_size=40).map(bytes))
    def check(turns):
        assert cr.cheapest_edits(turns) == cheapest_plainly(turns)[1]

    check()


def test_very_long_conversations_take_little_time():
    # Two hundred thousand turns of users only, the dearest kind to repair.
    assert len(cr.cheapest_edits(bytes([8]) * 200_000)) >= 200_000


def lines(spark, rows):
    """Repair made-up turns; the summary by conversation and the repaired turns."""
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv long, turn int, role string, text string, edit string, step int")
    edits = cr.repair_conversations(turns, "conv", "turn", "role", "text")
    return {r.conversation: r for r in cr.repair_summary(edits).collect()}, edits


def test_faults_counts_and_repaired_turns(spark):
    summary, edits = lines(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi. \n"), (1, 3, "assistant", " \t"),
        (1, 4, "user", "Bye!"), (1, 4, "user", "Bye!"),
        (2, 1, "assistant", "Late."), (2, None, "user", "Early?"), (2, 2, None, "Who?"), (2, 3, "tool", None),
        (None, 5, "user", "No number."), (3, 0, "user", ""),
    ])
    one = summary[1]
    assert (one.blank, one.duplicate, one.truncated, one.illegal, one.cost) == (1, 1, 1, 2, 14)
    assert one.audit == "KKKDKDI"
    kept = [r for r in edits.where("conversation = 1").orderBy("step").collect() if r.edit != "D"]
    text = "\n".join(f"{r.role}:{r.text}" for r in kept)
    assert text == "system:Be brief.\nuser:Hello there\nassistant:Hi. \n\nuser:Bye!\nassistant:"
    assert one.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert summary[2].audit == "KKDD"
    assert (summary[None].cost, summary[None].audit) == (3, "KI")
    assert (summary[3].audit, summary[3].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())


def test_no_turns(spark):
    assert lines(spark, [])[0] == {}
