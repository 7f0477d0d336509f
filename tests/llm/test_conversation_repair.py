"""Conversation repair against a search over all edits, added turns included."""

from __future__ import annotations

import hashlib
import random
import re

from sparkmart.llm import conversation_repair as repair


def cheapest(turns: list[tuple[str, str, str | None]], added: int = 2) -> tuple[int, str, str]:
    """Every sequence of edits, written out: (cost, letters, repaired text) of the best."""
    found = []

    def extend(i: int, left: int, cost: int, letters: str, kept: list[str]) -> None:
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(k[0] for k in kept)):
            found.append((cost, letters, "\n".join(kept)))
        if left:
            for role in ("user", "assistant"):
                extend(i, left - 1, cost + 5, letters + "I", [*kept, role + ":"])
        if i < len(turns):
            role, text, fault = turns[i]
            extend(i + 1, left, cost + 2, letters + "D", kept)
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                extend(i + 1, left, cost + more, letters + "K", [*kept, f"{role}:{text}"])
                for name in ("user", "assistant"):
                    extend(i + 1, left, cost + more + 1, letters + "R", [*kept, f"{name}:{text}"])

    extend(0, added, 0, "", [])
    cost, letters, text = min(found)
    return cost, letters, hashlib.sha256(text.encode()).hexdigest()


def test_edits_equal_those_of_a_full_search():
    rng = random.Random(7)
    for n in range(7):
        for _ in range(12):
            turns = [(rng.choice(["user", "user", "assistant", "assistant", "system", " ", "ux"]), f"t{i}.",
                      rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(n)]
            found = repair.Repair()
            for turn in turns:
                found.add(*turn)
            assert found.best() == cheapest(turns), turns


def test_long_conversations_keep_the_order_of_ties():
    rng = random.Random(8)
    turns = [(rng.choice(["user", "assistant", "system"]), f"t{i}.", rng.choice([None, None, None, "truncated", "duplicate"])) for i in range(200)]
    whole, parts = repair.Repair(), repair.Repair(width=8)
    for turn in turns:
        whole.add(*turn)
        parts.add(*turn)
        assert parts.best() == whole.best()


def test_reports(spark):
    rows = [  # made-up chats with planted faults
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!\n"),
        (2, None, "user", "First."), (2, 3, "assistant", "Half of"), (2, 6, "user", "First."), (2, 6, "user", " \t"),
        (3, 0, None, None), (4, 5, "assistant", "Alone."), (None, 1, "user", "Tea?"), (None, 2, "user", "Tea.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, copy int")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r.conv_id: r for r in repair.repaired_conversations(turns, ids).collect()}
    assert len(got) == 6

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hello!\n"))
    assert tuple(got[2])[:8] == (2, 2, 1, 1, 1, 1, 8, "DDDD")
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 0, 2, "D")
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 1, 1, "KR", sha("user:Tea?\nassistant:Tea."))
    assert len(repair.repaired_conversations(turns.where("turn > 99")).collect()) == 0
