import random
from functools import lru_cache

import pytest
from pyspark.sql import Row

from tablelab.llm import conversations
from tablelab.llm.conversations import Edits, Repair, comes_before, common, repair_report, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, place int, edit int"


def cheapest(turns):
    """Cost and letters of the best repair, from the last turn back; turns are (initial, broken, truncated)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, end, inserted):
        found = [(0, "")] if i == len(turns) and end in ("", "a") else []
        if inserted < 2:
            to = follow[end][-1]
            cost, letters = best(i, to, inserted + 1)
            found.append((cost + 2, "I" + letters))
        if i < len(turns):
            initial, broken, truncated = turns[i]
            cost, letters = best(i + 1, end, 0)
            found.append((cost + 3, "D" + letters))
            if not broken:
                if initial and initial in follow[end]:
                    cost, letters = best(i + 1, initial, 0)
                    found.append((cost + truncated, "K" + letters))
                cost, letters = best(i + 1, follow[end][-1], 0)
                found.append((cost + 2 + truncated, "R" + letters))
        return min(found, default=(10 ** 9, ""))

    return best(0, "", 0)


def made_up_turns(rng, n):
    """Random turns, made up for the test, as (turn, role, text, fault)."""
    roles = ["user", "assistant", "system", "tool", " "]
    return [(i, rng.choices(roles, [8, 8, 3, 1, 1])[0], "x" * rng.randint(0, 9), rng.choice([None] * 4 + ["blank", "truncated"]))
            for i in range(n)]


@pytest.mark.parametrize("waiting", [1 << 22, 1, 900])
def test_cheapest_edits(monkeypatch, waiting):
    monkeypatch.setattr(conversations, "_WAITING", waiting)
    rng = random.Random(5)
    for _ in range(600):
        turns = made_up_turns(rng, rng.randint(1, 14))
        work, rows = Repair(), []
        for turn in turns:
            rows += work.add(*turn)
        rows += work.finished()
        audit = "".join(row[1] for row in rows)
        cost = sum(conversations.COSTS[row[1]] + (row[2] == "truncated" and row[1] != "D") for row in rows)
        assert (cost, audit) == cheapest(tuple((r[:1] if r[:1] in "sua" else "", f == "blank", f == "truncated")
                                               for _, r, _, f in turns))
        roles = "".join(row[5][0] for row in rows if row[5])
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"


def test_long_conversation_is_forgotten_on_the_way(monkeypatch):
    monkeypatch.setattr(conversations, "_WAITING", 20_000)
    work, most, n = Repair(), 0, 0
    for turn in made_up_turns(random.Random(1), 20_000):
        n += len([row for row in work.add(*turn) if row[1] != "I"])
        most = max(most, len(work.turns))
    assert most < 500 and n + len([row for row in work.finished() if row[1] != "I"]) == 20_000


def test_equal_hashes_are_checked(monkeypatch):
    monkeypatch.setattr(conversations, "_MODULUS", 1)  # every list has the same hash
    a, b = Edits(), Edits()
    for x, y in zip("KKDKI", "KKRKD"):
        a, b = Edits(a, x), Edits(b, y)
    assert common(a, b) == 2 and comes_before(a, b) and not comes_before(b, a)


def test_repaired_turns(spark):
    # Made-up conversations.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Why"),
            (2, 0, "user", "A."), (2, 0, "user", "A."), (2, None, None, None), (2, 1, "assistant", ""),
            (None, 3, "assistant", "b."), (None, 1, "user", "a.")]
    frame = spark.createDataFrame([(*r, 7, 8) for r in rows], TURNS)
    repaired = repaired_turns(frame)
    got = {}
    for r in repaired.collect():
        got.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text))
    assert got[1] == [("K", None, "system", "Be kind."), ("K", None, "user", "Hi!"), ("K", None, "assistant", "Hello."),
                      ("D", "truncated", None, "Why")]
    assert [e[:2] for e in got[2]] == [("D", "blank"), ("K", None), ("D", "duplicate"), ("D", "blank"), ("I", None)]
    assert [e[2:] for e in got[None]] == [("user", "a."), ("assistant", "b.")]
    report = {r.conv_id: r for r in repair_report(repaired).collect()}
    assert report[1][1:8] == (1, 0, 0, 1, 0, 3, "KKKD")
    assert report[2][1:8] == (0, 2, 1, 0, 2, 11, "DKDDI")
    assert report[None] == Row(conv_id=None, gaps=1, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="KK",
                               repaired_sha256=conversations.sha256(b"user:a.\nassistant:b.").hexdigest())
    assert repair_report(repaired_turns(frame.limit(0))).count() == 0
