"""Conversation repair against a plain search, on made-up chat turns."""

import random
from hashlib import sha256
from itertools import product

import pytest

from supplyline.llm import dialogue

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


def cheapest(turns):
    """Try every combination of edits, with up to two messages inserted before each turn and at the end."""
    best = None
    for edits in product("DKR", repeat=len(turns)):
        for inserts in product(range(3), repeat=len(turns) + 1):
            cost, audit, roles = 5 * sum(inserts), "", ""

            def due():
                return "u" if roles[-1:] in ("", "s", "a") else "a"

            for edit, n, (role, fault) in zip([*edits, ""], inserts, [*turns, ("", None)]):
                for _ in range(n):
                    audit, roles = audit + "I", roles + due()
                audit += edit
                cost += {"D": 2, "R": 1}.get(edit, 0) + 5 * (edit in ("K", "R") and fault == "truncated")
                if edit in ("K", "R"):
                    roles += role[:1] if edit == "K" else due()
                    cost += 1000 * (fault in ("blank", "duplicate"))
            body = roles.removeprefix("s")
            if body == "ua" * (len(body) // 2) and (body or not roles) and cost < 1000:
                best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("seed", range(40))
def test_repair_is_the_cheapest_whatever_the_parts(seed):
    pick = random.Random(seed)
    turns = [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), pick.choice(FAULTS)) for _ in range(pick.randint(0, 4))]
    want = cheapest(turns)
    for _ in range(3):
        at = sorted(pick.choices(range(len(turns) + 1), k=2))
        pieces = [p for p in (turns[:at[0]], turns[at[0]:at[1]], turns[at[1]:]) if p]
        parts = []
        for piece in pieces:
            found = [{"entry": e, "exit": x, "cost": c, "audit": a} for e in ("", "s", "u", "a") for x, (c, a) in dialogue.ways(piece, e).items()]
            order = sorted({way["audit"] for way in found})
            parts.append([way | {"rank": order.index(way["audit"])} for way in found])
        chosen, closing = dialogue.choose_ways(parts)
        assert (sum(way["cost"] for way in chosen) + 5 * closing, "".join(way["audit"] for way in chosen) + "I" * closing) == want


def test_conversations_of_any_length(spark):
    fine = [("system", "Be brief."), *[("user", "Why {}?"), ("assistant", "So {}.")] * 700]
    rows = [(text.format(k), role, 1, k, "x") for k, (role, text) in enumerate(fine)]
    del rows[301]  # an answer is missing
    rows += [("Hi!", "user", 2, None, "x"), ("Hi!", "user", 2, None, "x"), (None, "assistant", 2, 1, "x"), ("Yes", "assistant", 2, 2, "x"), ("Bye.", None, 2, 3, "x")]
    rows += [("", "user", 3, 0, "x"), ("Alone.", "user", None, 0, "x")]
    turns = spark.createDataFrame(rows, "text string, role string, conv_id long, turn long, audit string")
    parts = dialogue.repair(spark, turns)
    found = {row.conv_id: row for row in dialogue.report(parts).collect()}
    messages = [f"{role}:{text.format(k)}" for k, (role, text) in enumerate(fine)]
    without = [*messages[:301], *messages[303:]]  # removing the question costs less than making up an answer
    assert found[1].cost == 2 and found[1].audit.count("D") == 1 and found[1].illegal == 1
    assert found[1].sha256 in {sha256("\n".join(x).encode()).hexdigest() for x in (without, [*messages[:300], *messages[302:]])}
    assert [found[2][c] for c in ("blank", "duplicate", "truncated", "cost", "audit")] == [1, 1, 1, 7, "KDDDR"]
    assert (found[3].audit, found[3].cost, found[3].sha256) == ("D", 2, sha256(b"").hexdigest())
    assert (found[None].audit, found[None].cost) == ("D", 2)
    assert max(len(row.messages) for row in parts.collect()) <= 512


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "text string, role string, conv_id string, turn int")
    assert dialogue.report(dialogue.repair(spark, turns)).collect() == []
