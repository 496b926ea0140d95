"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from paddock.llm import conversations


def exhaustive(symbols: str, insertions: int) -> tuple[int, str]:
    """The least (cost, audit) over all edits with at most so many insertions."""
    found = []

    def go(place, left, cost, audit, roles):
        if place == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if left:
            for role in "ua":
                go(place, left - 1, cost + 5, audit + "I", roles + role)
        if place < len(symbols):
            symbol = symbols[place]
            go(place + 1, left, cost + 2, audit + "D", roles)
            if symbol != "-":
                extra = 5 if symbol.isupper() else 0
                go(place + 1, left, cost + extra, audit + "K", roles + symbol.lower())
                for role in "ua":
                    go(place + 1, left, cost + extra + 1, audit + "R", roles + role)

    go(0, insertions, 0, "", "")
    return min(found)


def test_repairs_equal_an_exhaustive_search():
    short = ["".join(s) for n in range(4) for s in itertools.product("suaxUA-", repeat=n)]
    rng = random.Random(1)
    longer = ["".join(rng.choices("ssuuuaaaxSUA-", k=5)) for _ in range(60)]
    for symbols in short + longer:
        assert conversations.cheapest_repair(symbols)[:2] == exhaustive(symbols, 2), symbols


def test_a_very_long_conversation_is_searched_quickly():
    cost, audit, turns = conversations.cheapest_repair("u" * 20_000)
    assert (cost, len(audit), len(turns)) == (10_000, 20_000, 20_000)


def test_repaired_conversations(spark):
    rows = [
        # A system turn, a repeated turn, a gap at 3 and a last turn that breaks off.
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 4, "user", "And then"),
        # Nulls: no number, no text, no role.
        (2, None, "user", None), (2, 5, None, "Who?"),
        (None, 0, "assistant", "No id."),
        (3, 0, "user", "Long. " * 200_000), (3, 1, "assistant", " \t\n"),
    ]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, present string, turns int")
    ids = spark.createDataFrame([(1,), (1,), (4,)], "conv_id long")
    got = {r["conv_id"]: r for r in conversations.repaired(df, ids).collect()}
    assert set(got) == {1, 2, 3, 4, None}

    def facts(key):
        return tuple(got[key][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    assert facts(1) == (1, 0, 1, 1, 1, 4, "KKDKD")
    assert [tuple(t) for t in got[1]["repaired"]] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]
    assert facts(2) == (0, 1, 0, 0, 1, 4, "DD")
    assert facts(None) == (0, 0, 0, 0, 0, 2, "D")
    assert facts(3) == (0, 1, 0, 0, 0, 4, "DD")
    assert facts(4) == (0, 0, 0, 0, 0, 0, "") and got[4]["repaired"] == []


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repaired(empty).count() == 0
