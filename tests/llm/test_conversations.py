"""Conversation repair against trying every sequence of edits."""

import random
import re

import pytest

from loanframe.llm import conversations
from loanframe.llm.conversations import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"


def _best(turns):
    """(cost, audit) by trying every edit sequence with at most three insertions in a row, written without the search's states."""
    found = []

    def extend(place, roles, cost, audit, inserted):
        if cost > 2 * len(turns) or not re.match(r"(s?(ua)*u?)\Z", roles):
            return  # deleting every turn is cheaper
        if place == len(turns) and re.match(r"(s?(ua)+)?\Z", roles):
            found.append((cost, audit))
        if inserted < 3:
            for role in "ua":
                extend(place, roles + role, cost + 5, audit + "I", inserted + 1)
        if place < len(turns):
            turn = turns[place]
            extend(place + 1, roles, cost + 2, audit + "D", 0)
            if turn != "-":
                short = 5 if turn.isupper() else 0
                extend(place + 1, roles + turn.lower(), cost + short, audit + "K", 0)
                for role in "ua":
                    extend(place + 1, roles + role, cost + 1 + short, audit + "R", 0)

    extend(0, "", 0, "", 0)
    return min(found)


@pytest.mark.parametrize("block", [2, 256])
def test_edits_are_the_cheapest_and_least(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    draw = random.Random(5)
    for _ in range(200):
        turns = "".join(draw.choice("suaoSUAO-uaua") for _ in range(draw.randint(0, 5)))
        assert cheapest_edits(turns) == _best(turns), turns


def test_long_conversations_are_repaired_block_by_block():
    assert cheapest_edits("ua" * 5_000) == (0, "K" * 10_000)


def test_faults_and_repair_of_small_conversations(spark):
    # All turns are made up for the test.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", None), (1, 1, "user", "Hi!", None), (1, 4, "user", "Well?", None),
            (2, None, None, None, None), (2, None, "user", "\t\x0b", None),
            (3, 0, "assistant", "Hello.", None), (3, 1, "assistant", "cut off", None),
            (None, 0, "user", "Why?", None), (None, 1, "assistant", "So.", None)]
    found = {row["conv_id"]: row for row in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][name] for name in counts] == [2, 0, 1, 0, 2, 3, "KKDR"]
    assert [tuple(turn) for turn in found[1]["repaired"]] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Well?")]
    assert [found[2][name] for name in counts] == [0, 2, 0, 0, 1, 4, "DD"] and found[2]["repaired"] == []
    assert [found[3][name] for name in counts] == [0, 0, 0, 1, 1, 4, "DD"]
    assert [tuple(turn) for turn in found[None]["repaired"]] == [("user", "Why?"), ("assistant", "So.")]


def test_no_turns_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
