"""Repairs are the cheapest of all possible ones."""

import itertools
import random
import re

import pytest

from handloom.llm import turn_repair
from handloom.llm.turn_repair import Costs, cheapest_edits, repair_conversations


def every_repair(rows, costs):
    """All (cost, edits) that give a sound conversation, by trying everything."""
    size, found = len(rows) // 2, []
    for letters in itertools.product("DKR", repeat=size):
        if any(rows[2 * i + 1] == "d" and e != "D" for i, e in enumerate(letters)):
            continue
        for n in range(size + 2):
            for gaps in itertools.combinations_with_replacement(range(size + 1), n):
                edits = "".join("I" * gaps.count(i) + e for i, e in enumerate((*letters, "")))
                row, options = 0, [""]
                for e in edits:
                    if e != "I":
                        row += 1
                    new = [""] if e == "D" else [rows[2 * row - 2]] if e == "K" else ["u", "a"]
                    options = [o + r for o in options for r in new]
                if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                    cost = n * costs.insert + sum(
                        costs.delete if e == "D" else (e == "R") * costs.rerole
                        + (rows[2 * i + 1] == "t") * costs.truncated for i, e in enumerate(letters))
                    found.append((cost, edits))
    return found


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=2, delete=7, insert=1, truncated=0)])
def test_least_cost_and_first_edits(costs):
    rng = random.Random(12)
    for size in [0, 1, 2, 3, 4] * 12:
        rows = "".join(rng.choice("suuaa-") + rng.choice("---td") for _ in range(size))
        assert cheapest_edits(rows, costs) == min(every_repair(rows, costs)), rows


def test_stretches_join_to_the_same_repair(monkeypatch):
    rng = random.Random(13)
    for _ in range(40):
        rows = "".join(rng.choice("suuaa") + rng.choice("---td") for _ in range(30))
        whole = cheapest_edits(rows, Costs())
        monkeypatch.setattr(turn_repair, "STRETCH", 4)
        assert cheapest_edits.__wrapped__(rows, Costs()) == whole
        monkeypatch.undo()


def test_repaired_rows(spark):
    # Made-up chats: sound, repeated and cut-off rows, two users in a row, nulls, nothing worth keeping.
    chats = {1: [(0, "system", "Hi."), (1, "user", "A?"), (2, "assistant", "B.")],
             2: [(0, "user", "A?"), (0, "user", "A?"), (3, "user", "B. ")],
             3: [(None, None, "x."), (1, "user", None), (2, "user", "cut")],
             None: [(0, "user", "A?"), (1, "assistant", "no end"), (2, "assistant", "End!\n")]}
    df = spark.createDataFrame([(c, *row, 5) for c, rows in chats.items() for row in rows],
                               "conv_id long, turn long, role string, text string, cost int")
    edits, repaired = repair_conversations(df)
    assert {r["conv_id"]: tuple(r)[1:] for r in edits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 3, "KDR"), 3: (0, 1, 0, 1, 2, 6, "DDD"),
        None: (0, 0, 0, 1, 1, 2, "KDK")}
    texts = {}
    for r in repaired.orderBy("number").collect():
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert texts == {1: [row[1:] for row in chats[1]], 2: [("user", "A?"), ("assistant", "B. ")],
                     None: [("user", "A?"), ("assistant", "End!\n")]}
    assert repair_conversations(df.limit(0))[0].count() == 0
