"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Each row is kept, given another role or deleted, and
turns without text may be inserted; :class:`Costs` prices the edits.  Rows without
words and repeated rows must go.

The edits of a conversation are a path through a lattice: a node is the number of
rows dealt with and the kind of turn written last.  Two searches by cost, one from
the start and one from the end, meet in the middle.  They go on until no path of
the least cost is left out, then the crossing whose edits read first in ASCII order
wins.  Long conversations are searched in stretches, whose best paths are joined.

Defined results: rows are put in order by turn (nulls first), then role, then text;
a null role or text counts as one space; a role is known by its first letter, and an
empty role is none; repeated rows count as duplicates; a null conv_id is one
conversation.  Only a few bytes a row of a conversation meet in one task, as its
edits are one value; its texts never do.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.ranking import rank_within
from .common import written

WHITE = " \t\n\v\f\r"
#: What may follow each kind of turn; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A conversation may end here.
ENDS = ("", "a")
STRETCH = 256
Node = tuple[int, str]


@dataclass(frozen=True)
class Costs:
    """Inserting must cost something.  ``truncated`` is added where a cut-off row stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def moves(rows: str, at: Node, costs: Costs) -> Iterator[tuple[Node, int, str]]:
    """The edits possible at a node: where each leads, its cost and its letter.

    ``rows`` has two letters a row: the role's first letter, and ``d`` where it
    must be deleted, ``t`` where it is truncated, else ``-``.
    """
    done, last = at
    if 2 * done < len(rows):
        role, fault = rows[2 * done:2 * done + 2]
        yield (done + 1, last), costs.delete, "D"
        if fault != "d":
            stays = costs.truncated if fault == "t" else 0
            if role in NEXT[last]:
                yield (done + 1, role), stays, "K"
            for new in ROLES:
                if new in NEXT[last]:
                    yield (done + 1, new), stays + costs.rerole, "R"
    for new in ROLES:
        if new in NEXT[last]:
            yield (done, new), costs.insert, "I"


class Lattice:
    """The nodes of a stretch of rows, with the edits that lead from and to each."""

    def __init__(self, rows: str, costs: Costs):
        self.size = len(rows) // 2
        nodes = [(done, last) for done in range(self.size + 1) for last in NEXT]
        self.out = {at: list(moves(rows, at, costs)) for at in nodes}
        self.into: dict[Node, list] = {at: [] for at in nodes}
        for at, edits in self.out.items():
            for to, cost, letter in edits:
                self.into[to].append((at, cost, letter))

    def cheapest(self, start: str, end: str) -> tuple[int, str] | None:
        """Cost and edits of the best path between two kinds of turn, over all rows.

        At one cost the forward search takes nodes with fewer rows done first and
        the backward search those with more, so that a node's least edits are
        known when it is taken, also where edits are free.
        """
        ahead: dict[Node, tuple[int, str]] = {}
        behind: dict[Node, tuple[int, str]] = {}
        forward, backward = [(0, 0, "", start)], [(0, -self.size, "", end)]
        least = float("inf")
        while forward and backward and forward[0][0] + backward[0][0] <= least:
            if forward[0][0] <= backward[0][0]:
                cost, done, edits, last = heapq.heappop(forward)
                at, mine, other = (done, last), ahead, behind
                if at not in mine:
                    for (to, kind), more, letter in self.out[at]:
                        heapq.heappush(forward, (cost + more, to, edits + letter, kind))
            else:
                cost, left, edits, last = heapq.heappop(backward)
                at, mine, other = (-left, last), behind, ahead
                if at not in mine:
                    for (source, kind), more, letter in self.into[at]:
                        heapq.heappush(backward, (cost + more, -source, letter + edits, kind))
            mine.setdefault(at, (cost, edits))
            if at in other:
                least = min(least, mine[at][0] + other[at][0])
        crossings = [(cost + behind[at][0], edits + behind[at][1])
                     for at, (cost, edits) in ahead.items() if at in behind]
        crossings += [(cost + more + behind[to][0], edits + letter + behind[to][1])
                      for at, (cost, edits) in ahead.items()
                      for to, more, letter in self.out[at] if to in behind]
        return min(crossings, default=None)


@lru_cache(100_000)
def cheapest_edits(rows: str, costs: Costs) -> tuple[int, str]:
    """The least cost of a conversation's edits, and their letters: Keep, Rerole, Delete, Insert."""
    best = {"": (0, "")}
    for i in range(0, max(1, len(rows)), 2 * STRETCH):
        stretch = Lattice(rows[i:i + 2 * STRETCH], costs)
        ways: dict[str, list] = {}
        for start, (cost, edits) in best.items():
            for end in NEXT if i + 2 * STRETCH < len(rows) else ENDS:
                if path := stretch.cheapest(start, end):
                    ways.setdefault(end, []).append((cost + path[0], edits + path[1]))
        best = {end: min(found) for end, found in ways.items()}
    return min(best.values())


def steps_of(edits: str, rows: str) -> list[tuple[int | None, str | None]]:
    """For each turn that results, the row it takes its text from and its role, if that is new."""
    steps, row, last = [], 0, ""
    for letter in edits:
        row += letter != "I"
        if letter == "D":
            continue
        last = rows[2 * row - 2] if letter == "K" else next(r for r in ROLES if r in NEXT[last])
        steps.append((None if letter == "I" else row, None if letter == "K" else ROLES[last]))
    return steps


def mark_faults(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with their place (from 1) in the conversation, and without texts each one's first fault."""
    spaced = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c)
                                              for c in ("role", "text")])
    placed = written(rank_within(spaced, ["conv_id"], [
        F.asc_nulls_first("turn"), F.col("role"), F.col("text")], "place"), "turns")
    last = F.right(F.rtrim(F.col("text"), F.lit(WHITE)), F.lit(1))
    told = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    light = placed.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
                          last.alias("last"), told.alias("told"))
    first = F.min("place").over(Window.partitionBy("conv_id", "told"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > first, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return placed, light.select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def repair_conversations(rows: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """The edits of every conversation, and the repaired rows.

    ``rows`` has conv_id, turn, role and text.  The first result has a row a
    conversation: missing turns (gaps), rows by first fault, pairs of neighbours
    whose roles may not follow each other (illegal), and cost and letters of the
    edits.  The second has conv_id, number (from 1), role and text.
    """
    placed, marked = mark_faults(rows)
    row = F.struct("place", "turn", F.when(F.col("initial") == "", "-").otherwise(
        F.col("initial")).alias("initial"), "fault")
    gathered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    mark = lambda r: F.when(r["fault"] == "truncated", "t").when(r["fault"].isNotNull(), "d").otherwise("-")
    letters = F.array_join(F.transform("rows", lambda r: F.concat(r["initial"], mark(r))), "")
    count = lambda fault: F.size(F.filter("rows", lambda r: r["fault"] == fault)).cast("long").alias(fault)
    turns = F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull()))
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)
    pairs = F.transform("rows", lambda r, i: F.concat(F.get("rows", i - 1)["initial"], r["initial"]))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))

    @F.pandas_udf("cost long, audit string, steps array<struct<place:int,role:string>>")
    def solve(coded: pd.Series) -> pd.DataFrame:
        found = [cheapest_edits(c, costs) for c in coded]
        return pd.DataFrame({"cost": [c for c, _ in found], "audit": [e for _, e in found],
                             "steps": [[{"place": p, "role": r} for p, r in steps_of(e, c)]
                                       for (_, e), c in zip(found, coded, strict=True)]})

    solved = written(gathered.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"),
        count("duplicate"), count("truncated"), illegal.cast("long").alias("illegal"),
        solve(letters).alias("edits")).select("*", "edits.*").drop("edits"), "edits")
    steps = solved.select(F.col("conv_id").alias("of"), F.posexplode("steps").alias("number", "step"))
    texts = placed.select("conv_id", "place", F.col("role").alias("old"), "text")
    repaired = steps.join(texts, F.col("of").eqNullSafe(F.col("conv_id")) & (
        F.col("step.place") == F.col("place")), "left").select(
        F.col("of").alias("conv_id"), (F.col("number") + 1).alias("number"),
        F.coalesce("step.role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return solved.drop("steps"), repaired
