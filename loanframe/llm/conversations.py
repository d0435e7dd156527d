"""Repair the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

#: The role that may be written next, and the state it leads to. State 0: nothing yet, 1: after system,
#: 2: after user, 3: after assistant. A conversation may end in 0 or 3.
NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
EDITS = StructType().add("cost", LongType()).add("audit", StringType()).add("places", ArrayType(IntegerType())).add("roles", ArrayType(StringType()))
#: Turns searched at once; the audits of longer conversations are joined from such blocks.
BLOCK = 256


def _kept_state(state: int, role: str) -> int | None:
    """Where a kept turn of a role leads, if it may stand there."""
    if (state, role) == (0, "s"):
        return 1
    return NEXT[state][1] if NEXT[state][0] == role else None


def _lattice(turns: str):
    """Every edit as (node, letter, cost, next node); a node is (turns read, state)."""
    for place in range(len(turns) + 1):
        for state, (_, after) in NEXT.items():
            yield (place, state), "I", INSERT, (place, after)
            if place == len(turns):
                continue
            turn = turns[place]
            yield (place, state), "D", DELETE, (place + 1, state)
            if turn == "-":
                continue
            extra = TRUNCATED if turn.isupper() else 0
            yield (place, state), "R", REROLE + extra, (place + 1, after)
            if (kept := _kept_state(state, turn.lower())) is not None:
                yield (place, state), "K", extra, (place + 1, kept)


def _search(turns: str, start: int, end: int) -> tuple[float, str]:
    """(cost, audit) of the cheapest edits between two states, ties by the least audit.

    Dijkstra from both ends: the sides meet at edges between settled nodes, and
    run on until no crossing of equal cost can be left. Edits that cost nothing
    read a turn, so nodes of one cost are settled by turns read.
    """
    edges = defaultdict(list), defaultdict(list)
    for node, letter, cost, after in _lattice(turns):
        edges[0][node].append((letter, cost, after))
        edges[1][after].append((letter, cost, node))
    heaps = [(0, 0, "", (0, start))], [(0, 0, "", (len(turns), end))]
    settled: tuple[dict, dict] = {}, {}
    best = (0, "") if not turns and start == end else (inf, "")
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = int(heaps[1][0][0] <= heaps[0][0][0])
        cost, read, audit, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        for letter, price, other in edges[side][node]:
            path = letter + audit if side else audit + letter
            heappush(heaps[side], (cost + price, read + (letter != "I"), path, other))
            if other in settled[1 - side]:
                rest, far = settled[1 - side][other]
                best = min(best, (cost + price + rest, far + path if side else path + far))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits that give the roles `(s?(ua)+)?`; of equal ones the least audit.

    `turns` has one letter for each turn: s, u, a or o (other) for its role, in
    upper case if its text is cut short, or - if it must go. The audit has K for
    a kept turn, R for a changed role, D for a deleted and I for an inserted turn.
    """
    paths = {0: (0.0, "")}
    for start in range(0, max(len(turns), 1), BLOCK):
        ends = ENDS if start + BLOCK >= len(turns) else NEXT
        found = {end: [(state, _search(turns[start:start + BLOCK], state, end)) for state in paths] for end in ends}
        paths = {end: min((paths[state][0] + cost, paths[state][1] + audit) for state, (cost, audit) in ways) for end, ways in found.items()}
    cost, audit = min(paths.values())
    return int(cost), audit


@lru_cache(10_000)
def _plan(turns: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and audit, and of every turn written its place in the input (-1: inserted) and its new role (null: kept)."""
    cost, audit = cheapest_edits(turns)
    places, roles, state, read = [], [], 0, 0
    for letter in audit:
        if letter != "D":
            places.append(-1 if letter == "I" else read)
            roles.append(None if letter == "K" else ROLES[NEXT[state][0]])
            state = _kept_state(state, turns[read].lower()) if letter == "K" else NEXT[state][1]
        read += letter != "I"
    return cost, audit, places, roles


@F.pandas_udf(EDITS)
def _edits(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_plan(text) for text in turns], columns=["cost", "audit", "places", "roles"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): its faults, the cheapest repair and the repaired turns.

    Turns are read in order of turn, those without one first, ties by role and
    text. A turn is blank without visible text, else duplicate if its role and
    text came before, else truncated if its text doesn't end in `.`, `!` or `?`.
    `gaps` counts missing turn numbers, `illegal` neighbouring roles that can't
    follow each other. `repaired` is an array of (role, text) that starts with at
    most one system turn and then alternates between user and assistant.

    Null roles and texts count as one space, so such turns are blank or get
    another role. Rows with a null conv_id form one conversation. Other columns
    are ignored. A conversation is held whole, as its result is one row.
    """
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    role = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    marked = read.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn("code", code)
    whole = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "code"))).alias("turns"))
    pairs = F.zip_with(F.slice("turns", 1, F.size("turns") - 1), F.slice("turns", 2, F.size("turns")),
                       lambda a, b: F.concat(F.substring(a["role"], 1, 1), F.substring(b["role"], 1, 1)))
    edited = whole.withColumn("edits", _edits(F.array_join("turns.code", "")))
    written = F.zip_with("edits.places", "edits.roles", lambda place, new: F.struct(
        F.coalesce(new, F.get("turns.role", place)).alias("role"), F.coalesce(F.get("turns.text", place), F.lit("")).alias("text")))
    return edited.select("conv_id", "gaps", "blank", "duplicate", "truncated",
                         F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                         "edits.cost", "edits.audit", written.alias("repaired"))
