"""Repair the turn structure of conversations with as few edits as possible.

A chat model learns from conversations of an optional system turn followed by
user and assistant turns in alternation.  Real logs have blank, repeated and cut
off turns and roles out of order.  Every turn is kept, given another role or
deleted, and empty turns are inserted, so that the roles fit at the least cost.

The edits are found by dynamic programming over four states (nothing yet, after
a system, a user and an assistant turn).  A sweep from the end to the start gives
the cost of the best repair of the rest for each state.  Only every
square-root-th vector of costs is stored; the ones between are computed again,
block by block, while a walk from the start picks the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospiq.llm.common import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the kept turns so far end with
COMPLETE = (0, inf, inf, 0)  # a conversation may be empty or end with an assistant turn
DELETE, INSERT, REROLE = 3, 2, 2  # costs; keeping is free, and a cut off turn that stays costs 1 more
SOUND, CUT_OFF, UNUSABLE = range(3)

Costs = tuple[float, ...]


def _answer(state: int) -> int:
    """The state after a user or assistant turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


def _with_inserts(costs: Iterable[float]) -> Costs:
    """The same costs if empty turns may be inserted first."""
    costs = list(costs)
    costs[USER], costs[ASSISTANT] = (min(costs[USER], INSERT + costs[ASSISTANT]),
                                     min(costs[ASSISTANT], INSERT + costs[USER]))
    for state in (START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[USER])
    return tuple(costs)


def _relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def _uses(turn: tuple[str, int], state: int) -> list[tuple[str, float, int, str | None]]:
    """Ways to use a turn in a state: edit, cost, next state and new role, by the edits' letters."""
    initial, fault = turn
    ways: list[tuple[str, float, int, str | None]] = [("D", DELETE, state, None)]
    if fault != UNUSABLE:
        following = _answer(state)
        if initial == "ua"[following == ASSISTANT]:
            ways.append(("K", fault, following, None))
        elif initial == "s" and state == START:
            ways.append(("K", fault, SYSTEM, None))
        ways.append(("R", REROLE + fault, following, "ua"[following == ASSISTANT]))
    return ways


@cache
def costs_before(turn: tuple[str, int], after: Costs) -> Costs:
    """Least costs from each state before a turn on, given those after it, both less their minimum."""
    return _relative(_with_inserts([min(cost + after[to] for _, cost, to, _ in _uses(turn, state)) for state in range(4)]))


@cache
def cheapest_edits(turn: tuple[str, int] | None, state: int, after: Costs) -> tuple[list[tuple[str, float, str | None]], int]:
    """The edits up to and with a turn (or the end) that begin the alphabetically first of the cheapest repairs."""
    def ways(at: int) -> list[tuple[str, float, int, str | None]]:
        return [("", 0, at, None)] if turn is None else _uses(turn, at)

    costs = _with_inserts([min(cost + after[to] for _, cost, to, _ in ways(at)) for at in range(4)])
    edits = []
    while True:
        following = _answer(state)
        insert = ("I", INSERT, following, "ua"[following == ASSISTANT])
        best = min((way[0], way) for way in [*ways(state), insert]
                   if way[1] + (costs if way is insert else after)[way[2]] == costs[state])[1]
        if best[0]:
            edits.append((best[0], best[1], best[3]))
        state = best[2]
        if best is not insert:
            return edits, state


def repair_turns(turns: list[tuple[str, int]]) -> Iterator[tuple[int, str, float, str | None]]:
    """The edits of one conversation in order: the turn's index, the edit, its cost and the new role's initial.

    ``turns`` holds each turn's role initial and fault.  Inserts carry the index
    of the turn before which they stand, those at the end that of the last turn.
    """
    size = isqrt(len(turns)) + 1
    starts = range(0, len(turns), size)
    checkpoints = []
    after = _with_inserts(COMPLETE)
    for start in reversed(starts):
        checkpoints.append(after)
        for turn in reversed(turns[start:start + size]):
            after = costs_before(turn, after)
    state = START
    for start in starts:
        block = turns[start:start + size]
        costs = [checkpoints.pop()]
        for turn in reversed(block[1:]):
            costs.append(costs_before(turn, costs[-1]))
        for k, turn in enumerate(block, start):
            edits, state = cheapest_edits(turn, state, costs.pop())
            for edit in edits:
                yield k, *edit
    for edit in cheapest_edits(None, state, COMPLETE)[0]:
        yield len(turns) - 1, *edit


def _batches_by_key(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Runs of rows with the same ``key`` from sorted batches, and whether each starts a new key."""
    last = None
    for batch in batches:
        if len(batch):
            keys = batch["key"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                yield keys[start] != last, batch.iloc[start:end]
                last = keys[start]


def _find_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    places: list[np.ndarray] = []
    turns: list[tuple[str, int]] = []
    kinds: dict[tuple[str, int], tuple[str, int]] = {}  # turns share the few tuples there are

    def edits() -> Iterator[tuple]:
        if turns:
            at = np.concatenate(places)
            before, step = -1, 0
            for k, edit, cost, role in repair_turns(turns):
                step = step + 1 if k == before else 0
                disorder = k != before and k > 0 and turns[k - 1][0] + turns[k][0] not in ("su", "ua", "au")
                before = k
                yield at[k], step, edit, int(cost), ROLES.get(role), disorder

    def frames(found: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        for row in found:
            rows.append(row)
            if len(rows) == 20_000:
                yield frame()

    def frame() -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=["place", "step", "edit", "cost", "new_role", "disorder"])
        rows.clear()
        return made

    for new, run in _batches_by_key(batches):
        if new:
            yield from frames(edits())
            places.clear()
            turns.clear()
        places.append(run["place"].to_numpy())
        turns += [kinds.setdefault(t, t) for t in zip(run["initial"], run["fault"])]
    yield from frames(edits())
    yield frame()


def _key(conv_id: Column) -> Column:
    """The id as a string that is never null, so that Python workers leave ids as they are."""
    return F.coalesce(F.concat(F.lit("="), conv_id.cast("string")), F.lit(""))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per edit, in the order of ``place`` and ``step``; without those of ``edit`` D, the repaired turns.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert an empty turn),
    ``cost`` its cost, and ``role`` and ``text`` are those after the edit.
    ``fault`` is the turn's first fault: ``blank``, ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (ends without ``.``, ``!`` or
    ``?``).  Blank and duplicate turns are always deleted.  ``disorder`` tells
    that the turn's role may not follow that of the turn before it.  Of repairs
    with the same cost, the one with the alphabetically first edits is taken.

    Turns are taken by ``turn``, nulls first, then by role and text.  Null roles
    and texts count as empty, and turns without a conversation id as one
    conversation.  An empty table gives no rows; other columns are ignored.

    The texts are dealt by ranges of (conversation, turn), so a conversation may
    hold any share of them.  Only the search for edits takes a conversation in one
    task, with a few bytes for each turn.
    """
    chosen = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                          F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    ordered = stored(chosen.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "conversations")

    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = Window.partitionBy("key", "role", "digest").orderBy("place")
    faults = (ordered.select("place", "role", _key(F.col("conv_id")).alias("key"), F.md5(F.col("text").cast("binary")).alias("digest"),
                             (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("closed"))
              .withColumn("fault", F.when(F.col("blank"), "blank").when(F.row_number().over(seen) > 1, "duplicate")
                          .when(~F.col("closed"), "truncated"))
              .select("key", "place", "fault", F.substring("role", 1, 1).alias("initial")))
    found = stored(faults, "conversation-faults")
    severity = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT_OFF).otherwise(UNUSABLE)
    edits = (found.select("key", "place", "initial", severity.alias("fault"))
             .repartition("key").sortWithinPartitions("key", "place")
             .mapInPandas(_find_edits, "place long, step int, edit string, cost long, new_role string, disorder boolean"))
    inserted = F.col("edit") == "I"
    return (edits.join(ordered, "place").join(found.select("place", "fault"), "place")
            .select("conv_id", "place", "step", "turn", "edit", "cost", "disorder",
                    F.when(~inserted, F.col("fault")).alias("fault"), F.coalesce("new_role", "role").alias("role"),
                    F.when(inserted, "").otherwise(F.col("text")).alias("text")))


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, audit, digest, kept = None, [], hashlib.sha256(), False

    def summary() -> pd.DataFrame:
        return pd.DataFrame({"key": [key], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

    for new, run in _batches_by_key(batches):
        if new:
            if key is not None:
                yield summary()
            key, audit, digest, kept = run["key"].iloc[0], [], hashlib.sha256(), False
        audit.append("".join(run["edit"]))
        for edit, role, text in zip(run["edit"], run["role"], run["text"]):
            if edit != "D":
                digest.update(f"{'\n' * kept}{role}:{text}".encode())
                kept = True
    if key is not None:
        yield summary()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of ``repair_conversations``.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first and
    the last; the number of ``blank``, ``duplicate`` and ``truncated`` turns and of
    roles out of order (``illegal``); the ``cost`` of all edits, their letters in
    order (``audit``) and the SHA-256 of the repaired ``role:text`` lines.
    """
    own_turn = F.col("edit") != "I"
    edits = edits.withColumn("key", _key(F.col("conv_id")))
    turn = F.when(own_turn, F.col("turn"))
    counts = edits.groupBy("key", "conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("disorder").alias("illegal"), F.sum("cost").alias("cost"))
    lines = (edits.select("key", "place", "step", "edit", "role", F.when(F.col("edit") != "D", F.col("text")).alias("text"))
             .repartition("key").sortWithinPartitions("key", "place", "step")
             .mapInPandas(_summaries, "key string, audit string, repaired_sha256 string"))
    return counts.join(lines, "key").drop("key")
