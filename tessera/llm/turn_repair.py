"""Repairing the turns of conversations with the fewest and cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of a
user turn and an assistant turn; an empty one is well-formed too. A turn may be
kept (K, free), given another role (R, 2), deleted (D, 3), and an empty turn may
be inserted anywhere (I, 2). Turns without a visible character and repeated
turns have to go. A turn that breaks off in the middle of a sentence costs 1
more unless it is deleted.

The cheapest edits are found backwards: the costs from each turn to the end,
one number for each state the roles so far can be in. Only the numbers at every
n-th of n * n turns are stored; walking forward, those in between are computed
again block by block, and among the cheapest edits the one first in ASCII is
taken.

Turns are spread by range, so one conversation of any length may lie across
many partitions. What its parts need to know of each other are 16 numbers each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import settled

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# What the roles so far end in. Inserted and changed turns take the role that is due.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
INITIALS = "sua"
LEGAL_PAIRS = {"su", "ua", "au"}
# A turn as the search sees it: its role's place in INITIALS (3: another role) and what is wrong with it.
SOUND, COSTLY, UNWANTED = range(3)

Costs = tuple[float, ...]
ORDER = ["conv_id", "timed", "at", "said"]
EDIT_SCHEMA = (
    "conv_id long, place long, edit string, times long, role string, was string, turn long, fault string, "
    "timed int, at long, said string"
)
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def with_inserts(costs: list[float]) -> Costs:
    """Costs from each state when turns may be inserted first."""
    for _ in STATES:
        costs = [min(cost, EDIT_COST[INSERT] + costs[AFTER_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


AT_END = with_inserts([0, inf, inf, 0])


def choices(kind: int, state: int, after: Costs) -> Iterator[tuple[float, str, int]]:
    """(cost to the end, edit, next state) of everything that can be done with a turn, first in ASCII first."""
    initial, fault = divmod(kind, 3)
    yield EDIT_COST[DELETE] + after[state], DELETE, state
    if fault != UNWANTED:
        kept = {(START, 0): AFTER_SYSTEM, (AFTER_USER, 2): AFTER_ASSISTANT}.get((state, initial))
        if initial == 1 and state != AFTER_USER:
            kept = AFTER_USER
        if kept is not None:
            yield fault + after[kept], KEEP, kept
        yield EDIT_COST[REROLE] + fault + after[AFTER_DUE[state]], REROLE, AFTER_DUE[state]


def before(kind: int, after: Costs) -> Costs:
    """Costs before a turn from the costs after it."""
    return with_inserts([min(cost for cost, _, _ in choices(kind, state, after)) for state in STATES])


@lru_cache(maxsize=1 << 14)
def relative(kind: int, after: Costs) -> tuple[Costs, float]:
    """``before``, less its least cost, and that cost. So few different costs arise that nearly all are known."""
    costs = before(kind, after)
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(maxsize=1 << 14)
def chosen(kind: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, the ASCII-least of them, and the next state."""
    here, inserted = before(kind, after), ""
    while True:
        tight = [(edit, following) for cost, edit, following in choices(kind, state, after) if cost == here[state]]
        if tight and tight[0][0] == DELETE:
            return inserted + DELETE, state
        if here[state] == EDIT_COST[INSERT] + here[AFTER_DUE[state]]:
            inserted, state = inserted + INSERT, AFTER_DUE[state]
        else:
            return inserted + tight[0][0], tight[0][1]


def total_before(kinds: bytes, after: Costs) -> Costs:
    """Costs before a row of turns from the costs after it."""
    total = 0.0
    for kind in reversed(kinds):
        after, least = relative(kind, after)
        total += least
    return tuple(total + cost for cost in after)


def walk(kinds: bytes, state: int = START, after: Costs = AT_END) -> Iterator[tuple[str, int]]:
    """For each turn its cheapest edits and the state after them."""
    size = isqrt(len(kinds)) + 1
    marks = []
    for start in range((len(kinds) - 1) // size * size, -1, -size):
        marks.append((start, after))
        for kind in reversed(kinds[start : start + size]):
            after, _ = relative(kind, after)
    for start, after in reversed(marks):
        block = kinds[start : start + size]
        costs = [after]
        for kind in reversed(block[1:]):
            costs.append(relative(kind, costs[-1])[0])
        for kind in block:
            edits, state = chosen(kind, state, costs.pop())
            yield edits, state


def closing(state: int) -> str:
    """The inserts that a conversation needs at its end."""
    return INSERT * int(AT_END[state] // EDIT_COST[INSERT])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each different turn once with its fault and number of copies, in order, spread by range.

    Texts stay behind; ``said`` stands for role and text.
    """
    said = F.md5(F.to_json(F.struct("role", "text")).cast("binary"))
    text = F.coalesce("text", F.lit(""))
    shape = F.when(~F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), BLANK).when(
        ~F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z")), TRUNCATED
    )
    different = (
        turns.where("conv_id is not null")
        .select("conv_id", *turn_place("turn"), said.alias("said"), "role", shape.alias("shape"))
        .groupBy(*ORDER, "role", "shape")
        .agg(F.count("*").alias("copies"))
    )
    first = different.groupBy("conv_id", "said").agg(
        F.min("timed").alias("first_timed"), F.min(F.when(F.col("timed") == 1, F.col("at"))).alias("first_at")
    )
    earliest = (F.col("timed") == F.col("first_timed")) & ((F.col("timed") == 0) | (F.col("at") == F.col("first_at")))
    fault = F.when((F.col("shape") == BLANK) | earliest, F.col("shape")).otherwise(DUPLICATE)
    marked = different.join(first, ["conv_id", "said"]).select(*ORDER, "role", "copies", fault.alias("fault"))
    return settled(marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))


def turn_place(turn: str) -> tuple[Column, Column]:
    """Two columns without nulls that sort turns without a number first."""
    return F.col(turn).isNotNull().cast("int").alias("timed"), F.coalesce(turn, F.lit(0)).cast("long").alias("at")


def parts_of(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, list[tuple[int, int, int]], bytes]:
    """A partition's turns, (conv_id, start, end) of each conversation in it, and the kind of each turn."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return None, [], b""
    table = pa.Table.from_batches(batches)
    ids = table["conv_id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]).tolist()
    kinds = bytes(table["kind"].to_numpy().astype("uint8"))
    return table, list(zip(ids[starts].tolist(), starts, [*starts[1:], len(ids)], strict=True)), kinds


def turn_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation well-formed, one row per edit, ordered by ``place``.

    ``turns`` has conv_id, turn, role and text. ``edit`` is K, R, D or I and
    applies to ``times`` copies; ``role`` and ``text`` are those after the edit,
    null if deleted; ``was``, ``turn`` and ``fault`` describe the turn before.

    Turns go by number, those without one first; equal numbers by a hash of role
    and text. A null text counts as blank, a null role as an unknown one. Rows
    without conv_id belong to no conversation and are left out.
    """
    ordered = ordered_turns(turns)
    initial = F.lit(len(INITIALS))
    for place, letter in enumerate(INITIALS):
        initial = F.when(F.startswith("role", F.lit(letter)), place).otherwise(initial)
    severity = F.when(F.col("fault").isin(BLANK, DUPLICATE), UNWANTED).when(F.col("fault") == TRUNCATED, COSTLY)
    kind = initial * 3 + severity.otherwise(SOUND)
    seen = ordered.withColumn("kind", kind).withColumn("part", F.spark_partition_id())
    borders = _borders(seen.select("part", "conv_id", "kind"))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts, kinds = parts_of(batches)
        if table is None:
            return
        place = table["part"][0].as_py() << 40
        for start in range(0, len(parts), 1000):
            rows = []
            for conversation, begin, end in parts[start : start + 1000]:
                state, after, last = borders.get((place >> 40, conversation), (START, AT_END, True))
                columns = table.slice(begin, end - begin).select(["timed", "at", "said", "role", "copies", "fault"])
                steps = walk(kinds[begin:end], state, after)
                for step, turn in zip(steps, _rows(columns.to_batches()), strict=True):
                    for row in _edit_rows(state, step[0], *turn):
                        rows.append((conversation, place, *row))
                        place += 1
                    state = step[1]
                for role in _due_roles(state, closing(state) if last else ""):
                    rows.append((conversation, place, INSERT, 1, role, *[None] * 6))
                    place += 1
            yield _batch(rows, EDIT_COLUMNS)

    edits = seen.mapInArrow(edited, EDIT_SCHEMA)
    texts = (
        turns.where("conv_id is not null")
        .select("conv_id", *turn_place("turn"), F.md5(F.to_json(F.struct("role", "text")).cast("binary")).alias("said"), "text")
        .groupBy(*ORDER)
        .agg(F.min("text").alias("text"))
    )
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text")
    return edits.join(texts, ORDER, "left").select(
        "conv_id", "place", "edit", "times", "role", text, "was", "turn", "fault"
    )


EDIT_COLUMNS = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("times", pa.int64())]
    + [("role", pa.string()), ("was", pa.string()), ("turn", pa.int64()), ("fault", pa.string())]
    + [("timed", pa.int32()), ("at", pa.int64()), ("said", pa.string())]
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _due_roles(state: int, inserts: str) -> Iterator[str]:
    for _ in inserts:
        yield DUE[state]
        state = AFTER_DUE[state]


def _edit_rows(state, edits, timed, at, said, role, copies, fault) -> Iterator[tuple]:
    """One row per insert before a turn, one for the turn and one for its further copies."""
    *inserts, edit = edits
    for due in _due_roles(state, inserts):
        yield INSERT, 1, due, None, None, None, None, None, None
        state = AFTER_DUE[state]
    turn = at if timed else None
    if edit == DELETE and fault in (BLANK, DUPLICATE):
        yield DELETE, copies, None, role, turn, fault, None, None, None
        return
    if edit == DELETE:
        yield DELETE, 1, None, role, turn, fault, None, None, None
    else:
        yield edit, 1, role if edit == KEEP else DUE[state], role, turn, fault, timed, at, said
    if copies > 1:
        yield DELETE, copies - 1, None, role, turn, DUPLICATE, None, None, None


def _borders(seen: DataFrame) -> dict[tuple[int, int], tuple[int, Costs, bool]]:
    """Of conversations that lie across partitions, per part: state before it, costs after it, whether it is the last.

    Only the first and the last conversation of a partition can go on elsewhere,
    so at most two rows of a partition come to the driver.
    """
    units = [tuple(0.0 if at == state else inf for at in STATES) for state in STATES]

    def costs_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts, kinds = parts_of(batches)
        for conversation, begin, end in dict.fromkeys(parts[:1] + parts[-1:]):
            costs = [cost for unit in units for cost in total_before(kinds[begin:end], with_inserts(list(unit)))]
            yield pa.RecordBatch.from_pylist([{"part": table["part"][0].as_py(), "conv_id": conversation, "costs": costs}])

    found: dict[int, list] = {}
    for row in seen.mapInArrow(costs_through, "part long, conv_id long, costs array<double>").collect():
        found.setdefault(row.conv_id, []).append((row.part, row.costs))
    across = {conversation: sorted(parts) for conversation, parts in found.items() if len(parts) > 1}
    if not across:
        return {}
    after = {}
    for conversation, parts in across.items():
        costs = AT_END
        for part, through in reversed(parts):
            least = min(costs)
            after[part, conversation] = tuple(cost - least for cost in costs)
            costs = tuple(min(through[4 * end + state] + costs[end] for end in STATES) for state in STATES)

    def states_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts, kinds = parts_of(batches)
        for conversation, begin, end in dict.fromkeys(parts[:1] + parts[-1:]):
            part = table["part"][0].as_py()
            if (part, conversation) in after:
                states = []
                for state in STATES:
                    for _, state in walk(kinds[begin:end], state, after[part, conversation]):
                        pass
                    states.append(state)
                yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conversation, "states": states}])

    ends = seen.mapInArrow(states_after, "part long, conv_id long, states array<long>").collect()
    leaving = {(row.part, row.conv_id): row.states for row in ends}
    borders = {}
    for conversation, parts in across.items():
        state = START
        for part, _ in parts:
            borders[part, conversation] = state, after[part, conversation], part == parts[-1][0]
            state = leaving[part, conversation][state]
    return borders


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: what was wrong, the cost of its repair, the edits and a hash of what they give.

    ``gaps`` counts the numbers missing between the first and the last turn;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` holds the edits in order, ``repaired_sha256`` the hash of the
    repaired ``role:text`` lines. ``conversations`` (conv_id) names those to
    report even if they have no turn; these get zeros and empty texts.

    A hash over a conversation has to read it in order, so a task streams through
    its turns; it never holds more than the audit of one.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation, edits in groupby(_rows(batches), key=lambda row: row[0]):
            rows.append((conversation, *_report(edits)))
            if len(rows) == 1000:
                yield _batch(rows, REPORT_COLUMNS)
                rows = []
        yield _batch(rows, REPORT_COLUMNS)

    columns = ["conv_id", "edit", "times", "role", "text", "was", "turn", "fault"]
    edits = turn_edits(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place").select(columns)
    report = edits.mapInArrow(reported, REPORT_SCHEMA)
    if conversations is None:
        return report
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in report.columns[1:7]]
    return (
        conversations.select("conv_id")
        .distinct()
        .join(report, "conv_id", "left")
        .select(
            "conv_id",
            *numbers,
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
        )
    )


REPORT_COLUMNS = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _report(edits: Iterator[tuple]) -> tuple:
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    illegal = cost = different = 0
    first = last = before = None
    audit, digest, separator = [], hashlib.sha256(), ""
    for _, edit, times, role, text, was, turn, fault in edits:
        audit.append(edit * times)
        cost += EDIT_COST[edit] * times + (fault == TRUNCATED and edit != DELETE)
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit == INSERT:
            continue
        if fault:
            faults[fault] += times
        initial = (was or "")[:1]
        illegal += times - 1 + (before is not None and before + initial not in LEGAL_PAIRS)
        before = initial
        if turn is not None and turn != last:
            first, last, different = turn if first is None else first, turn, different + 1
    gaps = last - first + 1 - different if different else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
