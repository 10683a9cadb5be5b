"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from tessera.llm.turn_repair import repair_report, turn_edits

SCHEMA = "conv_id long, turn long, role string, text string"
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(turns: list[tuple]) -> tuple:
    """What ``repair_report`` says of one conversation, by trying the edits in the order of cost and text."""
    seen, faults = set(), []
    for _, role, text in turns:
        visible = VISIBLE.findall(text or "")
        faults.append(
            "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" * (visible[-1] not in ".!?")
        )
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, lines = heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            break
        due = "assistant" if state == 2 else "user"
        after = FOLLOWS[state, due[0]]
        heappush(heap, (cost + 2, audit + "I", at, after, (*lines, f"{due}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if faults[at] in ("", "truncated"):
                cost += faults[at] == "truncated"
                heappush(heap, (cost + 2, audit + "R", at + 1, after, (*lines, f"{due}:{text}")))
                if (state, (role or "")[:1]) in FOLLOWS:
                    heappush(heap, (cost, audit + "K", at + 1, FOLLOWS[state, role[0]], (*lines, f"{role}:{text}")))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [(role or "")[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_turns(size: int, seed: int) -> list[tuple]:
    """Chat turns invented for the test, many of them faulty."""
    draw = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = [f"Answer {n}." for n in range(size)] + ["Broken off", "Again!", "", " \t", None, "End? "] * (size // 8 + 1)
    turns = [(turn + draw.randrange(2) * 3, draw.choice(roles), draw.choice(texts)) for turn in range(0, 5 * size, 5)]
    return [(None, "system", "First of all.")] * (seed % 2) + turns


@pytest.mark.parametrize("spread", ["true", "false"])
def test_edits_are_the_cheapest_and_first_in_order(spark, spread):
    """With ``spread`` false, the long conversations lie across several partitions."""
    wanted = {seed: made_up_turns(1 + seed % 9, seed) for seed in range(300)}
    wanted |= {1000: made_up_turns(900, 1), 1001: made_up_turns(1, 2), 1002: made_up_turns(700, 3)}
    rows = [(conversation, *turn) for conversation, turns in wanted.items() for turn in turns]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", spread)
    try:
        found = {row.conv_id: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {conversation: cheapest(turns) for conversation, turns in wanted.items()}


def test_repeated_rows_and_missing_conversations(spark):
    """Copies of a turn count one by one; rows without conv_id are left out; the rest is reported as empty."""
    turns = [(1, 1, "user", "Why?")] * 5 + [(1, 2, "assistant", "So.")] * 3 + [(None, 1, "user", "Lost.")]
    known = spark.createDataFrame([(1, "x"), (2, "y")], "conv_id long, audit string")
    report = {row.conv_id: row for row in repair_report(spark.createDataFrame(turns, SCHEMA), known).collect()}
    ordered = [turn[1:] for turn in turns[:8]]
    assert tuple(report[1])[1:] == cheapest(ordered)
    assert tuple(report[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert set(report) == {1, 2}


def test_repaired_turns_carry_their_texts(spark):
    turns = [(7, 3, "assistant", "Yes."), (7, 1, "user", "Is it?"), (7, 2, "user", "Is it?"), (7, 4, "user", "Thanks.")]
    edits = turn_edits(spark.createDataFrame(turns, SCHEMA)).orderBy("place").collect()
    assert [(row.edit, row.role, row.text) for row in edits] == [
        ("K", "user", "Is it?"),
        ("D", None, None),
        ("K", "assistant", "Yes."),
        ("K", "user", "Thanks."),
        ("I", "assistant", ""),
    ]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0
    assert repair_report(empty, spark.createDataFrame([(4,)], "conv_id long")).first().cost == 0
