"""Members linked by contacts against a plain search, on the tables and on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tessera.operators.people import linked_members
from tessera.plans import members

PROFILE = "member_id long, mobile string, email string"


def people_by_search(profiles: list[tuple]) -> dict[int, tuple[int, int]]:
    """member_id -> (person_id, accounts), by walking from contact to contact."""
    holders, held = defaultdict(set), defaultdict(set)
    for member, mobile, email in profiles:
        held[member] |= set()
        digits = "".join(sign for sign in mobile or "" if sign in "0123456789")
        address = "".join(sign.lower() if sign.isascii() else sign for sign in (email or "").strip(" "))
        for contact in [("mobile", digits)] * bool(digits) + [("email", address)] * ("@" in address):
            holders[contact].add(member)
            held[member].add(contact)
    person = {}
    for first in sorted(held):
        waiting = [] if first in person else [first]
        while waiting:
            member = waiting.pop()
            if member not in person:
                person[member] = first
                waiting += [other for contact in held[member] for other in holders[contact]]
    accounts = Counter(person.values())
    return {member: (first, accounts[first]) for member, first in person.items()}


def assert_linked(found, profiles: list[tuple]) -> None:
    rows = found.collect()
    expected = people_by_search(profiles)
    assert {row.member_id: (row.person_id, row.accounts) for row in rows} == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_people_in_the_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    profiles = spark.read.parquet(f"{folder}/member_profile.parquet").select("member_id", "mobile", "email")
    assert_linked(members.linked_members(spark, folder), [tuple(row) for row in profiles.collect()])


def test_long_chains_and_a_contact_that_many_share(spark):
    chain = [(n, f"+1 ({n // 2})", f"Ö{(n + 1) // 2}@x" if n % 3 else f" Ö{(n + 1) // 2}@X ") for n in range(100, 160)]
    crowd = [(n, "555-0", "N/A") for n in range(300, 900)]
    alone = [(1, None, None), (2, "N/A", "none"), (3, "", " "), (4, "٣", "ö50@x"), (4, None, None)]
    draw = random.Random(2)
    several = [(draw.randrange(1000, 1100), f"9{draw.randrange(70)}", None) for _ in range(130)]
    profiles = chain + crowd + alone + several
    draw.shuffle(profiles)
    assert_linked(linked_members(spark.createDataFrame(profiles + profiles[:50], PROFILE)), profiles)
    assert linked_members(spark.createDataFrame([(None, "1", "a@b")], PROFILE)).count() == 0
