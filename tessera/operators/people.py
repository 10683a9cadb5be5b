"""The people behind member accounts, found by the contacts that accounts share."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components


def member_contacts(profiles: DataFrame) -> DataFrame:
    """(member_id, contact) for each usable mobile number and email address, once each.

    A mobile number is its digits and needs at least one. An email address needs
    an ``@``; spaces around it and the case of A-Z make no difference.
    """
    mobile = F.regexp_replace("mobile", "[^0-9]", "")
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    usable = F.array(
        F.when(mobile != "", F.concat(F.lit("mobile "), mobile)),
        F.when(F.contains(email, F.lit("@")), F.concat(F.lit("email "), email)),
    )
    return profiles.select("member_id", F.explode(F.array_compact(usable)).alias("contact")).distinct()


def linked_members(profiles: DataFrame) -> DataFrame:
    """Each member with the person behind the account: member_id, person_id, accounts.

    Members who share a contact are one person, however long the chain between
    them. ``person_id`` is the lowest member_id of the person, ``accounts`` the
    number of their members. Rows without a member_id are left out.

    A contact links its members to the lowest of them rather than to each other,
    so one that very many accounts give adds one link per account.
    """
    members = profiles.where(F.col("member_id").isNotNull())
    contacts = member_contacts(members)
    lowest = contacts.groupBy("contact").agg(F.min("member_id").alias("b"), F.count(F.lit(1)).alias("sharing"))
    links = contacts.join(lowest.where("sharing > 1"), "contact").select(F.col("member_id").alias("a"), "b")
    people = connected_components(links).select(F.col("node").alias("member_id"), F.col("component").alias("person_id"))
    accounts = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return (
        members.select("member_id")
        .distinct()
        .join(people.join(accounts, "person_id"), "member_id", "left")
        .select(
            "member_id",
            F.coalesce("person_id", "member_id").alias("person_id"),
            F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"),
        )
    )
