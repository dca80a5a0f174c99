"""Close the review: apply reviewers' decisions and draft the next role sheet.

Reviewers fill in logins on the review queue. Their decisions are looked up in the directory, merged into the
account master by person, and the merged master is turned into the next period's role sheet. ``person`` names the
column that tells people apart, as in :mod:`idrecon.operators.linking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.operators.joins import lacking_key, upsert
from idrecon.operators.linking import ACCOUNT, person_columns


def reviewed_accounts(decisions: DataFrame, directory: DataFrame, person: str = "name") -> DataFrame:
    """Each decision with the account of the assigned login (exact, case-sensitive); name from the reviewer."""
    accounts = directory.select("sam", "email", "title", "member_of")
    return (
        decisions.select(*person_columns(person, "sam")).where(F.col("sam").isNotNull())
        .join(accounts, "sam", "inner")
        .select(*person_columns(person, "email"), *ACCOUNT)
        .distinct()
    )


def reviewed_not_found(decisions: DataFrame, directory: DataFrame) -> DataFrame:
    """Decisions whose login is null or exists on no account."""
    return lacking_key(decisions.select("name", "sam").distinct(), directory, "sam").select("name", "sam")


def upsert_master(master: DataFrame, reviewed: DataFrame, person: str = "name") -> DataFrame:
    """All master rows of a reviewed person replaced by the reviewed rows (by name: namesakes too); idempotent."""
    return upsert(master, reviewed.select(*master.columns), person)


def next_baseline(roster: DataFrame, merged: DataFrame, person: str = "name") -> DataFrame:
    """HR and directory attributes side by side for each merged master row whose person is on the roster."""
    hr = roster.where(F.col(person).isNotNull()).select(
        *person_columns(person), "last_name", "first_name", F.col("title").alias("hr_title"), F.col("email").alias("hr_email"),
        "supervisor", "department", "functional_area", "office",
    )
    ad = merged.where(F.col(person).isNotNull()).select(
        person, "sam", F.col("title").alias("ad_title"), F.col("email").alias("ad_email"),
    )
    return (
        hr.join(ad, person, "inner")
        .select(*person_columns(person, "sam"), "last_name", "first_name", "hr_title", "ad_title", "hr_email", "ad_email",
                "supervisor", "department", "functional_area", "office")
        .distinct()
    )


def next_period_role_sheet(merged: DataFrame, person: str = "name") -> DataFrame:
    """The merged master in role-sheet form, readable by the role-sheet ingest of the next review."""
    return merged.select(
        *([] if person == "name" else [person]),
        F.col("name").alias("name_concat"),
        F.col("email").alias("email_address"),
        F.col("sam").alias("user_name"),
        "title",
        F.col("member_of").alias("ad_groups"),
    ).distinct()
