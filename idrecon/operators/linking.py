"""Link people to accounts.

HR and the directory share no employee number, so a person is linked to an account by normalised email.
People whose HR email is on no account are looked up in the previous role sheet, by person or by email, to
recover a corporate mailbox. All functions take conformed tables (see :mod:`idrecon.sources.conform`).

``person`` names the column that tells people apart: their normalised name, or a number that the roster and the
role sheet carry. It takes part in every match, exclusion and replacement of people; a null never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.operators.joins import first_per_key, having_key, lacking_key, left_join

ACCOUNT = ["sam", "title", "member_of"]


def person_columns(person: str = "name", *others: str) -> list[str]:
    """The key column, the name and ``others``; the name comes once where it is the key."""
    return list(dict.fromkeys([person, "name", *others]))


def unmatched_people(roster: DataFrame, directory: DataFrame, person: str = "name") -> DataFrame:
    """Distinct people of the roster whose email is null or on no account."""
    columns = person_columns(person, "email")
    return lacking_key(roster.select(*columns).distinct(), directory, "email").select(*columns)


def recover_emails(unmatched: DataFrame, role_sheet: DataFrame, domain: str, person: str = "name") -> DataFrame:
    """A corporate email from the role sheet for unmatched people.

    A role-sheet row of the same person offers its email (priority 0); one with the person's email offers
    that email (priority 1). Per email the smallest person, then the smallest priority wins; only emails ending
    in ``@domain`` (literal suffix) are kept, so one person can come out with two emails.
    """
    columns = person_columns(person, "email")
    sheet = role_sheet.select(person, "email").where(F.col("email").isNotNull())
    suffix = "@" + domain
    by_person = (
        unmatched.select(*person_columns(person)).where(F.col(person).isNotNull()).distinct()
        .join(sheet.where(F.col(person).isNotNull()), person, "inner")
        .select(*columns, F.lit(0).alias("priority"))
    )
    by_email = (
        having_key(unmatched.where(F.col("email").isNotNull()), sheet, "email")
        .select(*columns, F.lit(1).alias("priority"))
    )
    candidates = by_person.unionByName(by_email).where(F.col("email").endswith(suffix))
    return first_per_key(candidates, "email", person_columns(person, "priority")).select(*columns)


def resolve_roster(roster: DataFrame, recovered: DataFrame, person: str = "name") -> DataFrame:
    """The roster's people, with every row of a recovered person replaced by their recovered emails."""
    columns = person_columns(person, "email")
    kept = lacking_key(roster.select(*columns).distinct(), recovered, person).select(*columns)
    return kept.unionByName(recovered.select(*columns))


def unresolved_people(unmatched: DataFrame, recovered: DataFrame, person: str = "name") -> DataFrame:
    """Unmatched people for whom no corporate email was recovered."""
    return lacking_key(unmatched, recovered, person).select(*person_columns(person, "email"))


def link_accounts(resolved: DataFrame, directory: DataFrame, person: str = "name") -> DataFrame:
    """Each resolved person with every account carrying the same email, or one row of nulls."""
    accounts = directory.select("email", *ACCOUNT).where(F.col("email").isNotNull())
    columns = person_columns(person, "email")
    return left_join(resolved.select(*columns), accounts, "email").select(*columns, *ACCOUNT)


def account_master(links: DataFrame) -> DataFrame:
    """Person-account links that have a login."""
    return links.where(F.col("sam").isNotNull())


def people_without_account(links: DataFrame, person: str = "name") -> DataFrame:
    """Resolved people with no login."""
    return links.where(F.col("sam").isNull()).select(*person_columns(person, "email")).distinct()


def backfill_logins(without_account: DataFrame, role_sheet: DataFrame) -> DataFrame:
    """Login and title proposed from the role sheet row with the same email."""
    sheet = role_sheet.where(F.col("email").isNotNull()).select(
        "email", "role", F.col("user_name").alias("sam"), "title", "department", "office",
    )
    return (
        without_account.join(sheet, "email", "inner")
        .select("role", "name", "email", "sam", "title", "department", "office")
        .distinct()
    )


def review_queue(unmatched: DataFrame, master: DataFrame, person: str = "name") -> DataFrame:
    """Every unmatched person with whatever master account is theirs; the queue reviewers edit."""
    found = master.select(person, F.col("email").alias("email_resolved"), *ACCOUNT).where(F.col(person).isNotNull())
    queue = left_join(unmatched.withColumnRenamed("email", "email_hr"), found, person)
    return queue.select(*person_columns(person, "email_hr", "email_resolved"), *ACCOUNT).distinct()


def review_population(links: DataFrame, unmatched: DataFrame, person: str = "name") -> DataFrame:
    """Links of people who matched the directory directly; recovered people are left out.

    People without a name stay, as nobody the last review knew. People without a number may well have been there,
    so they are not compared with it.
    """
    known = links if person == "name" else links.where(F.col(person).isNotNull())
    return lacking_key(known, unmatched, person).select(*links.columns)


UNOWNED_COLUMNS = ["sam", "name", "display_name", "email", "title", "member_of", "enabled"]


def unowned_accounts(directory: DataFrame, resolved: DataFrame) -> DataFrame:
    """Accounts with an email that no resolved roster person has. Accounts without email are never here."""
    with_email = directory.where(F.col("email").isNotNull())
    return lacking_key(with_email, resolved, "email").select(*UNOWNED_COLUMNS)
