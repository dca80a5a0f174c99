"""Access by person: what leavers still hold, what supervisors must confirm, which accounts to propose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import WHITESPACE, group_array, norm
from idrecon.operators.joins import lacking_key, mark


def leavers_with_access(role_sheet: DataFrame, roster: DataFrame, resolved: DataFrame, master: DataFrame,
                        directory: DataFrame, marker: str = "a-") -> DataFrame:
    """Enabled logins, admin logins included, of people on the role sheet who match no current person by name,
    email or login. An account is a leaver's through the login, the login without the admin marker, or the email."""
    leavers = lacking_key(role_sheet.select("name", "email", "user_name").distinct(), roster, "name")
    leavers = lacking_key(leavers, resolved, "email")
    leavers = lacking_key(leavers, master, "user_name", other_keys="sam")

    def key(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    wanted = leavers.select("name", F.explode(F.array(
        key("login", F.col("user_name")), key("email", F.col("email")))).alias("key"))
    accounts = directory.where("enabled").select(
        "sam", F.col("sam").contains(marker).alias("is_admin"), F.size("groups").alias("group_count"), "last_logon",
        F.explode(F.array_distinct(F.array(
            key("login", F.col("sam")), key("login", F.replace(F.col("sam"), F.lit(marker), F.lit(""))),
            key("email", F.col("email"))))).alias("key"))
    # A struct equals another one with the same nulls, so missing values are dropped before the join.
    found = wanted.where("key.value IS NOT NULL").distinct().join(accounts.where("key.value IS NOT NULL"), "key")
    return found.select("name", "sam", "is_admin", "group_count", "last_logon").distinct()


def supervisor_access_certification(roster: DataFrame, master: DataFrame, admin_owners: DataFrame,
                                    directory: DataFrame, role_sheet: DataFrame,
                                    group_delimiter: str = ",") -> DataFrame:
    """Every login and group of each supervisor's direct reports; ``is_new`` marks groups that the role sheet did
    not list for the person. Logins without groups have one row with a null group."""
    people = roster.where(F.col("name").isNotNull()).select(norm("supervisor").alias("supervisor"), "name").distinct()
    logins = master.select("name", "sam").unionByName(
        admin_owners.select("name", F.col("admin_sam").alias("sam"))).where(F.col("name").isNotNull()).distinct()
    held = directory.select("sam", F.explode_outer("groups").alias("group_name")).distinct()
    listed = role_sheet.select("name", F.explode(F.array_union(
        "groups", group_array("admin_member_of", group_delimiter))).alias("group_name"))
    marked = mark(logins.join(held, "sam"), listed, ["name", "group_name"], "listed")
    return people.join(marked, "name").select(
        "supervisor", "name", "sam", "group_name",
        (F.col("group_name").isNotNull() & ~F.col("listed")).alias("is_new"))


def _mailbox(email: str) -> Column:
    return F.substring_index(F.col(email), "@", 1)


def _plain_name(name: str) -> Column:
    return F.regexp_replace(F.col(name), f"[{WHITESPACE}]+", " ")


def _with_letter_left_out(emails: DataFrame, email: str, mailbox: str) -> DataFrame:
    """Distinct mailbox names with a hash of each text that leaving out at most one letter gives."""
    names = emails.select(_mailbox(email).alias(mailbox)).where(F.col(mailbox).isNotNull()).distinct()
    shortened = F.transform(F.sequence(F.lit(0), F.length(mailbox)), lambda i: F.xxhash64(F.when(
        i == 0, F.col(mailbox)).otherwise(F.overlay(mailbox, F.lit(""), i, F.lit(1)))))
    return names.select(mailbox, F.explode(F.array_distinct(shortened)).alias("shortened"))


def suggest_accounts(queue: DataFrame, directory: DataFrame, master: DataFrame, marker: str = "a-") -> DataFrame:
    """Unowned accounts for queued people without one: with the same name, or with a mailbox name at most one letter
    away.

    Texts at most one letter apart have a text in common once one letter or none is left out of each, so close
    mailbox names are found by an equality join over distinct names and then measured.
    """
    people = queue.where(F.col("sam").isNull()).select("name", "email_hr").distinct()
    accounts = lacking_key(directory.where(~F.col("sam").contains(marker)), master, "sam").select(
        "sam", F.col("name").alias("account_name"), F.col("email").alias("account_email")).distinct()
    by_name = people.withColumn("plain", _plain_name("name")).join(
        accounts.withColumn("plain", _plain_name("account_name")), "plain").drop("plain")
    near = (
        _with_letter_left_out(people, "email_hr", "theirs")
        .join(_with_letter_left_out(accounts, "account_email", "candidate"), "shortened")
        .select("theirs", "candidate").distinct()
        .where(F.levenshtein("theirs", "candidate", 1) >= 0)
    )
    by_mailbox = (
        people.withColumn("theirs", _mailbox("email_hr")).join(near, "theirs")
        .join(accounts.withColumn("candidate", _mailbox("account_email")), "candidate").drop("theirs", "candidate")
    )
    distance = F.levenshtein(_mailbox("email_hr"), _mailbox("account_email"), 1)
    return by_name.unionByName(by_mailbox).distinct().select(
        "name", "email_hr", "sam", "account_name", "account_email",
        F.coalesce(_plain_name("name") == _plain_name("account_name"), F.lit(False)).alias("same_name"),
        F.when(distance >= 0, distance).alias("mailbox_distance"))
