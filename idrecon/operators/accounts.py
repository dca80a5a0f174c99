"""Contractor, orphan, service and privileged accounts.

Exclusion patterns are literal, unanchored substrings read from the configuration table: ``login`` patterns
mark logins that are not personal accounts, ``admin_name`` patterns mark admin accounts whose person name is
a service. A short list becomes one literal array that every row is tested against. For a long one, the substrings of
each distinct text that have the length of a pattern are joined with the patterns, so the cost does not grow with the
number of patterns times the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import before_cutoff, contains_any, days_since, group_array
from idrecon.operators.joins import having_key, lacking_key, left_join

ACCOUNT_REPORT = ["name", "sam", "display_name", "email", "title", "member_of"]
TESTED_PATTERNS = 200  # with more patterns than this, a join costs less than testing each row
ADMIN = ["admin_sam", "sam", "admin_name", "admin_email", "admin_member_of"]


def patterns_for(patterns: DataFrame, scope: str) -> list[str]:
    """The patterns of one scope. They are configuration kept by hand, so the list does not grow with the data."""
    return sorted(r.pattern for r in patterns.where(F.col("scope") == scope).select("pattern").distinct().collect())


def texts_containing(df: DataFrame, column: str, patterns: list[str], lower: bool = False) -> DataFrame:
    """The distinct texts of ``column`` that contain any pattern as a literal substring, found by an equality join."""
    wanted = df.sparkSession.createDataFrame([(p,) for p in set(patterns)], "piece string")
    lengths = F.array(*[F.lit(n) for n in sorted({len(p) for p in patterns})])
    text = F.lower(column) if lower else F.col(column)

    def pieces(length: Column) -> Column:
        starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.substr(text, at, length))

    texts = df.select(column).where(F.col(column).isNotNull()).distinct()
    cut = texts.select(column, F.explode(F.array_distinct(F.flatten(F.transform(lengths, pieces)))).alias("piece"))
    return cut.join(wanted, "piece", "left_semi").select(column).distinct()


def lacking_patterns(df: DataFrame, column: str, patterns: list[str], lower: bool = False) -> DataFrame:
    """The rows whose ``column`` contains none of the patterns; a null contains nothing."""
    if len(set(patterns)) <= TESTED_PATTERNS:
        return df.where(~contains_any(column, patterns, lower))
    return lacking_key(df, texts_containing(df, column, patterns, lower), column)


def contractor_accounts(directory: DataFrame, contractors: DataFrame) -> DataFrame:
    """Accounts whose email is on the vendor contractor list."""
    return having_key(directory.where(F.col("email").isNotNull()), contractors, "email").select(*ACCOUNT_REPORT)


def contractors_without_account(contractors: DataFrame, directory: DataFrame) -> DataFrame:
    """Contractors whose email is null or on no account (hence on no contractor account)."""
    return lacking_key(contractors, directory, "email").select("title", "name", "email").distinct()


def exclude_service_accounts(accounts: DataFrame, login_patterns: list[str]) -> DataFrame:
    """Accounts whose lower-cased login contains none of the non-personal login patterns."""
    return lacking_patterns(accounts, "sam", login_patterns, lower=True)


def orphan_accounts(kept: DataFrame, contractors: DataFrame) -> DataFrame:
    """Unowned, non-service accounts that are not contractors' accounts either.

    The rows all carry an account email, so "not a contractor account's email" is "not a contractor email".
    """
    return lacking_key(kept, contractors, "email").select(*ACCOUNT_REPORT)


def _admin_rows(directory: DataFrame, admin_name_patterns: list[str], marker: str) -> DataFrame:
    is_admin = F.col("sam").contains(F.lit(marker))
    return lacking_patterns(directory.where(is_admin), "name", admin_name_patterns).withColumns({
        "admin_sam": F.col("sam"),
        "admin_name": F.col("name"),
        "admin_email": F.col("email"),
        "admin_member_of": F.col("member_of"),
    }).withColumn("sam", F.replace(F.col("sam"), F.lit(marker), F.lit("")))


def admin_accounts(directory: DataFrame, admin_name_patterns: list[str], marker: str = "a-") -> DataFrame:
    """Admin logins (``marker`` anywhere, case-sensitive) unless the person name marks a service.

    The owner's login is the admin login with every occurrence of the marker removed.
    """
    return _admin_rows(directory, admin_name_patterns, marker).select(*ADMIN)


def admin_owners(master: DataFrame, admins: DataFrame) -> DataFrame:
    """Admin accounts paired with the current employee owning the login they derive from."""
    return master.join(admins, "sam", "inner").select(
        "name", "admin_name", "sam", "admin_sam", "email", "admin_email", "title", "member_of",
        "admin_member_of",
    )


def orphan_admins(admins: DataFrame, master: DataFrame) -> DataFrame:
    """Admin accounts that no current employee owns."""
    return lacking_key(admins, master, "sam").select(
        "admin_sam", F.col("admin_name").alias("name"), "admin_member_of",
    )


def stale_admin_accounts(directory: DataFrame, admin_name_patterns: list[str], as_of: dt.date,
                         cutoff: dt.date, marker: str = "a-") -> DataFrame:
    """Admin accounts never used, or not used since before the cut-off."""
    rows = _admin_rows(directory, admin_name_patterns, marker)
    stale = F.col("last_logon").isNull() | before_cutoff("last_logon", cutoff)
    return rows.where(stale).select(
        "admin_sam", "admin_name", "last_logon", days_since("last_logon", as_of).alias("days_since_logon"),
    )


def orphan_admin_activity(directory: DataFrame, admin_name_patterns: list[str], master: DataFrame, as_of: dt.date,
                          cutoff: dt.date, marker: str = "a-") -> DataFrame:
    """Orphan admin accounts used since the cut-off: the riskiest ones. ``sam`` is the missing owner's login."""
    used = _admin_rows(directory, admin_name_patterns, marker).where(~before_cutoff("last_logon", cutoff))
    return lacking_key(used, master, "sam").select(
        "admin_sam", "sam", "name", "admin_member_of", "enabled", "last_logon",
        days_since("last_logon", as_of).alias("days_since_logon"),
    )


def contractor_stale_logons(directory: DataFrame, contractors: DataFrame, as_of: dt.date,
                            cutoff: dt.date) -> DataFrame:
    """Contractor accounts never used, or not used since before the cut-off."""
    rows = having_key(directory.where(F.col("email").isNotNull()), contractors, "email")
    stale = F.col("last_logon").isNull() | before_cutoff("last_logon", cutoff)
    return rows.where(stale).select(
        "sam", "name", "email", "last_logon", days_since("last_logon", as_of).alias("days_since_logon"),
    )


def people_with_multiple_accounts(master: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Master people linked to two or more distinct logins, with the sorted list of logins.

    Distinct (name, sam) pairs are first spread over ``salt_buckets`` sub-groups, so a person owning a large
    share of all accounts (the shared front-line mailbox owner) is gathered in parallel pieces that are only
    concatenated at the end.
    """
    pairs = master.select("name", "sam").where(F.col("name").isNotNull() & F.col("sam").isNotNull()).distinct()
    salted = pairs.withColumn("__salt", F.pmod(F.xxhash64("sam"), F.lit(salt_buckets)))
    pieces = salted.groupBy("name", "__salt").agg(
        F.count("*").alias("n"), F.collect_list("sam").alias("sams"),
    )
    return (
        pieces.groupBy("name")
        .agg(F.sum("n").alias("account_count"), F.flatten(F.collect_list("sams")).alias("sams"))
        .where(F.col("account_count") >= 2)
        .select("name", F.col("account_count").cast("bigint"), F.array_sort("sams").alias("sams"))
    )


def shared_mailbox_accounts(directory: DataFrame) -> DataFrame:
    """Mailboxes carried by two or more distinct logins."""
    pairs = directory.select("email", "sam").where(F.col("email").isNotNull() & F.col("sam").isNotNull())
    return (
        pairs.distinct().groupBy("email").agg(F.count("*").alias("account_count"))
        .where(F.col("account_count") >= 2)
    )


def disabled_accounts_with_groups(directory: DataFrame) -> DataFrame:
    """Disabled accounts that still hold group memberships."""
    return directory.where(~F.col("enabled") & (F.size("groups") > 0)).select(
        "sam", "name", "email", F.size("groups").cast("int").alias("group_count"),
    )


def privileged_group_holders(directory: DataFrame, role_sheet: DataFrame, master: DataFrame,
                             marker: str = "a-", group_delimiter: str = ",") -> DataFrame:
    """Accounts holding a privileged group, with the person who owns each login.

    Privileged groups are the groups the previous role sheet lists as admin groups. The owner of an admin
    login is the master person of the login without the marker; of any other login, its own master person.
    A login without an owner keeps a null owner name.
    """
    privileged = (
        role_sheet.select(F.explode(group_array("admin_member_of", group_delimiter)).alias("group_name"))
        .distinct()
    )
    held = (
        directory.where(F.col("sam").isNotNull())
        .select("sam", "name", "email", F.explode("groups").alias("group_name"))
        # The names of the admin groups are few next to the memberships, so these are not shuffled to look them up.
        .join(F.broadcast(privileged), "group_name", "left_semi")
        .distinct()
        .withColumn("admin_login", F.col("sam").contains(F.lit(marker)))
        .withColumn("owner_sam", F.replace(F.col("sam"), F.lit(marker), F.lit("")))
    )
    owners = master.select(F.col("sam").alias("owner_sam"), F.col("name").alias("owner_name")).where(
        F.col("owner_sam").isNotNull() & F.col("owner_name").isNotNull()).distinct()
    return left_join(held, owners, "owner_sam").select(
        "sam", "name", "email", "group_name", "admin_login", "owner_name")
