"""Logon and password hygiene of master accounts.

Checks use the account master from before reviewers' decisions are merged, so accounts added by a reviewer
are checked in the next run. A limit of N days means strictly before midnight at the start of
``as_of - N days``; day counts are whole calendar days from the timestamp's date to ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import before_cutoff, days_since
from idrecon.operators.joins import having_key, key_set
from idrecon.policy import ReviewPolicy

ACTIVE = ["sam", "email", "title", "last_logon", "password_last_set", "password_never_expires",
          "password_not_required"]


def active_accounts(directory: DataFrame, master: DataFrame, include_unused: bool = False) -> DataFrame:
    """Master accounts that have logged on at least once, or all of them with ``include_unused``."""
    used = directory if include_unused else directory.where(F.col("last_logon").isNotNull())
    return having_key(used, master, "sam").select(*ACTIVE)


def password_not_required(directory: DataFrame, master: DataFrame) -> DataFrame:
    """Master accounts allowed to have no password, whether or not they ever logged on."""
    return having_key(directory.where(F.col("password_not_required")), master, "sam").select(
        "sam", "last_bad_password", "last_logon", "password_last_set", "password_never_expires",
        "password_not_required", "modified",
    )


def _with_master(active: DataFrame, master: DataFrame) -> DataFrame:
    owners = master.select("sam", "name", "email", "title").where(F.col("sam").isNotNull())
    return active.drop("email", "title").join(owners, "sam", "inner")


def _stale_logon(policy: ReviewPolicy) -> Column:
    return F.col("last_logon").isNull() | before_cutoff("last_logon", policy.logon_cutoff)


def stale_logons(active: DataFrame, master: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """Active master accounts whose last logon is before the logon cut-off, or that have none."""
    stale = active.where(_stale_logon(policy))
    return _with_master(stale, master).select(
        "name", "sam", "email", "title", "last_logon",
        days_since("last_logon", policy.as_of).alias("days_since_logon"),
    )


def stale_passwords(active: DataFrame, master: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """Active master accounts whose password was set before the password cut-off."""
    stale = active.where(before_cutoff("password_last_set", policy.password_cutoff))
    return _with_master(stale, master).select(
        "name", "sam", "email", "title", "password_never_expires", "password_last_set",
        days_since("password_last_set", policy.as_of).alias("days_since_password_change"),
    )


def password_never_expires(active: DataFrame, master: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """Active master accounts whose password never expires."""
    rows = active.where(F.col("password_never_expires"))
    return _with_master(rows, master).select(
        "name", "sam", "email", "title", "password_never_expires", "password_last_set",
        days_since("password_last_set", policy.as_of).alias("days_since_password_change"),
    )


def account_hygiene_flags(directory: DataFrame, master: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """One row per master login with every logon and password finding as a flag (false on null time)."""
    logins = key_set(master, "sam")
    accounts = directory.select(
        "sam", "last_logon", "password_last_set", "password_never_expires", "password_not_required",
    )
    rows = logins.join(accounts, "sam", "inner")
    return rows.select(
        "sam",
        F.col("last_logon").isNull().alias("never_logged_on"),
        F.coalesce(before_cutoff("last_logon", policy.logon_cutoff), F.lit(False)).alias("stale_logon"),
        F.coalesce(before_cutoff("password_last_set", policy.password_cutoff), F.lit(False))
        .alias("stale_password"),
        "password_never_expires",
        "password_not_required",
    )


def hygiene_findings(active: DataFrame, master: DataFrame, policy: ReviewPolicy) -> DataFrame:
    """The rows of stale_logons, stale_passwords and password_never_expires in one list, from one pass."""
    since_change = days_since("password_last_set", policy.as_of)
    reports = {
        "stale_logons": (_stale_logon(policy), days_since("last_logon", policy.as_of)),
        "stale_passwords": (before_cutoff("password_last_set", policy.password_cutoff), since_change),
        "password_never_expires": (F.col("password_never_expires"), since_change),
    }
    found = F.array(*[F.when(finding, F.struct(F.lit(report).alias("report"), days.alias("days")))
                      for report, (finding, days) in reports.items()])
    return (
        _with_master(active, master)
        .withColumn("finding", F.explode(F.filter(found, lambda f: f.isNotNull())))
        .select("finding.report", "name", "sam", "email", "title",
                F.col("last_logon").isNull().alias("never_logged_on"), "finding.days")
    )
