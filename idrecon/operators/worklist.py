"""One list of logins to act on, from the findings of several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_worklist(findings: DataFrame, admins: DataFrame, master: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per login in ``findings`` (sam, finding): its findings, its owners and the state of the account.

    An admin login's owners are those of the login it derives from, and its own if the master has it. Everything known
    of a login meets in one aggregation by login, so no table is joined with the findings.
    """
    owned = master.where(F.col("name").isNotNull()).select("sam", F.col("name").alias("owner"))
    owners = owned.unionByName(admins.select("sam", "admin_sam").join(owned, "sam").select(
        F.col("admin_sam").alias("sam"), "owner"))
    state = directory.select("sam", "enabled", "last_logon")
    known = findings.select("sam", "finding").unionByName(owners, allowMissingColumns=True).unionByName(
        state, allowMissingColumns=True).where(F.col("sam").isNotNull())
    return known.groupBy("sam").agg(
        F.array_sort(F.collect_set("finding")).alias("findings"), F.array_sort(F.collect_set("owner")).alias("owners"),
        F.max("enabled").alias("enabled"), F.max("last_logon").alias("last_logon")).where(F.size("findings") > 0)
