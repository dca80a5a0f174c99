"""Aggregate views over accounts and findings.

Group membership counts, rare entitlements per title, namesakes and finding counts per department. All are
plain grouped aggregations, partially aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size of the approximate holder counts: 2^16 registers, a relative standard error near 0.4%.
HLL_LG_CONFIG_K = 16
# Groups with up to this many holders are counted exactly. A sketch that finds a tenth more than that is 25 standard
# errors away from such a group.
EXACT_HOLDERS = 100


def roster_namesakes(roster: DataFrame) -> DataFrame:
    """Names shared by two or more distinct (name, email) roster pairs; a null email counts as one value."""
    return (
        roster.where(F.col("name").isNotNull()).select("name", "email").distinct()
        .groupBy("name").agg(F.count("*").alias("people"))
        .where(F.col("people") >= 2)
    )


def _holdings(directory: DataFrame) -> DataFrame:
    return directory.select("sam", F.explode("groups").alias("group_name")).where(F.col("sam").isNotNull())


def group_membership_counts(directory: DataFrame) -> DataFrame:
    """Number of distinct logins holding each group, enabled or not."""
    return (
        _holdings(directory).distinct()
        .groupBy("group_name").agg(F.count("*").alias("accounts"))
    )


def approx_group_membership_counts(directory: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct holders per group: estimated from mergeable HyperLogLog sketches, exact for small groups.

    Sketches need one pass and no shuffle of (group, login) pairs. The pairs of small groups are then counted one by
    one; there are at most about a hundred for each such group, however large the directory is.
    """
    holdings = _holdings(directory)
    estimates = holdings.groupBy("group_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sam", lg_config_k)).cast("double").alias("accounts_estimate"))
    small = F.col("accounts_estimate") <= EXACT_HOLDERS * 1.1
    exact = holdings.join(estimates.where(small).select("group_name"), "group_name", "left_semi").distinct()
    counted = exact.groupBy("group_name").agg(F.count("*").cast("double").alias("accounts_estimate"))
    return estimates.where(~small).unionByName(counted)


def rare_entitlements_for_title(current: DataFrame, min_peers: int, max_share: float) -> DataFrame:
    """Entitlements that few peers with the same title hold.

    Peers of a title are the distinct logins with that normalised title; a group is rare for a title with at
    least ``min_peers`` peers when fewer than ``max_share`` of them hold it.
    """
    held = current.where(F.col("title").isNotNull() & F.col("sam").isNotNull())
    peers = held.select("title", "sam").distinct().groupBy("title").agg(F.count("*").alias("peers"))
    holders = (
        held.select("title", "group_name", "sam").distinct()
        .groupBy("title", "group_name").agg(F.count("*").alias("holders"))
    )
    rare = (
        holders.join(peers.where(F.col("peers") >= min_peers), "title", "inner")
        .withColumn("share", F.col("holders") / F.col("peers"))
        .where(F.col("share") < max_share)
    )
    return (
        held.select("sam", "name", "title", "group_name").distinct()
        .join(rare, ["title", "group_name"], "inner")
        .select("sam", "name", "title", "group_name", "holders", "peers", "share")
    )


def findings_by_department(reports: dict[str, DataFrame], findings: DataFrame, directory: DataFrame) -> DataFrame:
    """Number of rows per report and directory department of each row's login (null is its own group).

    ``findings`` holds rows of further reports, each with its ``report``.
    The logins of all reports are tagged and unioned first, then counted per (report, login) on the map side,
    joined once to the departments and summed: one join and two aggregations whatever the number of reports.
    """
    departments = directory.select("sam", "department").where(F.col("sam").isNotNull()).distinct()
    tagged = findings.select("report", "sam")
    for name, rows in reports.items():
        tagged = tagged.unionByName(rows.select(F.lit(name).alias("report"), "sam"))
    per_login = tagged.groupBy("report", "sam").agg(F.count("*").alias("n"))
    return (
        per_login.join(departments, "sam", "left")
        .groupBy("report", "department").agg(F.sum("n").cast("bigint").alias("findings"))
    )
