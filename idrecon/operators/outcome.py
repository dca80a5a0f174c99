"""What the reviewers' decisions changed: findings that stand against the master before and after the merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.operators.joins import mark


def review_outcome(roster: DataFrame, orphans: DataFrame, admins: DataFrame, before: DataFrame,
                   after: DataFrame) -> DataFrame:
    """One row (finding, item, status) for each finding that stands before the merge, after it, or both times.

    A person without a login, an orphan account and an orphan admin stand while the master has no row with their name,
    login or owner's login. ``status`` is 'resolved', 'open' or 'new'; a login can become an orphan when the merge
    replaces the rows of a namesake.
    """
    logins = orphans.select("sam").unionByName(before.select("sam"))
    # (finding, the items, what identifies each, the master's column that must hold it)
    findings: list[tuple[str, DataFrame, Column, str]] = [
        ("person_without_login", roster.select(F.col("name").alias("item")), F.col("item"), "name"),
        ("orphan_account", logins.select(F.col("sam").alias("item")), F.col("item"), "sam"),
        ("orphan_admin", admins.select(F.col("admin_sam").alias("item"), "sam"), F.col("sam"), "sam"),
    ]
    rows = []
    for finding, items, key, column in findings:
        keyed = items.where(F.col("item").isNotNull()).select("item", key.alias("key")).distinct()
        marked = mark(mark(keyed, before, "key", "had", other_keys=column), after, "key", "has", other_keys=column)
        rows.append(marked.where(~(F.col("had") & F.col("has"))).select(
            F.lit(finding).alias("finding"), "item",
            F.when(F.col("has"), "resolved").when(F.col("had"), "new").otherwise("open").alias("status")))
    return reduce(DataFrame.unionByName, rows)
