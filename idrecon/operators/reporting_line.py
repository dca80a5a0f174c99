"""Whole reporting lines: who answers to a supervisor directly or through others, and the access they hold.

Supervisors are numbered, and each one's own supervisors over all levels are kept as one list of numbers. The lists are
found by doubling: those that reach N levels up are joined with each other to reach 2 N levels, so a hierarchy of 20
levels takes five rounds. Circles end by themselves, as they bring no list anything new.

Everyone with the same direct supervisors is in the same lines, so people and logins are counted by their direct
supervisors before they meet the lists. No table holds a row for each person, or login, and supervisor above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import norm
from idrecon.sources.snapshots import work_root

KINDS = ("people", "logins", "admin_logins", "weak_logins")


def _numbered(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(supervisor, number) of all supervisors, and the direct reports as (name, own, boss): the numbers of the person,
    null for those without reports, and of the supervisor."""
    work_root(reports.sparkSession)  # checkpoints go to the shared checkpoint folder
    supervisors = reports.select("supervisor").dropna().distinct().withColumn(
        "number", F.monotonically_increasing_id()).checkpoint()
    own = supervisors.select(F.col("supervisor").alias("name"), F.col("number").alias("own"))
    direct = reports.dropna().distinct().join(supervisors.withColumnRenamed("number", "boss"), "supervisor").join(
        own, "name", "left").select("name", "own", "boss").checkpoint()
    return supervisors, direct


def _lists_above(direct: DataFrame) -> DataFrame:
    """(own, above): for each supervisor who has supervisors the numbers of all of them, over any number of levels."""
    lists = direct.where(F.col("own").isNotNull()).groupBy("own").agg(F.collect_set("boss").alias("above")).withColumn(
        "top", F.col("above")).checkpoint()
    size = 0
    while True:
        # ``top`` holds those exactly as far up as ``above`` reaches at most.
        before, size = size, lists.agg(F.sum(F.size("above"))).first()[0]
        if size in (before, None):
            return lists.select("own", "above")
        through = lists.select("own", F.explode("top").alias("through"))
        further = through.join(lists.withColumnRenamed("own", "through"), "through").select("own", "above", "top")
        lists = lists.select("own", "above", F.array().cast("array<bigint>").alias("top")).unionByName(further).groupBy(
            "own").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("above", "top")]).checkpoint()


def reporting_lines(reports: DataFrame) -> DataFrame:
    """All distinct pairs (name, supervisor) that follow from the direct ones, over any number of levels. A person in a
    circle is paired with themselves."""
    supervisors, direct = _numbered(reports.select("name", "supervisor"))
    above = _lists_above(direct).withColumnRenamed("own", "boss")
    further = direct.join(above, "boss").select("name", F.explode("above").alias("number"))
    lines = direct.select("name", F.col("boss").alias("number")).unionByName(further).distinct()
    return lines.join(supervisors, "number").select("name", "supervisor")


def access_by_reporting_line(roster: DataFrame, master: DataFrame, admin_owners: DataFrame, weak: DataFrame) -> DataFrame:
    """For each supervisor the direct reports, people, logins, admin logins and weak logins of their whole line.

    ``weak`` holds the logins (sam) with a finding. Supervisors are never in their own line; those whose line is empty
    have zeros. Logins that several people of a line share count once.
    """
    supervisors, direct = _numbered(roster.select("name", norm("supervisor").alias("supervisor")))
    above = _lists_above(direct)
    # People in a circle come up in their own line, where they do not count.
    circles = above.where(F.array_contains("above", F.col("own"))).select("own", F.col("own").alias("left_out"))
    direct = direct.join(circles, "own", "left").select("name", "own", "boss", "left_out")

    marked = master.select("name", "sam").join(
        weak.select("sam").distinct().withColumn("weak", F.lit(1)), "sam", "left")
    held = marked.select("name", "sam", F.lit(1).alias("logins"), F.lit(0).alias("admin_logins"),
                         F.coalesce("weak", F.lit(0)).alias("weak_logins")).unionByName(
        admin_owners.select("name", F.col("admin_sam").alias("sam"), F.lit(0).alias("logins"),
                            F.lit(1).alias("admin_logins"), F.lit(0).alias("weak_logins")))
    paths = F.array_sort(F.collect_set(F.struct("boss", "left_out"))).alias("paths")
    # A login's direct supervisors are those of everyone who holds it.
    logins = held.where(F.col("sam").isNotNull()).join(direct, "name").groupBy("sam", *KINDS[1:]).agg(paths).withColumn(
        "people", F.lit(0))
    people = direct.groupBy("name").agg(paths).select(
        "paths", F.lit(1).alias("people"), *[F.lit(0).alias(kind) for kind in KINDS[1:]])
    sums = [F.sum(kind).alias(kind) for kind in KINDS]
    counted = logins.select("paths", *KINDS).unionByName(people).groupBy("paths").agg(*sums)

    # Those above a single direct supervisor are distinct already; those above several meet in one list.
    reached = counted.select("paths", *KINDS, F.explode("paths").alias("path")).select(
        "paths", *KINDS, "path.*").join(above.withColumnRenamed("own", "boss"), "boss", "left").withColumn(
        "above", F.array_union(F.array("boss"), F.coalesce("above", F.array().cast("array<bigint>")))).withColumn(
        "above", F.when(F.col("left_out").isNull(), F.col("above")).otherwise(F.array_remove("above", F.col("left_out"))))
    single = F.size("paths") == 1
    several = reached.where(~single).groupBy("paths", *KINDS).agg(
        F.array_distinct(F.flatten(F.collect_list("above"))).alias("above"))
    lines = reduce(DataFrame.unionByName, [
        part.select(F.explode("above").alias("number"), F.lit(0).alias("direct_reports"), *KINDS)
        for part in (reached.where(single), several)])
    reports = direct.where(~F.col("own").eqNullSafe(F.col("boss"))).select(
        F.col("boss").alias("number"), F.lit(1).alias("direct_reports"), *[F.lit(0).alias(kind) for kind in KINDS])
    totals = lines.unionByName(reports).groupBy("number").agg(F.sum("direct_reports").alias("direct_reports"), *sums)
    return supervisors.join(totals, "number", "left").select(
        "supervisor", *[F.coalesce(kind, F.lit(0)).cast("long").alias(kind) for kind in ("direct_reports", *KINDS)])
