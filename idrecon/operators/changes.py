"""Changes since the last review.

The review population (people who matched the directory directly) is compared with the previous role sheet:
new hires, titles nobody held before, and group entitlements gained or lost. ``person`` names the column that tells
people apart. By default it is their normalised name, so namesakes are merged and a renamed person looks like a new
hire; with a number that both tables carry neither happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import group_array, norm
from idrecon.operators.joins import having_key, lacking_key, mark
from idrecon.operators.linking import person_columns

ENTITLEMENT = ["email", "sam", "title", "group_name"]


def names_not_in_baseline(roster: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Roster people who are missing from the role sheet, or have no key (no directory needed)."""
    columns = person_columns(person, "email")
    return lacking_key(roster.select(*columns).distinct(), role_sheet, person).select(*columns)


def membership_flag(population: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Each review-population row with ``in_baseline``: its person is on the role sheet."""
    flagged = mark(population, role_sheet, person, "in_baseline")
    return flagged.select(*person_columns(person, "email", "sam", "in_baseline"))


def new_hires(population: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Review-population rows whose person is absent from the role sheet; title normalised."""
    return (
        lacking_key(population, role_sheet, person)
        .select(*person_columns(person, "sam", "email"), norm("title").alias("title"), "member_of")
        .distinct()
    )


def unknown_titles(population: DataFrame, role_sheet: DataFrame) -> DataFrame:
    """Review-population rows whose normalised title nobody held on the role sheet."""
    rows = population.withColumn("title", norm("title"))
    known = role_sheet.select(norm("title").alias("title"))
    unknown = lacking_key(rows.where(F.col("title").isNotNull()), known, "title")
    return unknown.select(*population.columns).distinct()


def title_changes(unknown: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Existing people now holding an unknown title, with each former title from the role sheet.

    Joining on the role sheet's people already leaves out new hires: they are on no role-sheet row.
    """
    former = role_sheet.select(person, norm("title").alias("former_title")).where(F.col(person).isNotNull())
    return (
        unknown.join(former, person, "inner")
        .select(*person_columns(person, "sam", "email", "former_title"), F.col("title").alias("new_title"), "member_of")
        .distinct()
    )


def person_title_differences(population: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """People whose own normalised title differs from their title on the role sheet."""
    now = population.select(*person_columns(person, "sam", "email"), norm("title").alias("new_title"))
    then = role_sheet.select(person, norm("title").alias("former_title"))
    return (
        now.where(F.col(person).isNotNull() & F.col("new_title").isNotNull())
        .join(then.where(F.col(person).isNotNull() & F.col("former_title").isNotNull()), person, "inner")
        .where(F.col("former_title") != F.col("new_title"))
        .select(*person_columns(person, "sam", "email", "former_title", "new_title"))
        .distinct()
    )


def entitlements(population: DataFrame, group_delimiter: str = ",", person: str = "name") -> DataFrame:
    """One row per review-population account and distinct normalised group it holds."""
    # A row for each group repeats all other columns about ten times, so accounts are brought together before that.
    accounts = population.where(F.col("member_of").isNotNull()).groupBy(
        *person_columns(person, "email", "sam"), norm("title").alias("title")).agg(
        F.array_join(F.collect_set("member_of"), group_delimiter).alias("member_of"))
    return accounts.withColumn("group_name", F.explode(group_array("member_of", group_delimiter))).drop("member_of")


def _listed_groups(role_sheet: DataFrame, person: str) -> DataFrame:
    """The groups that the role sheet lists for each person, as one list ``listed``."""
    return role_sheet.where(F.col(person).isNotNull()).groupBy(person).agg(
        F.array_distinct(F.flatten(F.collect_set("groups"))).alias("listed"))


def baseline_entitlements(role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Entitlement rows of the role sheet: (person, name, email, user_name, title, group_name)."""
    return role_sheet.select(
        *person_columns(person, "email", "user_name"), norm("title").alias("title"),
        F.explode("groups").alias("group_name"),
    )


def retained_entitlements(current: DataFrame, role_sheet: DataFrame, person: str = "name") -> DataFrame:
    """Current entitlements whose (person, group) pair the role sheet also lists."""
    kept = current.join(_listed_groups(role_sheet, person), person).where(F.array_contains("listed", F.col("group_name")))
    return kept.select(*person_columns(person, *ENTITLEMENT))


def added_entitlements(current: DataFrame, role_sheet: DataFrame, hires: DataFrame, person: str = "name") -> DataFrame:
    """Groups gained since the last review; new hires are left out. Removed groups are not reported."""
    before = current.join(_listed_groups(role_sheet, person), person, "left")
    gained = before.where(~F.coalesce(F.array_contains("listed", F.col("group_name")), F.lit(False)))
    return lacking_key(gained, hires, person).select(*person_columns(person, *ENTITLEMENT))


def removed_entitlements(current: DataFrame, role_sheet: DataFrame, population: DataFrame,
                         person: str = "name") -> DataFrame:
    """Role-sheet entitlements of current people that they no longer hold. Leavers are not here."""
    held_before = having_key(baseline_entitlements(role_sheet, person), population, person)
    removed = lacking_key(held_before, current, [person, "group_name"])
    return removed.select(*person_columns(person, "email", "user_name", "title", "group_name")).distinct()


def entitlement_changes_by_department(added: DataFrame, current: DataFrame, role_sheet: DataFrame,
                                      population: DataFrame, directory: DataFrame) -> DataFrame:
    """How many people gained or lost each group per department, and how many could have gained it.

    A gain counts in the departments of the person's accounts, a loss in the department the role sheet gave.
    People are distinct names; those new to the role sheet could not gain a group since the last review.
    """
    departments = directory.select("sam", "department").where(F.col("sam").isNotNull()).distinct()
    gained = added.join(departments, "sam").select("department", "group_name", "name", F.lit(True).alias("gain"))
    listed = role_sheet.select("name", "department", F.explode("groups").alias("group_name"))
    lost = lacking_key(having_key(listed, population, "name"), current, ["name", "group_name"]).select(
        "department", "group_name", "name", F.lit(False).alias("gain"))
    counts = (
        gained.unionByName(lost).where(F.col("name").isNotNull()).distinct()
        .groupBy("department", "group_name")
        .agg(F.count_if("gain").alias("added"), F.count_if(~F.col("gain")).alias("removed"))
    )
    people = (
        having_key(population, role_sheet, "name").join(departments, "sam").select("department", "name").distinct()
        .groupBy(F.col("department").alias("of_department")).agg(F.count("*").alias("people"))
    )
    return counts.join(people, F.col("department").eqNullSafe(F.col("of_department")), "left").select(
        "department", "group_name", "added", "removed", F.coalesce("people", F.lit(0)).cast("long").alias("people"))
