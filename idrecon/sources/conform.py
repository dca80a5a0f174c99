"""Conform raw exports into the canonical review tables.

Each function takes a raw DataFrame (all text, raw column names, see :mod:`idrecon.sources.schemas`) and
returns the conformed table every review job reads. Exact repeated rows count once; no other row is dropped,
except echoed header lines of the directory export, which go to :func:`rejected_directory_rows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import (
    clean_sql,
    flag_sql,
    group_array_sql,
    ident,
    is_bad_timestamp,
    norm_sql,
    parse_timestamp_sql,
    person_name_sql,
)
from idrecon.sources.schemas import DIRECTORY_TIMESTAMP_COLUMNS, conform_columns

# Login text of a header line that the export tool repeated inside the data.
ECHOED_HEADER_LOGIN = "SamAccountName"

# Conformed timestamp column for each raw timestamp column of the directory export.
DIRECTORY_TIMESTAMPS = {
    "last_logon_date": "last_logon",
    "password_last_set": "password_last_set",
    "last_bad_password_attempt": "last_bad_password",
    "modified": "modified",
    "created": "created",
}


def _once(df: DataFrame, distinct: bool, key: str = "", buckets: int | None = None) -> DataFrame:
    """Without exact repeats if ``distinct``. With ``buckets`` the rows are dealt by the SQL expression ``key`` on the way,
    as :func:`idrecon.sources.snapshots.write_by_key` stores them, so that storing them shuffles nothing again."""
    if buckets:
        return df.withColumn("dealt_by", F.expr(key)).repartition(buckets, "dealt_by").distinct().drop("dealt_by")
    return df.distinct() if distinct else df


def _person_key(person: str) -> list[str]:
    """The select item of a person key other than the name: trimmed, case kept, empty as null."""
    return [] if person == "name" else [f"{clean_sql(ident(person))} AS {ident(person)}"]


def conform_roster(raw: DataFrame, distinct: bool = True, person: str = "name", buckets: int | None = None) -> DataFrame:
    """HR roster: one row per distinct raw row; namesakes and rows with null keys are kept.

    With ``distinct=False`` exact repeats are not removed; use that form only where a result ignores how
    often a row occurs (key lookups, distinct projections), so the scan can be pruned to the columns needed.
    ``buckets`` is for storing the table by ``person``, see :func:`_once`.
    """
    key = person_name_sql("first_name", "last_name") if person == "name" else clean_sql(ident(person))
    r = _once(conform_columns(raw, "roster", person), distinct, key, buckets)
    return r.selectExpr(
        f"{person_name_sql('first_name', 'last_name')} AS name",
        f"{norm_sql('email_address')} AS email",
        f"{clean_sql('first_name')} AS first_name",
        f"{clean_sql('last_name')} AS last_name",
        f"{clean_sql('title')} AS title",
        f"{clean_sql('direct_supervisor')} AS supervisor",
        f"{clean_sql('department')} AS department",
        f"{clean_sql('job_functional_area')} AS functional_area",
        f"{clean_sql('office_location')} AS office",
        *_person_key(person),
    )


def _directory_rows(raw: DataFrame) -> DataFrame:
    return conform_columns(raw, "directory_accounts")


def conform_directory(raw: DataFrame, group_delimiter: str = ",", distinct: bool = True,
                      buckets: int | None = None) -> DataFrame:
    """Directory export: echoed headers dropped, one row per login, flags, timestamps and group lists parsed.
    ``sam`` keeps its case; unreadable timestamps become null. ``distinct`` as in :func:`conform_roster`; ``buckets`` is for
    storing the table by ``sam``.

    Rows with equal logins are copies of each other. Telling them by the login alone lets each report read and
    shuffle only the columns that it uses.
    """
    r = _directory_rows(raw)
    r = r.where(F.col("sam_account_name").isNull() | (F.col("sam_account_name") != ECHOED_HEADER_LOGIN))
    if buckets:
        r = r.repartition(buckets, "sam_account_name")
    if distinct:
        r = r.dropDuplicates(["sam_account_name"])
    return r.selectExpr(
        "sam_account_name AS sam",
        f"{person_name_sql('given_name', 'surname')} AS name",
        f"{clean_sql('display_name')} AS display_name",
        f"{norm_sql('email_address')} AS email",
        f"{clean_sql('title')} AS title",
        f"{clean_sql('department')} AS department",
        f"{clean_sql('office')} AS office",
        f"{clean_sql('member_of')} AS member_of",
        f"{group_array_sql('member_of', group_delimiter)} AS groups",
        f"{flag_sql('enabled')} AS enabled",
        *[f"{parse_timestamp_sql(ident(raw_c))} AS {c}" for raw_c, c in DIRECTORY_TIMESTAMPS.items()],
        f"{flag_sql('password_never_expires')} AS password_never_expires",
        f"{flag_sql('password_not_required')} AS password_not_required",
    )


def rejected_directory_rows(raw: DataFrame) -> DataFrame:
    """Quarantine side output of the directory ingest.

    One row per distinct raw row and problem: ``echoed_header`` for repeated header lines, otherwise
    ``bad_timestamp`` once per timestamp column whose text is present but unreadable.
    """
    r = _directory_rows(raw)

    def problem(reason: str, column: str | None, value: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column"), value.alias("raw_value"),
        )

    header = F.array(problem("echoed_header", None, F.col("sam_account_name")))
    bad_times = F.filter(
        F.array(*[F.when(is_bad_timestamp(c), problem("bad_timestamp", c, F.col(c)))
                  for c in DIRECTORY_TIMESTAMP_COLUMNS]),
        lambda p: p.isNotNull(),
    )
    problems = F.when(F.col("sam_account_name") == ECHOED_HEADER_LOGIN, header).otherwise(bad_times)
    # Repeats are removed among the rows with a problem only, as the others are nearly the whole export.
    return (
        r.where(F.size(problems) > 0).distinct()
        .select("sam_account_name", F.explode(problems).alias("p"))
        .select("sam_account_name", "p.reason", "p.column", "p.raw_value")
    )


def conform_role_sheet(raw: DataFrame, group_delimiter: str = ",", distinct: bool = True,
                       person: str = "name", buckets: int | None = None) -> DataFrame:
    """Previous review's role sheet, with group lists as arrays. No row is dropped. ``buckets`` as in
    :func:`conform_roster`."""
    key = norm_sql("name_concat") if person == "name" else clean_sql(ident(person))
    r = _once(conform_columns(raw, "role_sheet", person), distinct, key, buckets)
    return r.selectExpr(
        f"{norm_sql('name_concat')} AS name",
        f"{norm_sql('email_address')} AS email",
        f"{clean_sql('user_name')} AS user_name",
        f"{clean_sql('title')} AS title",
        f"{clean_sql('role')} AS role",
        f"{clean_sql('department')} AS department",
        f"{clean_sql('office_location')} AS office",
        f"{clean_sql('ad_groups')} AS member_of",
        f"{clean_sql('ad_admin_groups')} AS admin_member_of",
        f"{group_array_sql('ad_groups', group_delimiter)} AS groups",
        *_person_key(person),
    )


def conform_contractors(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Vendor contractor list; rows with null email are kept."""
    r = _once(conform_columns(raw, "contractors"), distinct)
    return r.selectExpr(
        f"{norm_sql('name')} AS name", f"{norm_sql('email')} AS email", f"{clean_sql('title')} AS title",
    )


def conform_review_decisions(raw: DataFrame, distinct: bool = True, person: str = "name") -> DataFrame:
    """Reviewers' edited queue: the person's name and the login the reviewer assigned (case kept)."""
    r = _once(conform_columns(raw, "review_decisions", person), distinct)
    return r.selectExpr(
        f"{norm_sql('name')} AS name",
        f"{clean_sql('sam_account_name')} AS sam",
        f"{norm_sql('email_hr')} AS email_hr",
        f"{norm_sql('email_baseline')} AS email_resolved",
        f"{clean_sql('title')} AS title",
        f"{clean_sql('member_of')} AS member_of",
        *_person_key(person),
    )


def conform_exclusion_patterns(raw: DataFrame) -> DataFrame:
    """Exclusion patterns: literal substrings per scope, exactly as configured, one row per pair."""
    r = conform_columns(raw, "exclusion_patterns")
    return (
        r.select("pattern", "scope")
        .where(F.col("pattern").isNotNull())
        .distinct()
    )
