"""Raw and conformed schemas of the review inputs.

Raw exports carry every column as text. The names below are the raw column names of each export; the
conformed tables in :mod:`idrecon.sources.conform` use the canonical names of the review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


ROSTER_RAW = _text(
    "first_name", "last_name", "email_address", "title", "direct_supervisor",
    "department", "job_functional_area", "office_location",
)

DIRECTORY_TIMESTAMP_COLUMNS = (
    "last_logon_date", "password_last_set", "last_bad_password_attempt", "modified", "created",
)

DIRECTORY_RAW = _text(
    "sam_account_name", "enabled", "display_name", "given_name", "surname", "email_address",
    "title", "department", "office", "member_of", *DIRECTORY_TIMESTAMP_COLUMNS,
    "password_never_expires", "password_not_required", "distinguished_name",
    "user_principal_name", "description",
)

ROLE_SHEET_RAW = _text(
    "name_concat", "email_address", "user_name", "title", "ad_groups", "ad_admin_groups",
    "role", "department", "office_location",
)

CONTRACTORS_RAW = _text("name", "email", "title")

REVIEW_DECISIONS_RAW = _text(
    "name", "email_hr", "email_baseline", "sam_account_name", "title", "member_of",
)

EXCLUSION_PATTERNS_RAW = _text("pattern", "scope", "note")

RAW_SCHEMAS: dict[str, StructType] = {
    "roster": ROSTER_RAW,
    "directory_accounts": DIRECTORY_RAW,
    "role_sheet": ROLE_SHEET_RAW,
    "contractors": CONTRACTORS_RAW,
    "review_decisions": REVIEW_DECISIONS_RAW,
    "exclusion_patterns": EXCLUSION_PATTERNS_RAW,
}

# Columns an export must have; the others may be absent and then read as null.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "roster": ("first_name", "last_name", "email_address"),
    "directory_accounts": ("sam_account_name", "given_name", "surname", "email_address"),
    "role_sheet": ("name_concat", "email_address"),
    "contractors": ("name", "email"),
    "review_decisions": ("name", "sam_account_name"),
    "exclusion_patterns": ("pattern", "scope"),
}


# Tables that list people, and so carry the column that tells them apart.
PEOPLE_TABLES = ("roster", "role_sheet", "review_decisions")


def raw_schema(table: str, person: str = "name") -> StructType:
    """The text schema of a raw input; people tables also have the column ``person`` unless it is the name."""
    schema = RAW_SCHEMAS[table]
    keyed = person != "name" and table in PEOPLE_TABLES
    return StructType([*schema.fields, *_text(person).fields]) if keyed else schema


class MissingColumnsError(ValueError):
    """An input lacks a column the review cannot do without."""


def conform_columns(df: DataFrame, table: str, person: str = "name") -> DataFrame:
    """Project ``df`` onto the raw schema of ``table``: required columns must exist, optional absent
    columns become typed nulls, every value becomes text and the column order is the schema's."""
    schema = raw_schema(table, person)
    present = {c.strip(): c for c in df.columns}
    required = [*REQUIRED_COLUMNS[table], *schema.fieldNames()[len(RAW_SCHEMAS[table]):]]
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(f"CAST(`{present[field.name]}` AS STRING) AS `{field.name}`")
        else:
            cols.append(f"CAST(NULL AS STRING) AS `{field.name}`")
    return df.selectExpr(*cols)
