"""Key normalisation views over the raw exports.

These show how raw text becomes comparison keys: emails, person names, timestamps and placeholder values.
They read raw inputs directly (before conforming), so a data team can audit the normalisation rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idrecon.functions.columns import clean_sql, norm_sql, parse_timestamp_sql, person_name_sql
from idrecon.sources.schemas import DIRECTORY_TIMESTAMP_COLUMNS

# Placeholder texts that some exports write for a missing value.
MISSING_EMAIL_TEXT = "nan"
MISSING_LOGIN_TEXT = "NaN"


def normalize_key(*emails: DataFrame) -> DataFrame:
    """Each distinct raw email text (of single-column inputs) with its comparison key."""
    raw = None
    for e in emails:
        col = e.select(F.col(e.columns[0]).alias("raw"))
        raw = col if raw is None else raw.unionByName(col)
    return raw.where(F.col("raw").isNotNull()).distinct().selectExpr("raw", f"{norm_sql('raw')} AS key")


def full_name(roster_raw: DataFrame) -> DataFrame:
    """Each distinct (first, last) pair with the person name built from it."""
    return (
        roster_raw.select("first_name", "last_name").distinct()
        .selectExpr("first_name", "last_name", f"{person_name_sql('first_name', 'last_name')} AS name")
    )


def timestamp_values(directory_raw: DataFrame) -> DataFrame:
    """Each distinct raw timestamp text of the directory export with its parsed value (null if unreadable)."""
    raw = directory_raw.select(F.explode(F.array(*DIRECTORY_TIMESTAMP_COLUMNS)).alias("raw"))
    return raw.where(F.col("raw").isNotNull()).distinct().selectExpr("raw", f"{parse_timestamp_sql('raw')} AS value")


def null_sentinels(directory_raw: DataFrame) -> DataFrame:
    """Login and email keys of each distinct directory row, with placeholder text turned into null.

    An email whose key is 'nan' and a login that is exactly 'NaN' or blank are missing; other text (a
    person named Nan) is kept. Echoed header lines are not data.
    """
    rows = directory_raw.where(
        F.col("sam_account_name").isNull() | (F.col("sam_account_name") != "SamAccountName")
    ).distinct()
    return rows.selectExpr(
        f"CASE WHEN sam_account_name = '{MISSING_LOGIN_TEXT}' OR {clean_sql('sam_account_name')} IS NULL "
        f"THEN NULL ELSE sam_account_name END AS sam",
        f"nullif({norm_sql('email_address')}, '{MISSING_EMAIL_TEXT}') AS email",
    )
