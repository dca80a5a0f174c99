"""Column expressions shared by every input and report.

All of them are Spark's own functions, so they run inside whole-stage code generation and never leave the
JVM. Each expression is written once as Spark SQL text and turned into a Column with a single ``expr`` call;
a column name argument is quoted as an identifier, a Column argument is composed with the DataFrame API.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped at both ends of keys and attributes: space, tab and no-break space.
WHITESPACE = " \t\u00a0"

# Timestamp text accepted from directory exports: "M/d/yyyy h:mm:ss AM|PM" (leading zeros optional)
# and ISO "yyyy-MM-dd HH:mm:ss". Anything else reads as null.
US_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_WS = sql_string(WHITESPACE)


# SQL text builders ----------------------------------------------------------------------------------------

def strip_sql(c: str) -> str:
    return f"btrim({c}, {_WS})"


def clean_sql(c: str) -> str:
    return f"nullif({strip_sql(c)}, '')"


def norm_sql(c: str) -> str:
    return f"nullif(lower({strip_sql(c)}), '')"


def person_name_sql(first: str, last: str) -> str:
    return norm_sql(f"concat_ws(' ', {first}, {last})")


def group_array_sql(c: str, delimiter: str = ",") -> str:
    literal_delimiter = "\\Q" + delimiter + "\\E"
    parts = f"split({c}, {sql_string(literal_delimiter)})"
    keys = f"filter(transform({parts}, g -> {norm_sql('g')}), g -> g IS NOT NULL)"
    return f"coalesce(array_sort(array_distinct({keys})), CAST(array() AS ARRAY<STRING>))"


def flag_sql(c: str) -> str:
    return f"coalesce({norm_sql(c)} = 'true', false)"


def parse_timestamp_sql(c: str) -> str:
    """Text in one of the two accepted layouts as TIMESTAMP_NTZ, else null.

    The layout is checked with a regular expression and the text parsed with Spark's formatter as a UTC
    instant (an explicit ``+0000`` offset is appended); its epoch seconds are added to the zone-less epoch.
    The session time zone never takes part, so no local time is shifted by a daylight-saving gap.
    """
    t = strip_sql(c)
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

    def parsed(pattern: str) -> str:
        instant = f"try_to_timestamp(concat({t}, ' +0000'), {sql_string(pattern + ' Z')})"
        return f"timestampadd(SECOND, unix_seconds({instant}), {epoch})"

    return (
        f"CASE WHEN {t} RLIKE {sql_string(US_TIMESTAMP)} THEN {parsed('M/d/yyyy h:mm:ss a')} "
        f"WHEN {t} RLIKE {sql_string(ISO_TIMESTAMP)} THEN {parsed('yyyy-MM-dd HH:mm:ss')} END"
    )


# Column functions -----------------------------------------------------------------------------------------

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim space, tab and no-break space at both ends."""
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.btrim(c, F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """Trimmed text, with empty text as null; case is kept."""
    if isinstance(c, str):
        return F.expr(clean_sql(ident(c)))
    return F.nullif(strip(c), F.lit(""))


def norm(c: Column | str) -> Column:
    """Comparison key: lower-case by Unicode rules, trimmed, empty as null."""
    if isinstance(c, str):
        return F.expr(norm_sql(ident(c)))
    return F.nullif(F.lower(strip(c)), F.lit(""))


def person_name(first: str, last: str) -> Column:
    """Comparison name from two parts joined by one space; a null part is skipped with its space."""
    return F.expr(person_name_sql(ident(first), ident(last)))


def group_array(c: str, delimiter: str = ",") -> Column:
    """A group list split on every delimiter, as a sorted array of distinct normalised names; empty when
    the list is null."""
    return F.expr(group_array_sql(ident(c), delimiter))


def flag(c: str) -> Column:
    """Boolean from exported text: true exactly when the normalised text is 'true'."""
    return F.expr(flag_sql(ident(c)))


def parse_timestamp(c: str) -> Column:
    """Lenient, zone-less timestamp parse of exported text.

    The text must match one of the two accepted layouts exactly; an impossible date (2/30) gives null, and
    the session time zone never enters the computation (see :func:`parse_timestamp_sql`).
    """
    return F.expr(parse_timestamp_sql(ident(c)))


def is_bad_timestamp(c: str) -> Column:
    """Text that is present but unreadable as a timestamp (the quarantine rule)."""
    return F.expr(f"{clean_sql(ident(c))} IS NOT NULL AND ({parse_timestamp_sql(ident(c))}) IS NULL")


def before_cutoff(ts: Column | str, cutoff: dt.date) -> Column:
    """Strictly before midnight at the start of ``cutoff``; null timestamps give null."""
    return F.to_date(_col(ts)) < F.lit(cutoff)


def days_since(ts: Column | str, as_of: dt.date) -> Column:
    """Whole calendar days from the timestamp's date to ``as_of``."""
    return F.datediff(F.lit(as_of), F.to_date(_col(ts))).cast("int")


def contains_any_sql(c: str, patterns: Iterable[str]) -> str:
    ps = sorted(set(patterns))
    if not ps:
        return "false"
    return f"coalesce(exists(array({', '.join(map(sql_string, ps))}), p -> contains({c}, p)), false)"


def contains_any(c: str, patterns: Iterable[str], lower: bool = False) -> Column:
    """True when the text (lower-cased first if ``lower``) contains any pattern as a literal substring:
    unanchored, no regular expression, so ``$`` or ``.`` match themselves."""
    text = f"lower({ident(c)})" if lower else ident(c)
    return F.expr(contains_any_sql(text, patterns))
