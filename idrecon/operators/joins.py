"""Keyed table helpers used by every report.

Identity keys are heavily skewed: one shared front-line mailbox can sit on a large share of all accounts, and
common names repeat. The helpers below are written so that a hot key never has to be processed by a single
task:

* membership tests (semi / anti joins) first reduce the other side to its distinct non-null keys, which Spark
  pre-aggregates on the map side, so a hot key arrives as one row per map task;
* outer joins are expressed as an inner join plus the unmatched rows, because adaptive execution can split a
  skewed partition of either side of an inner join but never the null-supplying side of an outer join.

Null keys never match anything, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_set(df: DataFrame, keys: Keys, *, source: Keys | None = None) -> DataFrame:
    """Distinct non-null key tuples of ``df``; ``source`` names the columns to take them from."""
    ks = _keys(keys)
    src = _keys(source) if source is not None else ks
    cols = [F.col(s).alias(k) for s, k in zip(src, ks)]
    out = df.select(*cols)
    for k in ks:
        out = out.where(F.col(k).isNotNull())
    return out.distinct()


def having_key(df: DataFrame, other: DataFrame, keys: Keys, *, other_keys: Keys | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (semi join)."""
    ks = _keys(keys)
    return df.join(key_set(other, ks, source=other_keys), ks, "left_semi")


def lacking_key(df: DataFrame, other: DataFrame, keys: Keys, *, other_keys: Keys | None = None) -> DataFrame:
    """Rows of ``df`` whose key is null or occurs nowhere in ``other`` (anti join, never ``NOT IN``)."""
    ks = _keys(keys)
    return df.join(key_set(other, ks, source=other_keys), ks, "left_anti")


def left_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Left outer join on equal non-null keys that stays balanced when a key is hot on the right side.

    The matched rows come from an inner join (both sides splittable by adaptive skew handling) and the
    unmatched left rows from an anti join against the right side's distinct keys; the right columns of those
    rows are null.
    """
    ks = _keys(keys)
    matched = left.join(right, ks, "inner")
    unmatched = lacking_key(left, right, ks)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def mark(df: DataFrame, other: DataFrame, keys: Keys, flag: str, *, other_keys: Keys | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's non-null key occurs in ``other``. Repeated keys in ``other``
    never multiply rows. A plain left join stays balanced here, as no key is hot among distinct keys."""
    ks = _keys(keys)
    marker = key_set(other, ks, source=other_keys).withColumn(flag, F.lit(True))
    out = df.join(marker, ks, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def upsert(old: DataFrame, new: DataFrame, keys: Keys) -> DataFrame:
    """Replace every old row whose key occurs in ``new`` by all rows of ``new``; distinct rows."""
    ks = _keys(keys)
    return lacking_key(old, new, ks).unionByName(new).distinct()


def first_per_key(df: DataFrame, keys: Keys, order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest under ``order`` (ascending, nulls last, binary strings).

    Written as a min over a struct, so the hot key is pre-aggregated on the map side instead of being sorted
    in one window partition.
    """
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks]
    ordered = [c for c in order]
    # Nulls sort last: (is_null, value) pairs put non-null values first.
    sort_fields = []
    for c in ordered:
        sort_fields.append(F.col(c).isNull().alias(f"__null_{c}"))
        sort_fields.append(F.col(c).alias(f"__v_{c}"))
    payload = F.struct(*sort_fields, *[F.col(c).alias(c) for c in rest])
    picked = df.groupBy(*ks).agg(F.min(payload).alias("__row"))
    return picked.select(*ks, *[F.col(f"__row.{c}").alias(c) for c in rest])
