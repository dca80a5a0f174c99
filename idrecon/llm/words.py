"""Words, sizes and samples of document tables, shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
``bytes.lower`` and ``bytes.split`` follow exactly that rule on UTF-8 text, so Python tasks use them.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often ``use`` refers to it. Inside a
    function over array elements a plain expression would be computed again for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def whole_text(column: str = "text") -> Column:
    """The text, with a missing text as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def fold(key: Column, folds: int = 5) -> Column:
    """A stable fold number of a key, from the CRC-32 of the key's text."""
    return F.crc32(F.encode(key.cast("string"), "utf-8")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    seed: int = 7) -> tuple[list[tuple[str, int]], dict[int, float]]:
    """About ``per_class`` (text, label) rows of each class, chosen by a seeded hash of the document id.

    The sample is what one machine trains on, so its size is bounded: of a class with more rows than
    ``per_class`` only that share is read. Rows without a label or a text are left out. Also returns each
    class's share.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    shares = {value: min(1.0, per_class / count) for value, count in sizes.items()}
    share = F.lit(0.0)
    for value, part in shares.items():
        share = F.when(F.col("label") == value, part).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)
    chosen = known.where(drawn)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.col("text").isNotNull()).select("text", "label").collect()
    return sorted((row["text"], row["label"]) for row in rows), shares
