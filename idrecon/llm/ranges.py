"""Cutting a table into ranges of a key, with boundaries read from a weighted sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32

Split = tuple[int, int | None]


def range_count(spark: SparkSession, least: int = 1) -> int:
    """As many ranges as the session has shuffle partitions, whose number follows the size of the data."""
    return max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))


def sampled_splits(table: DataFrame, ranges: int, seed: int = 7) -> list[Split]:
    """Boundaries between about ``ranges`` ranges of equal weight, ascending.

    ``table`` has the numbers ``key``, ``tie`` and ``weight``. Each row is drawn with a chance that grows with its
    weight, so about ``SAMPLES_PER_RANGE * ranges`` rows come to the driver however large the table is. A boundary
    is the first place of a key; a key too heavy for one range gets further boundaries between its ties.
    """
    total = table.agg(F.sum("weight")).first()[0] or 0
    if not total or ranges < 2:
        return []
    chance = F.col("weight") * F.lit(SAMPLES_PER_RANGE * ranges / total)
    place = F.pmod(F.xxhash64("key", "tie", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = sorted((row["key"], row["tie"]) for row in table.where(place < chance).select("key", "tie").collect())
    splits: list[Split] = []
    for i in range(1, ranges):
        if not drawn:
            break
        key, tie = drawn[i * len(drawn) // ranges]
        split = (key, tie) if splits and splits[-1][0] == key else (key, None)
        if not splits or split != splits[-1]:
            splits.append(split)
    return splits


def range_of(key: Column, tie: Column, splits: list[Split]) -> Column:
    """The number of boundaries at or before (key, tie), found by binary search."""
    if not splits:
        return F.lit(0)
    longs = lambda values: F.expr(f"array({', '.join(f'bigint({v!r})' for v in map(str, values))})")
    keys, ties = longs(k for k, _ in splits), longs(-(1 << 63) if t is None else t for _, t in splits)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splits).bit_length()))))

    def onward(at: Column, step: Column) -> Column:
        place = at + step - 1
        passed = (F.get(keys, place) < key) | ((F.get(keys, place) == key) & (F.get(ties, place) <= tie))
        return F.when(F.coalesce(passed, F.lit(False)), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), onward)
