"""Benchmark decontamination by spaced-seed hashing.

Words are lower-cased runs of letters and digits, hashed to 64 bits. A spaced seed hashes only the word positions
that a fixed mask marks, so a copied passage still meets the benchmark where some words were replaced. Every word
begins a window of each of the two masks. They are chosen so that wherever the replaced words of a leaked passage lie,
at least one window avoids them all. Windows of documents and of benchmark items with equal seeds are
joined, each hit fixing how the item lies along the document. Around the hits the two word sequences are then
compared position by position, and a passage counts as leaked when at least ``SIMILARITY`` of some
``PASSAGE_WORDS`` words in a row agree (all words of an item shorter than that).

Items of fewer than ``ITEM_WORDS`` words must stand in the text word for word: one seed reads all of their words.
Missing texts count as empty, and items without words are not searched for. Documents without a doc_id are never reported
and never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.llm.words import once

# Word positions that a seed reads (1) and ignores (0).
MASKS = ("11101", "100111")
ITEM_WORDS = 6
PASSAGE_WORDS = 13
SIMILARITY = 0.8

# Benchmark windows up to this many are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def word_hashes(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def seeds(words: Column, masks: Sequence[str] = MASKS) -> Column:
    """The seeds of the windows at each word, one for each mask; null where a window passes the end."""

    def seed(words: Column, at: Column, number: int) -> Column:
        read = [F.get(words, at + F.lit(i)) for i, mark in enumerate(masks[number]) if mark == "1"]
        return F.when(at + F.lit(len(masks[number])) <= F.size(words), F.xxhash64(F.lit(masks[number]), *read))

    return once(words, lambda words: F.flatten(F.transform(
        words, lambda _, at: F.array(*(seed(words, at, number) for number in range(len(masks)))))))


def _windows(texts: DataFrame, key: str, words: Column, at: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """A row for each seed: the key, the word ``at`` which its window begins, and ``seed``."""
    placed = texts.select(key, F.posexplode(seeds(words, masks)).alias("place", "seed")).where(F.col("seed").isNotNull())
    return placed.select(key, F.floor(F.col("place") / len(masks)).cast("int").alias(at), "seed")


def _sum(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda total, flag: total + flag)


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    Columns: doc_id, item_id, ``first_word`` (where the item would begin in the document, below 0 if its start is
    cut off) and ``matching_words`` (words of the item found in place). Items with equal words are searched for
    once and reported under the smallest item_id.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).groupBy("words").agg(
        F.min("item_id").alias("item_id")).where(F.col("item_id").isNotNull() & (F.size("words") > 0))
    known = _windows(items.where(F.size("words") >= ITEM_WORDS), "item_id", F.col("words"), "item_at")
    # Seeds of whole short items, one mask for each length that occurs.
    short = items.where(F.size("words") < ITEM_WORDS)
    whole = ["1" * row["size"] for row in short.select(F.size("words").alias("size")).distinct().collect()]
    for mask in whole:
        known = known.unionByName(_windows(short.where(F.size("words") == len(mask)), "item_id", F.col("words"), "item_at", [mask]))
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    placed = _windows(texts, "doc_id", word_hashes(F.col("text")), "at", [*MASKS, *sorted(whole)])
    hits = placed.join(known, "seed").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()

    # Only documents with a hit are read again, each with the places where an item may lie.
    both = texts.join(hits.join(items.withColumnRenamed("words", "item_words"), "item_id"), "doc_id")
    place = F.col("first_word")
    same = once(word_hashes(F.col("text")), lambda words: F.transform(F.col("item_words"), lambda word, i: F.when(
        (place + i >= 0) & (F.get(words, F.greatest(place + i, F.lit(0))) == word), 1).otherwise(0)))
    compared = both.withColumn("same", same).withColumn("length", F.least(F.size("same"), F.lit(PASSAGE_WORDS)))
    found = compared.where(once(F.col("same"), lambda same: F.exists(
        F.sequence(F.lit(1), F.size(same) - F.col("length") + 1),
        lambda start: _sum(F.slice(same, start, F.col("length"))) >= F.col("length") * F.lit(SIMILARITY))))
    matching = _sum(F.col("same"))
    best = found.select("doc_id", "item_id", F.struct(matching.alias("words"), (-F.col("first_word")).alias("place")).alias("best"))
    return best.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("first_word"), F.col("best.words").alias("matching_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    leaked = leaked_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*documents.columns)
