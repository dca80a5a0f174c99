"""Document fingerprints from closed syncmers.

Every run of four words holds three pairs of neighbouring words. The run is a closed syncmer, and so an anchor, when
the pair with the smallest hash stands at its start or its end. Whether a run is an anchor depends on its own words
only, so a passage has the same anchors in every document, whatever stands around it, and two documents can be
matched anchor by anchor. Before its first word a text counts as having three blank words, which gives short texts
anchors too.

A fingerprint is all anchors of a text in order, nine hex digits each: eight of the anchor's hash and one that counts the
words since the anchor before, or since the start of the text. Of two neighbouring runs at least one is an anchor, so the
count is 1 or 2, and running sums give the place of every anchor. Anchors match by place: both texts must hold the
anchor at the same distance from the same anchor before it. A shared passage so matches wherever it stands.
Missing and empty texts have no anchors and an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idrecon.llm.ranges import range_count, range_of, sampled_splits
from idrecon.llm.words import once, whole_text
from idrecon.sources.snapshots import work_root


def anchors(text: Column) -> Column:
    """For each word of a text: the 32-bit hash of the run of four words ending there if it is an anchor, else null."""
    words = F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda word: F.xxhash64(word))
    padded = F.concat(F.array(*[F.lit(0).cast("long")] * 3), words)

    def pairs(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    def chosen(pairs: Column) -> Column:
        whole = F.slice(pairs, F.lit(1), F.size(pairs) - 3)
        return F.transform(whole, lambda pair, i: F.when(
            F.least(pair, F.get(pairs, i + 2)) <= F.get(pairs, i + 1),
            F.xxhash64(pair, F.get(pairs, i + 2)).bitwiseAND(F.lit(0xFFFFFFFF))))

    return once(once(padded, pairs), chosen)


def sketch(text: Column) -> Column:
    """All anchors of a text in order: 16 times the hash, plus the words since the anchor before."""
    return once(anchors(text), lambda found: F.array_compact(F.transform(found, lambda anchor, i: anchor * 16 + F.when(
        (i > 0) & F.get(found, i - 1).isNull(), 2).otherwise(1))))


def as_text(sketch: Column) -> Column:
    return F.lower(F.array_join(F.transform(sketch, lambda value: F.lpad(F.hex(value), 9, "0")), ""))


def links(sketch: Column) -> Column:
    """A hash for each anchor with its distance from the anchor before it and that anchor's hash."""
    return once(sketch, lambda found: F.transform(
        found, lambda anchor, i: F.xxhash64(F.shiftright(F.get(found, i - 1), 4), anchor)))


def likeness(a: Column, b: Column) -> Column:
    """The share of different anchors in their places, of all that either text has, that both have: 0 to 1; 1 for two
    empty ones."""
    def compare(both: Column) -> Column:
        every = F.size(F.array_union(both["a"], both["b"]))
        shared = F.size(F.array_intersect(both["a"], both["b"]))
        return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)

    return once(F.struct(links(a).alias("a"), links(b).alias("b")), compare)


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document beside the next one in descending doc_id order;
    after the last comes the first. Documents without a doc_id come last; equal ids are ordered by text.

    The table is cut into ranges of doc_id. The first document of each range is copied to the end of the range before,
    so no range needs to look into another.
    """
    spark = documents.sparkSession
    work_root(spark)
    key = F.bitwise_not(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    ids = documents.select(key.alias("key"), F.lit(0).alias("tie"), F.lit(1).alias("weight"))
    splits = sorted({(split[0], None) for split in sampled_splits(ids, range_count(spark))})
    first = ids.agg(F.min("key")).first()[0]
    if splits and splits[0][0] == first:
        splits = splits[1:]
    ranged = documents.select("doc_id", whole_text().alias("text"), key.alias("key")).withColumn(
        "range", range_of(F.col("key"), F.lit(0), splits))
    begins = F.col("key").isin([first, *(split[0] for split in splits)])
    before = F.when(F.col("range") == 0, len(splits)).otherwise(F.col("range") - 1)
    here = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    copied = ranged.select(
        "doc_id", "key", "text", F.inline(F.when(begins, F.array(here, guest)).otherwise(F.array(here))).alias(
            "range", "guest"))
    order = Window.partitionBy("range").orderBy("guest", "key", "text")
    return copied.withColumn("next", F.lead("text").over(order)).where(~F.col("guest")).select(
        "doc_id", "text", F.col("next").alias("next_text"))


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How the fingerprint of each document compares with that of an edited copy and of another document.

    The edited copy has the last third of the text replaced by as much of the start of the next document.
    """
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = with_next(documents).withColumn("n_chars", length.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third)))
    sketched = edited.withColumns({
        "sketch": sketch(F.col("text")), "edited_sketch": sketch(F.col("edited")), "next_sketch": sketch(F.col("next_text"))})
    return sketched.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
