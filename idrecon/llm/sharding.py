"""Sharding documents by size: range partitioning at boundaries read from a size-weighted sample.

Documents are ordered by a hash of their text, so copies lie side by side, and cut into many ranges of about equal
size at sampled boundaries. A text with so many copies that it overfills a range is subdivided by document. Exact
sums over the ranges, then inside each range, give every document its place in bytes and in rows, and the shards are
equal stretches of bytes. A group of copies stays in one shard unless it is larger than ``GROUP_SHARE`` of a shard; its
size is summed over all ranges that it fills, so the result does not depend on how many ranges there are.

Missing texts count as empty and have one byte like these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idrecon.llm.ranges import range_count, range_of, sampled_splits
from idrecon.llm.words import whole_text
from idrecon.sources.snapshots import work_root

GROUP_SHARE = 0.05
RANGES_PER_SHARD = 8


def shard_by_size(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document: shards 0 to ``shards - 1`` of nearly equal bytes;
    slots count from 0 in each shard without gaps. Repeated rows each have a place of their own."""
    spark = documents.sparkSession
    work_root(spark)
    content = F.encode(whole_text(), "utf-8")
    rows = documents.select(
        "doc_id", F.xxhash64(whole_text()).alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("tie"),
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")).checkpoint()
    splits = sampled_splits(rows.withColumn("weight", F.col("size")), range_count(spark, shards * RANGES_PER_SHARD))
    ranged = rows.withColumn("range", range_of(F.col("key"), F.col("tie"), splits))

    # One row for each range, a bounded number.
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("bytes").over(Window.partitionBy())
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("first_row"), total.alias("total"))

    # A subdivided text begins where its first range does.
    heavy = [(key, number) for number, (key, _) in enumerate(splits, 1)
             if number < len(splits) and splits[number][0] == key and splits[number - 1][1] is None]
    first_of = spark.createDataFrame(heavy, "key long, range int")
    subdivided = rows.join(F.broadcast(first_of), "key").groupBy("key", "range").agg(
        F.sum("size").alias("whole_size")).join(starts, "range").select(
        "key", "whole_size", F.col("first_byte").alias("whole_start"))

    along = Window.partitionBy("range").orderBy("key", "tie")
    so_far = F.sum("size").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    copies = Window.partitionBy("range", "key")
    placed = ranged.withColumn("end", so_far).withColumn("row", F.row_number().over(along)).withColumn(
        "group_size", F.sum("size").over(copies)).withColumn("group_end", F.max("end").over(copies))
    fair = F.col("total") / F.lit(shards)
    size = F.coalesce("whole_size", "group_size")
    begin = F.coalesce("whole_start", F.col("first_byte") + F.col("group_end") - F.col("group_size"))
    middle = F.when(size <= fair * GROUP_SHARE, begin + size / 2).otherwise(
        F.col("first_byte") + F.col("end") - F.col("size") / 2)
    sharded = placed.join(F.broadcast(starts), "range").join(F.broadcast(subdivided), "key", "left").select(
        "doc_id", "size", "text_crc32", (F.col("first_row") + F.col("row")).alias("row"),
        F.least(F.floor(middle / fair), F.lit(shards - 1)).cast("int").alias("shard")).checkpoint()
    firsts = sharded.groupBy("shard").agg(F.min("row").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).cast("long").alias("slot"))
