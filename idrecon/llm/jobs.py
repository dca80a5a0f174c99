"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrecon.llm.decontaminate import leaked_passages
from idrecon.llm.language_model import log_likelihoods
from idrecon.llm.lines import recurring_lines, remove_widespread_lines
from idrecon.llm.mixing import mix_by_source
from idrecon.llm.quality import learn_quality, quality
from idrecon.llm.sharding import shard_by_size
from idrecon.llm.simhash import near_duplicate_groups
from idrecon.llm.syncmers import edited_likeness
from idrecon.llm.token_files import token_digests
from idrecon.llm.toxicity import learn_toxicity, toxicity
from idrecon.llm.words import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its group of near-duplicates."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from four of five folds of the labels; the fifth is marked held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(documents, labels.where(fold(F.col("doc_id")) != 0))
    return documents.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), toxicity(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the words that agree."""
    return leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    taken, sizes, targets = mix_by_source(_table(spark, folder, "documents"))
    by_source = spark.createDataFrame(
        [([source], sizes[source], float(targets[source])) for source in sizes],
        "pattern array<string>, source_size long, target double")
    return taken.join(by_source, "pattern").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from token files that this job writes."""
    return token_digests(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def size_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards of nearly equal bytes."""
    return shard_by_size(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that many sources share."""
    return remove_widespread_lines(_table(spark, folder, "documents"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that recur on five sites or more, with their counts."""
    return recurring_lines(_table(spark, folder, "documents"))


def syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited copy and to another document."""
    return edited_likeness(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned without labels, and whether a filter at one half would keep it."""
    documents = _table(spark, folder, "documents")
    scored = documents.select("doc_id", quality(learn_quality(documents), F.col("text")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-likelihood under a model of four of five folds of the documents; the other is held out."""
    held_out = fold(F.col("doc_id")) == 1
    scores = log_likelihoods(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
