"""The corpus pipeline: from raw documents to token files.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept, and returns a DataFrame. Every
stage's result is stored before the next begins, so a run that loses executors repeats one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrecon.llm.decontaminate import drop_contaminated
from idrecon.llm.mixing import mixed_documents
from idrecon.llm.simhash import drop_near_duplicates
from idrecon.llm.token_files import token_digests
from idrecon.llm.toxicity import learn_toxicity, toxicity
from idrecon.sources.snapshots import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely toxic than not; the model learns from the folder's labels. Without labels
    it finds all equally likely, and all documents stay."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(model, F.col("text")) <= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target sizes; documents taken twice are there twice."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what reading them back gives for each document."""
    return token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result stored in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
