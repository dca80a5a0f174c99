"""Reviewers' decisions merged into the account master batch by batch.

Decisions arrive as files while reviewers work. After every micro-batch the merged master holds the phase-one
master rows of names with no decision so far plus the looked-up account of every decision so far; a name's
decisions accumulate over batches.

Both the decisions and the master are kept by name in parts (see :mod:`idrecon.sources.parted`). A batch reads and
rewrites only the parts that its names fall into, and each batch is a version of its own: earlier masters stay
readable, and replaying a batch after a restart replaces the same version. The end state equals a single merge of all
decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from idrecon.operators.closeout import reviewed_accounts
from idrecon.operators.joins import key_set
from idrecon.sources import conform as C
from idrecon.sources.parted import PartedTable
from idrecon.sources.schemas import REVIEW_DECISIONS_RAW

FIRST = -1  # the version before any batch: the master of phase one


def decision_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw review decisions from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(REVIEW_DECISIONS_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def master_versions(spark: SparkSession, out: str, master: DataFrame) -> PartedTable:
    """The merged masters under ``out``, one version for each batch of decisions; ``master`` gives their columns."""
    return PartedTable(spark, f"{out}/master", master.schema, "name")


def start_master_merge(raw: DataFrame, master: DataFrame, directory: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge decisions into ``master`` as they arrive; read the result with :func:`master_versions`."""
    spark = raw.sparkSession
    merged = master_versions(spark, out, master)
    if FIRST not in merged.versions():
        merged.replace(FIRST, master.limit(0), master)

    def merge(batch: DataFrame, batch_id: int) -> None:
        decisions = C.conform_review_decisions(batch).select("name", "sam")
        decided = PartedTable(batch.sparkSession, f"{out}/decisions", decisions.schema, "name")
        so_far = decided.rows_of(decisions, batch_id).unionByName(decisions).persist()
        decided.replace(batch_id, decisions, so_far)
        # Only names for which a decision found an account change.
        found = reviewed_accounts(so_far, directory).persist()
        master_versions(batch.sparkSession, out, master).replace(batch_id, key_set(found, "name"), found)
        found.unpersist()
        so_far.unpersist()

    writer = raw.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
