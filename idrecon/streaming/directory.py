"""Directory reports maintained while export files arrive.

Each function turns a stream of raw directory rows (see :func:`directory_stream`) into a stream of report
rows, or starts a query that writes them. Progress lives in the query's checkpoint folder, so a restarted
query neither loses nor repeats input files. No watermark is used: a row that arrives late, after rows with
newer change times, is processed like any other, and repeats are removed with state keyed on the account
(or on a digest of the whole raw row for the ingest), which grows with the number of accounts, not with
time.

Reports that depend on who owns an account are in :mod:`idrecon.streaming.live`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from idrecon.functions.columns import contains_any
from idrecon.policy import ReviewPolicy
from idrecon.sources import conform as C
from idrecon.sources.csv import read_export
from idrecon.sources.schemas import DIRECTORY_RAW

INGEST_COLUMNS = [
    "sam", "name", "email", "title", "groups", "enabled", "last_logon", "password_last_set", "modified",
    "password_never_expires", "password_not_required",
]


def directory_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw directory rows from Parquet export files arriving in ``source``, with the declared schema."""
    reader = spark.readStream.schema(DIRECTORY_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*DIRECTORY_RAW.fieldNames())  # without columns that folders stand for


def start_export_reader(spark: SparkSession, source: str, out: str, checkpoint: str, headers: dict[str, str] | None = None,
                        preamble_lines: int = 1, files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Read directory exports in CSV as they arrive in ``source`` and write their rows to ``out`` for
    :func:`directory_stream`.

    The stream itself carries file names only. Each batch's files are read by Spark's CSV reader, after a look at each
    one's header and encoding, as in :func:`idrecon.sources.csv.read_export`. A replayed batch replaces its own rows.
    """
    # Only the names are used, so no file's content is loaded here.
    files = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", files_per_batch).load(source).select("path")
    )

    def read(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            rows = read_export(batch.sparkSession, paths, "directory_accounts", headers, preamble_lines)
            rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _trigger(files.writeStream.foreachBatch(read).option("checkpointLocation", checkpoint), available_now).start()


def with_row_digest(raw: DataFrame) -> DataFrame:
    """Add ``row_digest``: SHA-256 of the whole raw row, equal exactly for exact repeats."""
    return raw.withColumn("row_digest", F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256))


def ingest_batch(rows: DataFrame, group_delimiter: str = ",",
                 columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Conformed rows and quarantined rows of one batch of distinct raw rows."""
    conformed = C.conform_directory(rows, group_delimiter, distinct=False).select(*columns or INGEST_COLUMNS)
    return conformed, C.rejected_directory_rows(rows)


def start_directory_ingest(raw: DataFrame, out: str, checkpoint: str, policy: ReviewPolicy,
                           available_now: bool = True, columns: list[str] | None = None) -> StreamingQuery:
    """Conform directory rows as files arrive; ``columns`` are the conformed columns to write.

    Exact repeats are dropped with state keyed on the row digest, so a row repeated in a later batch is
    written once. Each batch is written to ``out/rows/batch=<id>`` and ``out/rejected/batch=<id>`` by
    overwriting that batch's folder, so a replayed batch replaces its own output instead of appending again.
    """
    unique = with_row_digest(raw).dropDuplicates(["row_digest"]).drop("row_digest")

    def write(batch: DataFrame, batch_id: int) -> None:
        conformed, rejected = ingest_batch(batch, policy.group_delimiter, columns)
        conformed.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def admin_accounts_stream(raw: DataFrame, admin_name_patterns: list[str], marker: str = "a-",
                          group_delimiter: str = ",") -> DataFrame:
    """Admin logins as they arrive, once per admin login (each row decides its own status)."""
    rows = C.conform_directory(raw, group_delimiter, distinct=False)
    service = F.col("name").isNotNull() & contains_any("name", admin_name_patterns)
    return (
        rows.where(F.col("sam").contains(marker) & ~service)
        .dropDuplicates(["sam"])
        .select(
            F.col("sam").alias("admin_sam"),
            F.replace(F.col("sam"), F.lit(marker), F.lit("")).alias("sam"),
            F.col("name").alias("admin_name"),
            F.col("email").alias("admin_email"),
            F.col("member_of").alias("admin_member_of"),
        )
    )


def start_append(report: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a report stream to Parquet files; the file sink's log makes each batch land exactly once."""
    writer = (
        report.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
