"""Reports on accounts and their owners that stay right while directory rows arrive.

Who owns an account depends on the whole directory: people whose mailbox is on no account yet are given one from the
role sheet, and lose it again once an account with their own mailbox arrives. So a report row may have to be withdrawn.

After each batch the people are resolved again, from the roster, the role sheet and the roster's mailboxes seen so far;
this reads keys of people only and is skipped if the batch brings none of their mailboxes. Report rows are then made for
the accounts of the batch and, anew, for all accounts of those mailboxes whose owners changed. Everything is kept under
one folder, by batch, so that a replayed batch replaces its own output:

* ``accounts``: the accounts of each batch, in parts by mailbox, so that a lookup reads few of them
* ``seen``: mailboxes of the roster that first came with the batch
* ``people``: the resolved roster after each batch that changed it
* ``withdrawn``: mailboxes whose earlier report rows no longer count
* ``rows``: report rows
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idrecon.operators import hygiene as H
from idrecon.operators import linking as L
from idrecon.operators.joins import having_key, key_set, lacking_key
from idrecon.policy import ReviewPolicy
from idrecon.sources import conform as C
from idrecon.sources.schemas import DIRECTORY_RAW

PARTS = 64

# From accounts and resolved people to report rows, which carry the account's ``email``.
OwnerReport = Callable[[DataFrame, DataFrame], DataFrame]


def unowned_accounts(accounts: DataFrame, people: DataFrame) -> DataFrame:
    return L.unowned_accounts(accounts, people)


def stale_logons(policy: ReviewPolicy) -> OwnerReport:
    def report(accounts: DataFrame, people: DataFrame) -> DataFrame:
        master = L.account_master(L.link_accounts(people, accounts))
        return H.stale_logons(H.active_accounts(accounts, master, policy.include_unused_accounts), master, policy)

    return report


class LiveReport:
    """A report kept under ``out``; ``roster`` and ``role_sheet`` are conformed and stay as they are."""

    def __init__(self, out: str, roster: DataFrame, role_sheet: DataFrame, report: OwnerReport, policy: ReviewPolicy):
        self.out, self.report, self.policy = out, report, policy
        self.roster, self.role_sheet = roster.select("name", "email").distinct(), role_sheet.select("name", "email")
        self.spark: SparkSession = roster.sparkSession

    def _read(self, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        """The rows of all batches before ``before``, each with its ``batch``."""
        whole = StructType([*schema.fields]).add("batch", "integer")
        try:
            rows = self.spark.read.schema(whole).parquet(f"{self.out}/{table}")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], whole)
        return rows if before is None else rows.where(F.col("batch") < before)

    def _write(self, df: DataFrame, table: str, batch: int, *by: str) -> DataFrame:
        path = f"{self.out}/{table}/batch={batch}"
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _people(self, before: int) -> DataFrame | None:
        people = self._read("people", self.roster.schema, before)
        latest = people.agg(F.max("batch")).first()[0]
        return None if latest is None else people.where(F.col("batch") == latest).drop("batch")

    def add(self, raw: DataFrame, batch: int) -> None:
        """Take in one batch of raw directory rows."""
        part = F.pmod(F.xxhash64("email"), F.lit(PARTS)).cast("int")
        conformed = C.conform_directory(raw, self.policy.group_delimiter).where(F.col("email").isNotNull())
        accounts = self._write(conformed.withColumn("part", part), "accounts", batch, "part")

        emails = self.roster.select("email")
        seen = self._read("seen", emails.schema, batch).drop("batch")
        new = self._write(lacking_key(having_key(key_set(emails, "email"), accounts, "email"), seen, "email"), "seen", batch)
        people = self._people(batch)
        if people is None or not new.isEmpty():
            earlier = people
            unmatched = L.unmatched_people(self.roster, seen.unionByName(new))
            recovered = L.recover_emails(unmatched, self.role_sheet, self.policy.domain)
            people = self._write(L.resolve_roster(self.roster, recovered), "people", batch)
            if earlier is not None:
                changed = people.exceptAll(earlier).unionByName(earlier.exceptAll(people))
                changed = self._write(key_set(changed, "email"), "withdrawn", batch)
                parts = [r.part for r in changed.select(part.alias("part")).distinct().collect()]
                known = self._read("accounts", accounts.schema, batch).drop("batch").where(F.col("part").isin(parts))
                accounts = accounts.unionByName(having_key(known, changed, "email")).dropDuplicates(["sam"])
        self._write(self.report(accounts.drop("part"), people), "rows", batch)

    def rows(self) -> DataFrame:
        """The report after the batches so far, each row once."""
        nothing = self.spark.createDataFrame([], C.conform_directory(
            self.spark.createDataFrame([], DIRECTORY_RAW), self.policy.group_delimiter).schema)
        schema = self.report(nothing, self.roster).schema
        withdrawn = self._read("withdrawn", self.roster.select("email").schema).groupBy("email").agg(
            F.max("batch").alias("withdrawn_in"))
        return self._read("rows", schema).join(withdrawn, "email", "left").where(
            F.col("withdrawn_in").isNull() | (F.col("batch") >= F.col("withdrawn_in"))).select(*schema.fieldNames()).distinct()

    def start(self, raw: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Keep the report up to date with a stream of raw directory rows."""
        writer = raw.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
