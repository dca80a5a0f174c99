"""Load the raw review inputs from a folder and conform them once.

A folder holds one Parquet table per input, named after the input (``roster.parquet``,
``directory_accounts.parquet`` ...). :class:`ReviewInputs` keeps the raw and conformed DataFrames of one
folder so that every report of a run shares the same scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from idrecon.policy import DEFAULT_POLICY, ReviewPolicy
from idrecon.sources import conform as C
from idrecon.sources.schemas import RAW_SCHEMAS, conform_columns, raw_schema

INPUT_TABLES = tuple(RAW_SCHEMAS)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str, person: str = "name") -> DataFrame:
    """Read one raw input with its declared text schema (a column the file lacks reads as null)."""
    return spark.read.schema(raw_schema(table, person)).parquet(table_path(folder, table))


def check_raw(spark: SparkSession, folder: str, table: str, person: str = "name") -> None:
    """Fail when the stored input lacks a required column (reads the file's own schema)."""
    conform_columns(spark.read.parquet(table_path(folder, table)), table, person)


class ReviewInputs:
    """Raw inputs of one review and their conformed forms.

    Build it from a folder with :meth:`from_folder` (tables are read only when a report needs them), or pass
    raw DataFrames by input name. Conformed tables are derived lazily and kept on the instance as plans.
    """

    def __init__(self, raw: dict[str, DataFrame] | None = None, policy: ReviewPolicy = DEFAULT_POLICY,
                 spark: SparkSession | None = None, folder: str | None = None,
                 conformed: dict[str, DataFrame] | None = None):
        self._raw = dict(raw or {})
        self.policy = policy
        self._spark = spark
        self.folder = folder
        # Tables already conformed (for example read back from a run folder); they are distinct already.
        self._conformed = dict(conformed or {})

    @classmethod
    def from_conformed(cls, conformed: dict[str, DataFrame], policy: ReviewPolicy = DEFAULT_POLICY,
                       raw: dict[str, DataFrame] | None = None) -> "ReviewInputs":
        """Inputs whose conformed tables exist already, keyed by input name."""
        return cls(raw=raw, policy=policy, conformed=conformed)

    def _or(self, table: str, build) -> DataFrame:
        given = self._conformed.get(table)
        return given if given is not None else build()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, policy: ReviewPolicy = DEFAULT_POLICY) -> "ReviewInputs":
        return cls(policy=policy, spark=spark, folder=folder)

    def replaced(self, **conformed: DataFrame) -> "ReviewInputs":
        """The same inputs with some conformed tables given, keyed by input name."""
        return ReviewInputs(self._raw, self.policy, self._spark, self.folder, self._conformed | conformed)

    def raw(self, table: str) -> DataFrame:
        """The raw input ``table`` projected onto its declared text schema."""
        if table not in self._raw:
            if self._spark is None or self.folder is None:
                raise ValueError(f"this report needs the {table} input")
            self._raw[table] = read_raw(self._spark, self.folder, table, self.policy.person_key)
        return self._raw[table]

    def paths(self, *tables: str) -> list[str]:
        """Paths of input tables read from a folder (for refusing them as write targets)."""
        return [table_path(self.folder, t) for t in tables] if self.folder else []

    @property
    def roster_raw(self) -> DataFrame:
        return self.raw("roster")

    @property
    def directory_raw(self) -> DataFrame:
        return self.raw("directory_accounts")

    @property
    def role_sheet_raw(self) -> DataFrame:
        return self.raw("role_sheet")

    @property
    def contractors_raw(self) -> DataFrame:
        return self.raw("contractors")

    @property
    def review_decisions_raw(self) -> DataFrame:
        return self.raw("review_decisions")

    @property
    def exclusion_patterns_raw(self) -> DataFrame:
        return self.raw("exclusion_patterns")

    @cached_property
    def roster(self) -> DataFrame:
        return self._or("roster", lambda: C.conform_roster(self.roster_raw, person=self.policy.person_key))

    @cached_property
    def directory(self) -> DataFrame:
        return self._or("directory_accounts", lambda: C.conform_directory(self.directory_raw, self.policy.group_delimiter))

    @cached_property
    def role_sheet(self) -> DataFrame:
        return self._or("role_sheet", lambda: C.conform_role_sheet(
            self.role_sheet_raw, self.policy.group_delimiter, person=self.policy.person_key))

    @cached_property
    def contractors(self) -> DataFrame:
        return self._or("contractors", lambda: C.conform_contractors(self.contractors_raw))

    @cached_property
    def review_decisions(self) -> DataFrame:
        return self._or("review_decisions", lambda: C.conform_review_decisions(
            self.review_decisions_raw, person=self.policy.person_key))

    # The same tables with exact repeats left in: only for uses that ignore how often a row occurs (key
    # lookups, distinct projections, duplicate-insensitive aggregates). They read only the columns used.

    @cached_property
    def roster_rows(self) -> DataFrame:
        return self._or("roster", lambda: C.conform_roster(
            self.roster_raw, distinct=False, person=self.policy.person_key))

    @cached_property
    def directory_rows(self) -> DataFrame:
        return self._or("directory_accounts", lambda: C.conform_directory(
            self.directory_raw, self.policy.group_delimiter, distinct=False))

    @cached_property
    def role_sheet_rows(self) -> DataFrame:
        return self._or("role_sheet", lambda: C.conform_role_sheet(
            self.role_sheet_raw, self.policy.group_delimiter, distinct=False, person=self.policy.person_key))

    @cached_property
    def contractors_rows(self) -> DataFrame:
        return self._or("contractors", lambda: C.conform_contractors(self.contractors_raw, distinct=False))

    @cached_property
    def review_decisions_rows(self) -> DataFrame:
        return self._or("review_decisions", lambda: C.conform_review_decisions(
            self.review_decisions_raw, distinct=False, person=self.policy.person_key))

    @cached_property
    def exclusion_patterns(self) -> DataFrame:
        return self._or("exclusion_patterns", lambda: C.conform_exclusion_patterns(self.exclusion_patterns_raw))
