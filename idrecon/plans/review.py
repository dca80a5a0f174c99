"""The two phases of a periodic access review, as restartable runs.

Phase one (:func:`run_review`) conforms the raw inputs, links people to accounts and writes the ten reports a
reviewer works from, including the account master. Between the phases reviewers edit the review queue.
Phase two (:func:`close_review`) merges their decisions into the master, drafts the next role sheet and writes
the logon and password hygiene reports.

A run lives in one folder under a shared root: ``conformed/<input>``, ``reports/<report>`` and
``_completed/<step>``. A step is complete once its marker (one row: step name and row count) exists; the
marker is written only after the step's table is fully written. Restarting a run with the same id keeps
completed steps, rewrites any partial output in place and never appends twice, so an interrupted run ends
with the same reports as an uninterrupted one.

The accounts and the master are stored by login, the roster and the role sheet by person, all in the same number of
buckets. Reports that bring them together on these keys shuffle neither side.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from idrecon.operators.closeout import next_baseline
from idrecon.plans.reports import Review
from idrecon.policy import DEFAULT_POLICY, ReviewPolicy
from idrecon.sources import conform as C
from idrecon.sources import snapshots as S
from idrecon.sources.csv import write_csv_report
from idrecon.sources.inputs import INPUT_TABLES, ReviewInputs, check_raw, read_raw, table_path

PHASE_ONE_REPORTS = (
    "review_queue", "new_hires", "title_changes", "added_entitlements", "contractor_accounts",
    "contractors_without_account", "orphan_accounts", "admin_owners", "orphan_admins", "account_master",
)
PHASE_TWO_REPORTS = (
    "upsert_master", "next_baseline", "password_not_required", "stale_logons", "stale_passwords",
    "password_never_expires",
)
PHASE_ONE_INPUTS = ("roster", "directory_accounts", "role_sheet", "contractors", "exclusion_patterns")
PHASE_TWO_INPUTS = ("roster", "directory_accounts", "review_decisions")

COUNTS_SCHEMA = StructType([StructField("report", StringType(), False), StructField("row_count", LongType(), False)])

# A marker also tells how the step's table is stored: by which key, in how many buckets.
MARKER_SCHEMA = StructType([*COUNTS_SCHEMA.fields, StructField("key", StringType()), StructField("buckets", LongType())])

# Called after each step with its name and row count; a caller may use it for progress reporting.
StepCallback = Callable[[str, int], None]


class ReviewRun:
    """One run folder: where its steps are written and which of them are complete."""

    def __init__(self, spark: SparkSession, root: str, run_id: str, input_folder: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run={run_id}"
        self.input_folder = input_folder
        self.input_paths = [table_path(input_folder, t) for t in INPUT_TABLES]
        S.refuse_inputs(self.path, self.input_paths + [input_folder])
        # An empty marker table, so the marker folder exists from the start of a run.
        spark.createDataFrame([], MARKER_SCHEMA).coalesce(1).write.mode("ignore").parquet(self._marker("_start"))
        self._layouts: dict[str, tuple[str, int]] = {}
        self.completed()

    def _marker(self, step: str) -> str:
        return f"{self.path}/_completed/{step}"

    def table_path(self, kind: str, name: str) -> str:
        return f"{self.path}/{kind}/{name}"

    def completed(self) -> dict[str, int]:
        """Completed steps and their row counts (a handful of marker rows)."""
        rows = self.spark.read.schema(MARKER_SCHEMA).parquet(f"{self.path}/_completed/*").collect()
        self._layouts.update({r.report: (r.key, r.buckets) for r in rows if r.key})
        return {r.report: r.row_count for r in rows}

    @cached_property
    def buckets(self) -> int:
        """The number of buckets of all tables stored by key, from the size of the directory export."""
        if self._layouts:
            return next(iter(self._layouts.values()))[1]
        return 1 + read_raw(self.spark, self.input_folder, "directory_accounts").count() // S.ROWS_PER_BUCKET

    def write_step(self, kind: str, name: str, df: DataFrame, key: str | None = None, dealt: bool = False) -> int:
        """Write one table (replacing any partial earlier attempt), then record it as complete. ``dealt`` is as in
        :func:`idrecon.sources.snapshots.write_by_key`."""
        target = self.table_path(kind, name)
        # The row count is observed while the table is written, so counting costs no second pass.
        written = Observation(f"rows_{name}")
        counted = df.observe(written, F.count(F.lit(1)).alias("rows"))
        if key:
            S.write_by_key(counted, target, key, self.buckets, self.input_paths, dealt)
            self._layouts[name] = (key, self.buckets)
        else:
            S.write_table(counted, target, self.input_paths, mode="overwrite")
        count = written.get["rows"]
        marker = self.spark.createDataFrame([(name, count, key, self.buckets if key else None)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(self._marker(name))
        return count

    def read(self, kind: str, name: str) -> DataFrame:
        path = self.table_path(kind, name)
        if name in self._layouts:
            return S.read_by_key(self.spark, path, *self._layouts[name])
        return self.spark.read.parquet(path)

    def counts(self, names: tuple[str, ...]) -> DataFrame:
        done = self.completed()
        return self.spark.createDataFrame([(n, done[n]) for n in names if n in done], COUNTS_SCHEMA)


# Independent steps of a phase submitted as concurrent Spark jobs. Planning happens on the driver, so running
# a few steps at once overlaps one step's planning with another's execution and keeps executors busy when a
# single small step cannot use them all.
CONCURRENT_STEPS = 4


def _run_steps(run: ReviewRun, kind: str, steps: dict[str, Callable[[], DataFrame]],
               on_step: StepCallback | None, concurrency: int = CONCURRENT_STEPS,
               keys: dict[str, str] | None = None, dealt: bool = False) -> None:
    """Write the tables that are not complete yet; ``keys`` gives the key of those stored by one, and ``dealt`` says that
    these come in the run's buckets."""
    done, keys = run.completed(), keys or {}
    pending = {name: build for name, build in steps.items() if name not in done}
    if len(pending) <= 1 or concurrency <= 1:
        for name, build in pending.items():
            count = run.write_step(kind, name, build(), keys.get(name), dealt)
            if on_step is not None:
                on_step(name, count)
        return
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = {pool.submit(lambda n=name, b=build: run.write_step(kind, n, b(), keys.get(n), dealt)): name
                   for name, build in pending.items()}
        try:
            for future in as_completed(futures):
                count = future.result()
                if on_step is not None:
                    on_step(futures[future], count)
        except BaseException:
            # Steps not started yet are dropped; running ones finish and are recorded, as after a stop.
            for future in futures:
                future.cancel()
            raise


def _conformed_inputs(run: ReviewRun, tables: tuple[str, ...], policy: ReviewPolicy, on_step: StepCallback | None,
                      given: dict[str, DataFrame] | None) -> ReviewInputs:
    """Conform the raw inputs once into the run folder and read them back for every report."""
    spark, given = run.spark, given or {}
    raw = ReviewInputs(given, policy=policy, spark=spark, folder=run.input_folder)
    person, delimiter = policy.person_key, policy.group_delimiter
    builders = {
        "roster": lambda: C.conform_roster(raw.roster_raw, person=person, buckets=run.buckets),
        "directory_accounts": lambda: C.conform_directory(raw.directory_raw, delimiter, buckets=run.buckets),
        "role_sheet": lambda: C.conform_role_sheet(raw.role_sheet_raw, delimiter, person=person, buckets=run.buckets),
        "contractors": lambda: raw.contractors,
        "review_decisions": lambda: raw.review_decisions,
        "exclusion_patterns": lambda: raw.exclusion_patterns,
    }
    steps = {f"conformed_{t}": builders[t] for t in tables}
    steps["rejected_directory_rows"] = lambda: C.rejected_directory_rows(raw.directory_raw)
    for t in tables:
        if t not in given:
            check_raw(spark, run.input_folder, t, policy.person_key)
    _run_steps(run, "conformed", steps, on_step, dealt=True, keys={
        "conformed_directory_accounts": "sam", "conformed_roster": person, "conformed_role_sheet": person})
    conformed = {t: run.read("conformed", f"conformed_{t}") for t in tables}
    return ReviewInputs.from_conformed(conformed, policy)


def run_review(spark: SparkSession, input_folder: str, root: str, run_id: str,
               policy: ReviewPolicy = DEFAULT_POLICY, on_step: StepCallback | None = None,
               given: dict[str, DataFrame] | None = None) -> DataFrame:
    """Phase one: conform inputs and write the ten phase-one reports. Returns (report, row_count).

    ``given`` holds raw inputs by name that are used instead of the folder's tables, such as CSV exports read with
    :func:`idrecon.sources.csv.read_export`.
    """
    run = ReviewRun(spark, root, run_id, input_folder)
    review = Review(_conformed_inputs(run, PHASE_ONE_INPUTS, policy, on_step, given))
    # Who is unmatched, which email each person has and which accounts are theirs are found once.
    _run_steps(run, "people", {"unmatched_people": lambda: review.unmatched_people}, on_step)
    review = Review(review.inputs, unmatched=run.read("people", "unmatched_people"))
    _run_steps(run, "people", {"resolve_roster": lambda: review.resolve_roster}, on_step)
    people = {"unmatched": review.unmatched_people, "resolved": run.read("people", "resolve_roster")}
    review = Review(review.inputs, **people)
    _run_steps(run, "people", {"link_accounts": lambda: review.link_accounts}, on_step)
    people["links"] = run.read("people", "link_accounts")
    review = Review(review.inputs, **people)
    _run_steps(run, "reports", {"account_master": lambda: review.account_master}, on_step, keys={"account_master": "sam"})
    review = Review(review.inputs, run.read("reports", "account_master"), **people)
    steps = {name: (lambda n=name: getattr(review, n)) for name in PHASE_ONE_REPORTS if name != "account_master"}
    _run_steps(run, "reports", steps, on_step)
    return run.counts(PHASE_ONE_REPORTS)


def close_review(spark: SparkSession, input_folder: str, root: str, run_id: str,
                 policy: ReviewPolicy = DEFAULT_POLICY, on_step: StepCallback | None = None,
                 given: dict[str, DataFrame] | None = None, master: DataFrame | None = None) -> DataFrame:
    """Phase two over a run whose phase one is complete: merge decisions, draft the next role sheet, write
    the hygiene reports (against the master from before the merge). Returns (report, row_count).

    ``given`` is as in :func:`run_review`. With a ``master``, for example phase one's CSV report, the run needs no
    phase one of its own.
    """
    run = ReviewRun(spark, root, run_id, input_folder)
    if master is None:
        if "account_master" not in run.completed():
            raise RuntimeError(f"phase one of {run.path} is not complete; run run_review first")
        master = run.read("reports", "account_master")
    inputs = _conformed_inputs(run, PHASE_TWO_INPUTS, policy, on_step, given)
    review = Review(inputs, master=master)
    _run_steps(run, "reports", {"upsert_master": lambda: review.upsert_master}, on_step)
    merged = run.read("reports", "upsert_master")
    steps = {
        "next_baseline": lambda: _next_baseline(review, merged),
        "password_not_required": lambda: review.password_not_required,
        "stale_logons": lambda: review.stale_logons,
        "stale_passwords": lambda: review.stale_passwords,
        "password_never_expires": lambda: review.password_never_expires,
    }
    _run_steps(run, "reports", steps, on_step)
    return run.counts(PHASE_TWO_REPORTS)


def write_csv_reports(run: ReviewRun, reports: tuple[str, ...]) -> dict[str, str]:
    """Write finished reports of a run as CSV that reviewers can open and edit, in order of name, then login; returns
    each one's new folder."""
    folder = f"{run.path}/csv/{S.snapshot_id()}"
    tables = {name: run.read("reports", name) for name in reports}
    return {name: write_csv_report(table, f"{folder}/{name}", [c for c in ("name", "sam") if c in table.columns])
            for name, table in tables.items()}


def _next_baseline(review: Review, merged: DataFrame) -> DataFrame:
    return next_baseline(review.inputs.roster_rows, merged, review.policy.person_key)


def run_full_review(spark: SparkSession, input_folder: str, root: str, run_id: str,
                    policy: ReviewPolicy = DEFAULT_POLICY, on_step: StepCallback | None = None) -> DataFrame:
    """Both phases in one run (the reviewers' decisions are already in the input folder); resumable."""
    run_review(spark, input_folder, root, run_id, policy, on_step)
    close_review(spark, input_folder, root, run_id, policy, on_step)
    return ReviewRun(spark, root, run_id, input_folder).counts(PHASE_ONE_REPORTS + PHASE_TWO_REPORTS)

