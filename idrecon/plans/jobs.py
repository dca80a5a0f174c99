"""Report jobs over a folder of raw inputs.

Each function takes a Spark session and a folder holding the raw input tables (``roster.parquet``,
``directory_accounts.parquet``, ``role_sheet.parquet``, ``contractors.parquet``,
``review_decisions.parquet``, ``exclusion_patterns.parquet``) and returns one report as a DataFrame, with
the default review policy. Reports that people work from, ingests and snapshots are written as a new table under the
shared work area, and the job returns what it wrote.

Tables that a report reads several times (unmatched people, the resolved roster, people with their accounts) are stored
once before the report is planned, so that the directory export is not read and shuffled again for each use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrecon.plans import review as phases
from idrecon.plans.reports import Review
from idrecon.sources import csv as CSV
from idrecon.sources import snapshots as S
from idrecon.sources.inputs import INPUT_TABLES, check_raw, table_path

# Reports by what they read several times: nothing, people, or people with their accounts.
FROM_INPUTS = (
    "normalize_key", "full_name", "parse_timestamp", "null_sentinels", "names_not_in_baseline", "unmatched_people",
    "contractor_accounts", "contractors_without_account", "admin_accounts", "stale_admin_accounts",
    "contractor_stale_logons", "shared_mailbox_accounts", "disabled_accounts_with_groups", "reviewed_accounts",
    "reviewed_not_found", "roster_namesakes", "group_membership_counts", "approx_group_membership_counts",
    "identity_clusters", "role_mining",
)
FROM_PEOPLE = (
    "recover_emails", "resolve_roster", "unresolved_people", "link_accounts", "account_master", "people_without_account",
    "backfill_logins", "unowned_accounts", "exclude_service_accounts", "orphan_accounts", "people_with_multiple_accounts",
)
FROM_LINKS = (
    "review_queue", "review_population", "new_hires", "unknown_titles", "title_changes", "entitlements",
    "retained_entitlements", "added_entitlements", "removed_entitlements", "person_title_differences", "membership_flag",
    "admin_owners", "orphan_admins", "orphan_admin_activity", "privileged_group_holders", "entitlement_changes_by_department",
    "suggest_accounts_for_queue", "leavers_with_access", "supervisor_access_certification", "upsert_master",
    "next_baseline", "next_period_role_sheet", "active_accounts", "password_not_required", "stale_logons",
    "stale_passwords", "password_never_expires", "account_hygiene_flags", "hygiene_reports_with_unused_accounts",
    "rare_entitlements_for_title", "review_summary_by_department", "predict_role", "review_outcome",
)
# Reports that combine so many others that the conformed accounts are stored too.
FROM_ACCOUNTS = ("account_worklist", "access_by_reporting_line")
# Reports that people work from, and tables that later runs read.
WRITTEN = frozenset({
    "account_master", "review_queue", "new_hires", "title_changes", "added_entitlements", "contractor_accounts",
    "contractors_without_account", "orphan_accounts", "admin_owners", "orphan_admins", "leavers_with_access",
    "supervisor_access_certification", "upsert_master", "next_baseline", "next_period_role_sheet", "review_outcome",
    "password_not_required", "stale_logons", "stale_passwords", "password_never_expires", "account_worklist",
})


def _review(spark: SparkSession, folder: str) -> Review:
    return Review.from_folder(spark, folder)


def _report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """A job that returns the report ``name`` of :class:`Review`."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        review = _review(spark, folder)
        if name in FROM_PEOPLE:
            review = review.with_people_stored()
        elif name in FROM_LINKS:
            review = review.with_links_stored()
        elif name in FROM_ACCOUNTS:
            review = review.with_accounts_stored().with_links_stored()
        report = getattr(review, name)
        return _written(spark, report, folder, name) if name in WRITTEN else report

    job.__name__ = job.__qualname__ = name
    return job


def _ingested(spark: SparkSession, df: DataFrame, folder: str, table: str) -> DataFrame:
    check_raw(spark, folder, table)
    return _written(spark, df, folder, table)


def _written(spark: SparkSession, df: DataFrame, folder: str, table: str) -> DataFrame:
    path = S.write_snapshot(df, S.work_root(spark) + "/tables", table,
                            inputs=[table_path(folder, t) for t in INPUT_TABLES])
    return spark.read.parquet(path)


globals().update({name: _report(name) for name in (*FROM_INPUTS, *FROM_PEOPLE, *FROM_LINKS, *FROM_ACCOUNTS)})


# Ingest ---------------------------------------------------------------------------------------------------

def ingest_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed HR roster, written as a new table."""
    return _ingested(spark, _review(spark, folder).roster, folder, "roster")


def ingest_directory_export(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed directory accounts, written as a new table; its quarantine is written beside it."""
    check_raw(spark, folder, "directory_accounts")
    r = _review(spark, folder)
    _written(spark, r.rejected_directory_rows, folder, "rejected_directory_rows")
    return _ingested(spark, r.directory, folder, "directory_accounts")


def rejected_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Echoed header lines and unreadable timestamps of the directory export."""
    r = _review(spark, folder)
    return _written(spark, r.rejected_directory_rows, folder, "rejected_directory_rows")


def ingest_role_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed previous role sheet, written as a new table."""
    return _ingested(spark, _review(spark, folder).role_sheet, folder, "role_sheet")


def ingest_contractors(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed contractor list, written as a new table."""
    return _ingested(spark, _review(spark, folder).contractors, folder, "contractors")


def ingest_review_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed review decisions, written as a new table."""
    r = _review(spark, folder)
    return _ingested(spark, r.review_decisions, folder, "review_decisions")


# Whole review phases --------------------------------------------------------------------------------------

def _runs_root(spark: SparkSession) -> str:
    return S.work_root(spark) + "/runs"


def run_review(spark: SparkSession, folder: str) -> DataFrame:
    """Phase one end to end in a new run folder: (report, row_count) of the ten reports."""
    return phases.run_review(spark, folder, _runs_root(spark), S.snapshot_id())


def close_review(spark: SparkSession, folder: str) -> DataFrame:
    """Both phases in a new run folder: (report, row_count) of the six phase-two reports."""
    run_id = S.snapshot_id()
    phases.run_review(spark, folder, _runs_root(spark), run_id)
    return phases.close_review(spark, folder, _runs_root(spark), run_id)


# Files ----------------------------------------------------------------------------------------------------

def csv_report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed account table (without its group array) written as a CSV report to a new folder and
    read back as text."""
    table = _review(spark, folder).directory.drop("groups")
    path = S.new_snapshot_path(S.work_root(spark) + "/reports", "directory_accounts_csv")
    S.refuse_inputs(path, [table_path(folder, "directory_accounts")])
    CSV.write_csv_report(table, path)
    return CSV.read_csv_report(spark, path, table.columns)


IN_NAME_ORDER = ("stale_logons", "stale_passwords", "password_never_expires", "upsert_master", "next_baseline")


def closing_reports_in_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """The closing reports that people read from top to bottom, written as CSV in order of name, then login, to a new
    folder. Returns each written row's place: report, line_number, name and sam."""
    review, root = _review(spark, folder).with_links_stored(), S.new_snapshot_path(S.work_root(spark) + "/reports", "in_name_order")
    S.refuse_inputs(root, [table_path(folder, t) for t in INPUT_TABLES])
    lines = []
    for name in IN_NAME_ORDER:
        report = getattr(review, name)
        path = CSV.write_csv_report(report, f"{root}/{name}", ["name", "sam"])
        lines.append(CSV.read_csv_lines(spark, path, report.columns).select(F.lit(name).alias("report"), "line_number", "name", "sam"))
    return reduce(DataFrame.unionByName, lines)


def master_snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The account master written to a fresh snapshot (never over an input) and read back."""
    return _written(spark, _review(spark, folder).with_people_stored().account_master, folder, "account_master")
