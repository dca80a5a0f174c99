"""Reference SQL of each report, for checking the Spark jobs against an independent engine.

Every report has a plain SQL definition (DuckDB dialect) in a ``.sql`` file beside its Spark code. Each file
is one SELECT over the raw input tables (``roster``, ``directory_accounts``, ``role_sheet``,
``contractors``, ``review_decisions``, ``exclusion_patterns``) and the steps before it, referred to by name.
:func:`reference_sql` chains a report's file after all the steps before it as common table expressions,
giving one self-contained statement with the default review policy (as of 2026-07-01, ``staff.example``).
"""

from __future__ import annotations

from importlib import resources

# (package folder, step) in dependency order: each step may refer to any step before it.
STEPS: tuple[tuple[str, str], ...] = (
    ("sources", "conformed_roster"),
    ("sources", "conformed_directory"),
    ("sources", "conformed_role_sheet"),
    ("sources", "conformed_contractors"),
    ("sources", "conformed_review_decisions"),
    ("operators", "role_sheet_entitlements"),
    ("sources", "ingest_roster"),
    ("sources", "ingest_directory_export"),
    ("sources", "ingest_role_sheet"),
    ("sources", "ingest_contractors"),
    ("sources", "ingest_review_decisions"),
    ("sources", "rejected_directory_rows"),
    ("functions", "normalize_key"),
    ("functions", "full_name"),
    ("functions", "parse_timestamp"),
    ("functions", "null_sentinels"),
    ("operators", "unmatched_people"),
    ("operators", "recover_emails"),
    ("operators", "resolve_roster"),
    ("operators", "unresolved_people"),
    ("operators", "link_accounts"),
    ("operators", "account_master"),
    ("operators", "people_without_account"),
    ("operators", "backfill_logins"),
    ("operators", "review_queue"),
    ("operators", "review_population"),
    ("operators", "unowned_accounts"),
    ("operators", "names_not_in_baseline"),
    ("operators", "membership_flag"),
    ("operators", "new_hires"),
    ("operators", "unknown_titles"),
    ("operators", "title_changes"),
    ("operators", "person_title_differences"),
    ("operators", "entitlements"),
    ("operators", "retained_entitlements"),
    ("operators", "added_entitlements"),
    ("operators", "removed_entitlements"),
    ("operators", "contractor_accounts"),
    ("operators", "contractors_without_account"),
    ("operators", "exclude_service_accounts"),
    ("operators", "orphan_accounts"),
    ("operators", "admin_accounts"),
    ("operators", "admin_owners"),
    ("operators", "orphan_admins"),
    ("operators", "stale_admin_accounts"),
    ("operators", "contractor_stale_logons"),
    ("operators", "privileged_group_holders"),
    ("operators", "people_with_multiple_accounts"),
    ("operators", "shared_mailbox_accounts"),
    ("operators", "disabled_accounts_with_groups"),
    ("operators", "reviewed_accounts"),
    ("operators", "reviewed_not_found"),
    ("operators", "upsert_master"),
    ("operators", "next_baseline"),
    ("operators", "next_period_role_sheet"),
    ("operators", "active_accounts"),
    ("operators", "password_not_required"),
    ("operators", "stale_logons"),
    ("operators", "stale_passwords"),
    ("operators", "password_never_expires"),
    ("operators", "account_hygiene_flags"),
    ("operators", "orphan_admin_activity"),
    ("operators", "hygiene_reports_with_unused_accounts"),
    ("operators", "entitlement_changes_by_department"),
    ("operators", "leavers_with_access"),
    ("operators", "supervisor_access_certification"),
    ("operators", "suggest_accounts_for_queue"),
    ("operators", "closing_reports_in_name_order"),
    ("operators", "review_outcome"),
    ("operators", "account_worklist"),
    ("operators", "access_by_reporting_line"),
    ("operators", "roster_namesakes"),
    ("operators", "group_membership_counts"),
    ("operators", "rare_entitlements_for_title"),
    ("operators", "review_summary_by_department"),
    ("sources", "csv_report_roundtrip"),
    ("operators", "master_snapshot_roundtrip"),
)

# Steps that only feed others and are not reports of their own.
INTERNAL_STEPS = frozenset({
    "conformed_roster", "conformed_directory", "conformed_role_sheet", "conformed_contractors",
    "conformed_review_decisions", "role_sheet_entitlements",
})


def step_text(folder: str, step: str) -> str:
    return resources.files(f"idrecon.{folder}").joinpath(f"{step}.sql").read_text(encoding="utf-8")


def reference_sql(report: str) -> str:
    """One statement computing ``report`` from the raw input tables."""
    names = [s for _, s in STEPS]
    if report not in names:
        raise KeyError(report)
    upto = STEPS[: names.index(report) + 1]
    ctes = ",\n".join(f"{s} AS (\n{step_text(f, s).rstrip()}\n)" for f, s in upto)
    return f"WITH {ctes}\nSELECT * FROM {report}\n"


def reports_with_reference() -> list[str]:
    """Names of the reports that have reference SQL."""
    return [s for _, s in STEPS if s not in INTERNAL_STEPS]
