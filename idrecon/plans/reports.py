"""All reports of one review, wired together.

:class:`Review` builds each report from the conformed inputs on first use and caches the resulting plan, so
reports that share a step (unmatched people, the account links, the master) share one definition. Nothing is
computed until an action runs; Spark's optimizer then prunes what a report does not need.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idrecon.operators import accounts as A
from idrecon.operators import analytics as N
from idrecon.operators import changes as G
from idrecon.operators import clusters as Q
from idrecon.operators import closeout as X
from idrecon.operators import hygiene as H
from idrecon.functions import keys as K
from idrecon.operators import linking as L
from idrecon.operators import mining as M
from idrecon.operators import outcome as O
from idrecon.operators import people as P
from idrecon.operators import reporting_line as R
from idrecon.operators import worklist as W
from idrecon.policy import DEFAULT_POLICY, ReviewPolicy
from idrecon.sources import conform as C
from idrecon.sources.inputs import ReviewInputs
from idrecon.sources.snapshots import store


class Review:
    """Reports of one review over one set of inputs.

    Reports that emit input rows read the exact conformed tables; lookups that only test keys, or results
    that are made distinct anyway, read the ``*_rows`` forms, which skip the full-row de-duplication and
    let the scan read only the key columns.
    """

    def __init__(self, inputs: ReviewInputs, master: DataFrame | None = None,
                 unmatched: DataFrame | None = None, resolved: DataFrame | None = None,
                 links: DataFrame | None = None):
        """``master``, ``unmatched`` (people), ``resolved`` (roster) and ``links`` (people with their accounts) are
        stored results to build on."""
        self.inputs = inputs
        self.policy: ReviewPolicy = inputs.policy
        self._master = master
        self._unmatched = unmatched
        self._resolved = resolved
        self._links = links

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, policy: ReviewPolicy = DEFAULT_POLICY) -> "Review":
        return cls(ReviewInputs.from_folder(spark, folder, policy))

    def with_accounts_stored(self) -> "Review":
        """The same review with its conformed accounts stored, for reports that combine many others."""
        inputs = self.inputs.replaced(directory_accounts=store(self.directory, "conformed_accounts"))
        return Review(inputs, self._master, self._unmatched, self._resolved, self._links)

    def with_people_stored(self) -> "Review":
        """The same review with its two people tables stored, for reports that read them several times. They hold
        keys, names and emails only."""
        unmatched = store(self.unmatched_people, "unmatched_people")
        resolved = store(Review(self.inputs, unmatched=unmatched).resolve_roster, "resolve_roster")
        return Review(self.inputs, self._master, unmatched, resolved)

    def with_links_stored(self) -> "Review":
        """The same review with its people and their accounts stored. People and accounts meet by mailbox once, the
        only join with a very frequent key; whatever a report does next reads the result."""
        people = self.with_people_stored()
        links = store(people.link_accounts, "link_accounts")
        return Review(self.inputs, self._master, people.unmatched_people, people.resolve_roster, links)

    # Conformed inputs -------------------------------------------------------------------------------------

    @property
    def roster(self) -> DataFrame:
        return self.inputs.roster

    @property
    def directory(self) -> DataFrame:
        return self.inputs.directory

    @property
    def role_sheet(self) -> DataFrame:
        return self.inputs.role_sheet

    @property
    def contractors(self) -> DataFrame:
        return self.inputs.contractors

    @property
    def review_decisions(self) -> DataFrame:
        return self.inputs.review_decisions

    @cached_property
    def rejected_directory_rows(self) -> DataFrame:
        return C.rejected_directory_rows(self.inputs.directory_raw)

    @cached_property
    def login_patterns(self) -> list[str]:
        return A.patterns_for(self.inputs.exclusion_patterns, "login")

    @cached_property
    def admin_name_patterns(self) -> list[str]:
        return A.patterns_for(self.inputs.exclusion_patterns, "admin_name")

    # Key normalisation views -------------------------------------------------------------------------------

    @cached_property
    def normalize_key(self) -> DataFrame:
        i = self.inputs
        return K.normalize_key(
            i.roster_raw.select("email_address"), i.directory_raw.select("email_address"),
            i.role_sheet_raw.select("email_address"), i.contractors_raw.select("email"),
        )

    @cached_property
    def full_name(self) -> DataFrame:
        return K.full_name(self.inputs.roster_raw)

    @cached_property
    def parse_timestamp(self) -> DataFrame:
        return K.timestamp_values(self.inputs.directory_raw)

    @cached_property
    def null_sentinels(self) -> DataFrame:
        return K.null_sentinels(self.inputs.directory_raw)

    # Linking ----------------------------------------------------------------------------------------------

    @cached_property
    def unmatched_people(self) -> DataFrame:
        if self._unmatched is not None:
            return self._unmatched
        return L.unmatched_people(self.inputs.roster_rows, self.inputs.directory_rows, self.policy.person_key)

    @cached_property
    def recover_emails(self) -> DataFrame:
        return L.recover_emails(self.unmatched_people, self.inputs.role_sheet_rows, self.policy.domain,
                                self.policy.person_key)

    @cached_property
    def resolve_roster(self) -> DataFrame:
        if self._resolved is not None:
            return self._resolved
        return L.resolve_roster(self.inputs.roster_rows, self.recover_emails, self.policy.person_key)

    @cached_property
    def unresolved_people(self) -> DataFrame:
        return L.unresolved_people(self.unmatched_people, self.recover_emails, self.policy.person_key)

    @cached_property
    def link_accounts(self) -> DataFrame:
        if self._links is not None:
            return self._links
        return L.link_accounts(self.resolve_roster, self.directory, self.policy.person_key)

    @cached_property
    def account_master(self) -> DataFrame:
        if self._master is not None:
            return self._master
        return L.account_master(self.link_accounts)

    @cached_property
    def people_without_account(self) -> DataFrame:
        return L.people_without_account(self.link_accounts, self.policy.person_key)

    @cached_property
    def backfill_logins(self) -> DataFrame:
        return L.backfill_logins(self.people_without_account, self.inputs.role_sheet_rows)

    @cached_property
    def review_queue(self) -> DataFrame:
        return L.review_queue(self.unmatched_people, self.account_master, self.policy.person_key)

    @cached_property
    def review_population(self) -> DataFrame:
        return L.review_population(self.link_accounts, self.unmatched_people, self.policy.person_key)

    @cached_property
    def unowned_accounts(self) -> DataFrame:
        return L.unowned_accounts(self.directory, self.resolve_roster)

    # Changes ----------------------------------------------------------------------------------------------

    @cached_property
    def names_not_in_baseline(self) -> DataFrame:
        return G.names_not_in_baseline(self.inputs.roster_rows, self.inputs.role_sheet_rows, self.policy.person_key)

    @cached_property
    def membership_flag(self) -> DataFrame:
        return G.membership_flag(self.review_population, self.inputs.role_sheet_rows, self.policy.person_key)

    @cached_property
    def new_hires(self) -> DataFrame:
        return G.new_hires(self.review_population, self.inputs.role_sheet_rows, self.policy.person_key)

    @cached_property
    def unknown_titles(self) -> DataFrame:
        return G.unknown_titles(self.review_population, self.inputs.role_sheet_rows)

    @cached_property
    def title_changes(self) -> DataFrame:
        return G.title_changes(self.unknown_titles, self.inputs.role_sheet_rows, self.policy.person_key)

    @cached_property
    def person_title_differences(self) -> DataFrame:
        return G.person_title_differences(self.review_population, self.inputs.role_sheet_rows,
                                          self.policy.person_key)

    @cached_property
    def entitlements(self) -> DataFrame:
        return G.entitlements(self.review_population, self.policy.group_delimiter, self.policy.person_key)

    @cached_property
    def retained_entitlements(self) -> DataFrame:
        return G.retained_entitlements(self.entitlements, self.inputs.role_sheet_rows, self.policy.person_key)

    @cached_property
    def added_entitlements(self) -> DataFrame:
        return G.added_entitlements(self.entitlements, self.inputs.role_sheet_rows, self.new_hires,
                                    self.policy.person_key)

    @cached_property
    def removed_entitlements(self) -> DataFrame:
        return G.removed_entitlements(self.entitlements, self.inputs.role_sheet_rows, self.review_population,
                                      self.policy.person_key)

    @cached_property
    def entitlement_changes_by_department(self) -> DataFrame:
        """People who gained or lost each group, per department."""
        i = self.inputs
        return G.entitlement_changes_by_department(self.added_entitlements, self.entitlements, i.role_sheet_rows,
                                                   self.review_population, i.directory_rows)

    # Accounts ---------------------------------------------------------------------------------------------

    @cached_property
    def contractor_accounts(self) -> DataFrame:
        return A.contractor_accounts(self.directory, self.inputs.contractors_rows)

    @cached_property
    def contractors_without_account(self) -> DataFrame:
        return A.contractors_without_account(self.inputs.contractors_rows, self.inputs.directory_rows)

    @cached_property
    def exclude_service_accounts(self) -> DataFrame:
        return A.exclude_service_accounts(self.unowned_accounts, self.login_patterns)

    @cached_property
    def orphan_accounts(self) -> DataFrame:
        return A.orphan_accounts(self.exclude_service_accounts, self.inputs.contractors_rows)

    @cached_property
    def admin_accounts(self) -> DataFrame:
        return A.admin_accounts(self.directory, self.admin_name_patterns, self.policy.admin_marker)

    @cached_property
    def admin_owners(self) -> DataFrame:
        return A.admin_owners(self.account_master, self.admin_accounts)

    @cached_property
    def orphan_admins(self) -> DataFrame:
        return A.orphan_admins(self.admin_accounts, self.account_master)

    @cached_property
    def stale_admin_accounts(self) -> DataFrame:
        p = self.policy
        return A.stale_admin_accounts(self.directory, self.admin_name_patterns, p.as_of, p.logon_cutoff,
                                      p.admin_marker)

    @cached_property
    def orphan_admin_activity(self) -> DataFrame:
        p = self.policy
        return A.orphan_admin_activity(self.directory, self.admin_name_patterns, self.account_master, p.as_of,
                                       p.logon_cutoff, p.admin_marker)

    @cached_property
    def leavers_with_access(self) -> DataFrame:
        """Enabled logins of people who have left since the previous role sheet."""
        i = self.inputs
        return P.leavers_with_access(i.role_sheet_rows, i.roster_rows, self.resolve_roster, self.account_master,
                                     i.directory_rows, self.policy.admin_marker)

    @cached_property
    def supervisor_access_certification(self) -> DataFrame:
        """The access each supervisor must confirm for their direct reports."""
        i = self.inputs
        return P.supervisor_access_certification(i.roster_rows, self.account_master, self.admin_owners,
                                                 i.directory_rows, i.role_sheet_rows, self.policy.group_delimiter)

    @cached_property
    def suggest_accounts_for_queue(self) -> DataFrame:
        """Accounts that may belong to queued people who have none."""
        return P.suggest_accounts(self.review_queue, self.inputs.directory_rows, self.account_master,
                                  self.policy.admin_marker)

    @cached_property
    def contractor_stale_logons(self) -> DataFrame:
        p = self.policy
        return A.contractor_stale_logons(self.directory, self.inputs.contractors_rows, p.as_of, p.logon_cutoff)

    @cached_property
    def privileged_group_holders(self) -> DataFrame:
        p = self.policy
        return A.privileged_group_holders(self.inputs.directory_rows, self.inputs.role_sheet_rows,
                                          self.account_master, p.admin_marker, p.group_delimiter)

    @cached_property
    def people_with_multiple_accounts(self) -> DataFrame:
        return A.people_with_multiple_accounts(self.account_master)

    @cached_property
    def shared_mailbox_accounts(self) -> DataFrame:
        return A.shared_mailbox_accounts(self.inputs.directory_rows)

    @cached_property
    def disabled_accounts_with_groups(self) -> DataFrame:
        return A.disabled_accounts_with_groups(self.directory)

    # Closing the review -----------------------------------------------------------------------------------

    @cached_property
    def reviewed_accounts(self) -> DataFrame:
        return X.reviewed_accounts(self.inputs.review_decisions_rows, self.inputs.directory_rows, self.policy.person_key)

    @cached_property
    def reviewed_not_found(self) -> DataFrame:
        return X.reviewed_not_found(self.inputs.review_decisions_rows, self.inputs.directory_rows)

    @cached_property
    def upsert_master(self) -> DataFrame:
        return X.upsert_master(self.account_master, self.reviewed_accounts, self.policy.person_key)

    @cached_property
    def next_baseline(self) -> DataFrame:
        return X.next_baseline(self.inputs.roster_rows, self.upsert_master, self.policy.person_key)

    @cached_property
    def next_period_role_sheet(self) -> DataFrame:
        return X.next_period_role_sheet(self.upsert_master, self.policy.person_key)

    @cached_property
    def review_outcome(self) -> DataFrame:
        """Findings that the reviewers' decisions resolved, left open or brought up."""
        merged = store(self.upsert_master.select("name", "sam"), "merged_owners")
        return O.review_outcome(self.inputs.roster_rows, self.orphan_accounts, self.admin_accounts, self.account_master,
                                merged)

    # Hygiene ----------------------------------------------------------------------------------------------

    @cached_property
    def active_accounts(self) -> DataFrame:
        return H.active_accounts(self.directory, self.account_master, self.policy.include_unused_accounts)

    @cached_property
    def password_not_required(self) -> DataFrame:
        return H.password_not_required(self.directory, self.account_master)

    @cached_property
    def stale_logons(self) -> DataFrame:
        return H.stale_logons(self.active_accounts, self.account_master, self.policy)

    @cached_property
    def stale_passwords(self) -> DataFrame:
        return H.stale_passwords(self.active_accounts, self.account_master, self.policy)

    @cached_property
    def password_never_expires(self) -> DataFrame:
        return H.password_never_expires(self.active_accounts, self.account_master, self.policy)

    @cached_property
    def hygiene_reports_with_unused_accounts(self) -> DataFrame:
        """The logon and password findings, accounts that never logged on included."""
        everyone = H.active_accounts(self.directory, self.account_master, include_unused=True)
        return H.hygiene_findings(everyone, self.account_master, self.policy)

    @cached_property
    def account_hygiene_flags(self) -> DataFrame:
        return H.account_hygiene_flags(self.directory, self.account_master, self.policy)

    # Across reports ---------------------------------------------------------------------------------------

    @cached_property
    def _hygiene_findings(self) -> DataFrame:
        """(sam, finding) of the four logon and password reports."""
        found = H.hygiene_findings(self.active_accounts, self.account_master, self.policy)
        return found.select("sam", F.col("report").alias("finding")).unionByName(
            self.password_not_required.select("sam", F.lit("password_not_required").alias("finding")))

    @cached_property
    def account_worklist(self) -> DataFrame:
        """One row per login to act on, with its findings in all reports and its owners."""
        findings = reduce(DataFrame.unionByName, (
            getattr(self, report).select(F.col(login).alias("sam"), F.lit(report).alias("finding"))
            for report, login in WORKLIST_REPORTS.items()), self._hygiene_findings)
        return W.account_worklist(findings, self.admin_accounts, self.account_master, self.inputs.directory_rows)

    @cached_property
    def access_by_reporting_line(self) -> DataFrame:
        """People, logins and weak logins in each supervisor's whole reporting line."""
        return R.access_by_reporting_line(self.inputs.roster_rows, self.account_master, self.admin_owners,
                                          self._hygiene_findings)

    # Aggregates -------------------------------------------------------------------------------------------

    @cached_property
    def roster_namesakes(self) -> DataFrame:
        return N.roster_namesakes(self.inputs.roster_rows)

    @cached_property
    def group_membership_counts(self) -> DataFrame:
        return N.group_membership_counts(self.inputs.directory_rows)

    @cached_property
    def approx_group_membership_counts(self) -> DataFrame:
        return N.approx_group_membership_counts(self.inputs.directory_rows)

    @cached_property
    def rare_entitlements_for_title(self) -> DataFrame:
        p = self.policy
        return N.rare_entitlements_for_title(self.entitlements, p.rare_min_peers, p.rare_max_share)

    @cached_property
    def review_summary_by_department(self) -> DataFrame:
        reports = {name: getattr(self, name) for name in SUMMARISED_REPORTS}
        hygiene = H.hygiene_findings(self.active_accounts, self.account_master, self.policy)
        return N.findings_by_department(reports, hygiene, self.inputs.directory_rows)

    @cached_property
    def identity_clusters(self) -> DataFrame:
        return Q.identity_clusters(self.inputs.directory_rows, self.policy.admin_marker)

    @cached_property
    def role_mining(self) -> DataFrame:
        return M.role_bundles(self.inputs.directory_rows)

    @cached_property
    def predict_role(self) -> DataFrame:
        return M.predict_role(self.review_population, self.inputs.role_sheet_rows, self.inputs.directory_rows)


# Reports counted per department in the review summary, beside the logon and password findings.
SUMMARISED_REPORTS = ("new_hires", "title_changes", "added_entitlements")
# Reports whose logins are on the worklist, beside the logon and password findings, with the column that holds the login.
WORKLIST_REPORTS = {
    "leavers_with_access": "sam", "orphan_accounts": "sam", "orphan_admins": "admin_sam", "stale_admin_accounts": "admin_sam",
    "disabled_accounts_with_groups": "sam", "contractor_stale_logons": "sam",
}
