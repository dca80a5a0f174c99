"""Every report on the small scenario, against answers worked out by hand."""

from __future__ import annotations

import pytest

from scenario import review


@pytest.fixture(scope="module")
def r(spark):
    return review(spark)


def rows(df, *cols):
    return sorted(tuple(row[c] for c in cols) for row in df.collect())


def test_unmatched_people_null_email_matches_nothing(r):
    assert rows(r.unmatched_people, "name") == [("di eng",), ("ed fox",), ("flo gil",), ("ivy jo",)]


def test_recover_emails_keeps_one_row_per_email_on_the_domain(r):
    assert rows(r.recover_emails, "name", "email") == [
        ("di eng", "di@corp.example"), ("ed fox", "ed@corp.example")]


def test_resolve_and_unresolved(r):
    resolved = dict(rows(r.resolve_roster, "name", "email"))
    assert len(resolved) == 8 and resolved["di eng"] == "di@corp.example"
    assert rows(r.unresolved_people, "name") == [("flo gil",), ("ivy jo",)]


def test_master_and_people_without_account_cover_the_links(r):
    assert r.link_accounts.count() == 8
    assert rows(r.account_master, "sam") == [("alee",), ("bchan",), ("cdiaz",), ("deng",), ("gho",)]
    assert rows(r.people_without_account, "name") == [("ed fox",), ("flo gil",), ("ivy jo",)]
    assert rows(r.backfill_logins, "name", "sam") == [("ed fox", "efox")]


def test_review_queue_and_population(r):
    queue = rows(r.review_queue, "name", "sam")
    assert queue == [("di eng", "deng"), ("ed fox", None), ("flo gil", None), ("ivy jo", None)]
    assert rows(r.review_population, "sam") == [("alee",), ("bchan",), ("cdiaz",), ("gho",)]


def test_unowned_accounts_skip_accounts_without_email(r):
    assert rows(r.unowned_accounts, "sam") == [("a-zold",), ("fgil",), ("jsmith",), ("vkay",), ("zold",)]


def test_changes_since_last_review(r):
    assert rows(r.new_hires, "name", "title") == [("cy diaz", "intern")]
    # Gus moved into a title someone already held, so it is not unknown.
    assert rows(r.unknown_titles, "name", "title") == [("bo chan", "data lead"), ("cy diaz", "intern")]
    assert rows(r.title_changes, "name", "former_title", "new_title") == [("bo chan", "analyst", "data lead")]
    assert rows(r.person_title_differences, "name", "former_title", "new_title") == [
        ("bo chan", "analyst", "data lead"), ("gus ho", "analyst", "manager")]


def test_entitlements(r):
    assert rows(r.entitlements, "sam", "group_name") == [
        ("alee", "staff"), ("alee", "vpn"), ("bchan", "finance"), ("bchan", "staff"), ("cdiaz", "staff"),
        ("gho", "staff")]
    assert rows(r.retained_entitlements, "sam", "group_name") == [
        ("alee", "staff"), ("alee", "vpn"), ("bchan", "staff"), ("gho", "staff")]
    assert rows(r.added_entitlements, "sam", "group_name") == [("bchan", "finance")]
    assert rows(r.removed_entitlements, "name", "group_name") == [("gus ho", "vpn")]


def test_contractors_and_orphans(r):
    assert rows(r.contractor_accounts, "sam") == [("vkay",)]
    assert rows(r.contractors_without_account, "name") == [("wu li",)]
    # 'sm' hides jsmith: patterns are unanchored.
    assert rows(r.exclude_service_accounts, "sam") == [("fgil",), ("vkay",), ("zold",)]
    # a-zold does not come back through the mailbox it shares with zold.
    assert rows(r.orphan_accounts, "sam") == [("fgil",), ("zold",)]


def test_admin_accounts(r):
    assert rows(r.admin_accounts, "admin_sam", "sam") == [("a-alee", "alee"), ("a-zold", "zold")]
    assert rows(r.admin_owners, "name", "admin_sam") == [("ann lee", "a-alee")]
    assert rows(r.orphan_admins, "admin_sam") == [("a-zold",)]
    assert rows(r.stale_admin_accounts, "admin_sam", "days_since_logon") == [("a-alee", None), ("a-zold", None)]


def test_closing_the_review(r):
    assert rows(r.reviewed_accounts, "name", "sam", "email") == [
        ("di eng", "deng", "di@corp.example"), ("flo gil", "fgil", "f.gil@corp.example")]
    assert rows(r.reviewed_not_found, "name", "sam") == [("ed fox", "efox")]
    assert rows(r.upsert_master, "sam") == [("alee",), ("bchan",), ("cdiaz",), ("deng",), ("fgil",), ("gho",)]
    assert rows(r.next_baseline, "sam") == [("alee",), ("bchan",), ("cdiaz",), ("deng",), ("fgil",), ("gho",)]
    assert rows(r.next_period_role_sheet, "user_name") == rows(r.upsert_master, "sam")


def test_hygiene_cut_offs_are_strict(r):
    assert rows(r.active_accounts, "sam") == [("alee",), ("bchan",), ("deng",), ("gho",)]
    assert rows(r.password_not_required, "sam") == [("gho",)]
    # gho logged on exactly at the cut-off and set the password exactly at the cut-off: neither is stale.
    assert rows(r.stale_logons, "sam", "days_since_logon") == [("bchan", 46), ("deng", 120)]
    assert rows(r.stale_passwords, "sam", "days_since_password_change") == [("bchan", 226)]
    # cdiaz never logged on, so is left out although the password never expires.
    assert rows(r.password_never_expires, "sam", "days_since_password_change") == [("bchan", 226)]
    flags = {row.sam: row for row in r.account_hygiene_flags.collect()}
    assert flags["cdiaz"].never_logged_on and not flags["cdiaz"].stale_logon
    assert flags["gho"].password_not_required and not flags["gho"].stale_password


def test_quick_check_and_aggregates(r):
    assert rows(r.names_not_in_baseline, "name") == [("cy diaz",), ("ivy jo",)]
    assert rows(r.shared_mailbox_accounts, "email", "account_count") == [("zed@corp.example", 2)]
    assert r.people_with_multiple_accounts.count() == 0
    flags = dict(rows(r.membership_flag, "name", "in_baseline"))
    assert flags == {"ann lee": True, "bo chan": True, "cy diaz": False, "gus ho": True}


def test_identity_clusters(r):
    clusters = {row.sam: (row.cluster_id, row.cluster_size) for row in r.identity_clusters.collect()}
    assert clusters["alee"] == ("a-alee", 2)
    assert clusters["zold"] == ("a-zold", 2)
    assert clusters["jsmith"] == ("jsmith", 1)
    assert len(clusters) == 12
