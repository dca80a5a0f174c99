"""What reports read and shuffle, with broadcasts off as for tables that are too large for them."""

from __future__ import annotations

import re

import pytest

from idrecon.operators import joins as J
from idrecon.plans import jobs
from idrecon.plans import review as phases
from idrecon.plans.reports import Review
from idrecon.sources import conform as C
from idrecon.sources import snapshots as S
from idrecon.sources.inputs import read_raw


@pytest.fixture(scope="module")
def large(spark):
    """The session as it plans for large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_report_scans_the_directory_export_often(large, data_dir):
    review = Review.from_folder(large, str(data_dir / "sf0.001"))
    stored = {jobs.FROM_INPUTS: review, jobs.FROM_PEOPLE: review.with_people_stored(), jobs.FROM_LINKS: review.with_links_stored(),
              jobs.FROM_ACCOUNTS: review.with_accounts_stored().with_links_stored()}
    runs_at_once = {"identity_clusters", "role_mining", "predict_role"}  # these compute before they return
    scans = {name: len(re.findall("FileScan[^\n]*directory_accounts", plan(getattr(of, name))))
             for names, of in stored.items() for name in names if name not in runs_at_once}
    assert {name: count for name, count in scans.items() if count > 3} == {}


@pytest.mark.parametrize(("key", "left", "right"), [
    ("email", "roster", "role_sheet"), ("name", "roster", "role_sheet"), ("sam", "directory", "account_master")])
def test_tables_stored_by_key_join_without_a_shuffle(large, data_dir, scratch, key, left, right):
    review = Review.from_folder(large, str(data_dir / "odd"))
    tables = [getattr(review, name) for name in (left, right)]
    for table, name in zip(tables, (left, right), strict=True):
        S.write_by_key(table, f"{scratch}/{name}", key, 4)
    a, b = (S.read_by_key(large, f"{scratch}/{name}", key, 4) for name in (left, right))
    for join in (J.having_key, J.lacking_key):
        assert "Exchange" not in plan(join(a, b, key))
        assert join(a, b, key).exceptAll(join(*tables, key)).count() == 0
    assert "Exchange" not in plan(a.join(b, key))


@pytest.mark.parametrize(("table", "conform", "key"), [
    ("roster", C.conform_roster, "name"), ("directory_accounts", C.conform_directory, "sam"),
    ("role_sheet", C.conform_role_sheet, "name")])
def test_conformed_tables_are_shuffled_once_to_be_stored_by_key(large, data_dir, scratch, table, conform, key):
    raw = read_raw(large, str(data_dir / "odd"), table)
    dealt = conform(raw, buckets=4)
    assert len(re.findall("Exchange hashpartitioning", plan(dealt))) == 1
    S.write_by_key(dealt, f"{scratch}/{table}", key, 4, dealt=True)
    stored = S.read_by_key(large, f"{scratch}/{table}", key, 4)
    assert len(stored.inputFiles()) <= 4
    assert "Exchange" not in plan(stored.groupBy(key).count())
    keys = stored.select(key)
    assert keys.exceptAll(conform(raw).select(key)).isEmpty() and conform(raw).count() == stored.count()


def test_only_rows_with_a_problem_are_shuffled_for_the_quarantine(large, data_dir):
    rejected = C.rejected_directory_rows(read_raw(large, str(data_dir / "odd"), "directory_accounts"))
    assert "Filter (size(" in plan(rejected).split("Exchange")[-1]


def test_groups_are_spread_out_only_after_accounts_meet(large, data_dir):
    review = Review.from_folder(large, str(data_dir / "sf0.001")).with_links_stored()
    assert "Generate explode" not in plan(review.entitlements).split("Exchange", 1)[1]
    for report in (review.retained_entitlements, review.added_entitlements):
        assert len(re.findall("Generate explode", plan(report))) == 1  # the role sheet stays one list for each person


def test_memberships_are_not_shuffled_to_find_admin_groups(large, data_dir):
    review = Review.from_folder(large, str(data_dir / "sf0.001")).with_links_stored()
    assert re.search("BroadcastHashJoin [^\n]*group_name[^\n]*LeftSemi", plan(review.privileged_group_holders))


def test_closing_reports_of_a_run_shuffle_neither_accounts_nor_master(large, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    phases.run_review(large, folder, scratch, "one")
    run = phases.ReviewRun(large, scratch, "one", folder)  # as in a later session
    inputs = phases.ReviewInputs.from_conformed({
        "directory_accounts": run.read("conformed", "conformed_directory_accounts")})
    review = Review(inputs, master=run.read("reports", "account_master"))
    for report in ("active_accounts", "stale_logons", "stale_passwords", "password_never_expires", "password_not_required"):
        assert "Exchange" not in plan(getattr(review, report)), report
    assert review.stale_logons.count() == jobs.stale_logons(large, folder).count()
