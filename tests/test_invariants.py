"""Properties that must hold whatever the data, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from idrecon.operators import closeout as X
from idrecon.plans.reports import Review


@pytest.fixture(scope="module")
def r(spark, data_dir):
    return Review.from_folder(spark, str(data_dir / "odd"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_master_and_people_without_account_partition_the_links(r):
    links = r.link_accounts
    assert links.count() == r.account_master.count() + links.where(F.col("sam").isNull()).count()


def test_admin_owners_and_orphan_admins_cover_admin_accounts(r):
    owned = r.admin_owners.select("admin_sam").distinct()
    orphans = r.orphan_admins.select("admin_sam")
    assert same(owned.unionByName(orphans), r.admin_accounts.select("admin_sam"))


def test_upsert_is_idempotent(r):
    once = r.upsert_master
    assert same(X.upsert_master(once, r.reviewed_accounts), once)


def test_role_sheet_compared_with_itself_shows_no_changes(spark, data_dir):
    from idrecon.operators import changes as G

    review = Review.from_folder(spark, str(data_dir / "sf0.001"))
    sheet = review.role_sheet
    population = sheet.select("name", "email", F.col("user_name").alias("sam"), "title", "member_of")
    current = G.entitlements(population)
    assert G.new_hires(population, sheet).where(F.col("name").isNotNull()).count() == 0
    assert G.unknown_titles(population, sheet).count() == 0
    assert G.added_entitlements(current, sheet, G.new_hires(population, sheet)).count() == 0
    assert G.removed_entitlements(current, sheet, population).count() == 0


def test_repartitioning_inputs_changes_no_result(spark, data_dir):
    from idrecon.sources.inputs import INPUT_TABLES, ReviewInputs, read_raw

    folder = str(data_dir / "odd")
    raw = {t: read_raw(spark, folder, t).repartition(7) for t in INPUT_TABLES}
    shuffled = Review(ReviewInputs(raw=raw))
    plain = Review.from_folder(spark, folder)
    for report in ("orphan_accounts", "added_entitlements", "stale_logons", "review_queue"):
        assert same(getattr(shuffled, report), getattr(plain, report)), report


@pytest.mark.parametrize("report", [
    "link_accounts", "review_queue", "orphan_accounts", "added_entitlements", "stale_logons",
    "people_with_multiple_accounts", "rare_entitlements_for_title", "review_summary_by_department",
])
def test_plans_have_no_python_udf_or_cartesian_product(r, report):
    plan = getattr(r, report)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_scans_read_only_needed_columns(r):
    plan = r.unmatched_people._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "distinguished_name" not in plan
