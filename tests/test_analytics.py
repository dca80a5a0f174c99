"""Aggregates, clusters and mining against brute-force versions and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from idrecon.operators import mining as M
from idrecon.plans.reports import Review


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Review.from_folder(spark, str(data_dir / "odd"))


def test_approx_counts_within_five_percent_and_exact_when_small(odd):
    exact = {r.group_name: r.accounts for r in odd.group_membership_counts.collect()}
    approx = {r.group_name: r.accounts_estimate for r in odd.approx_group_membership_counts.collect()}
    assert set(exact) == set(approx)
    for group, n in exact.items():
        if n <= 100:
            assert approx[group] == n, group
        else:
            assert abs(approx[group] - n) <= 0.05 * n, group


def _union_find(directory_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    sams = {r.sam for r in directory_rows if r.sam is not None}
    for s in sams:
        parent[s] = s
    by_key = {}
    for r in directory_rows:
        if r.sam is None:
            continue
        for key in (("email", r.email), ("name", r.name)):
            if key[1] is not None:
                by_key.setdefault(key, []).append(r.sam)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    for s in sams:
        owner = s.replace("a-", "")
        if owner != s and owner in sams:
            union(s, owner)
    roots = {s: find(s) for s in sams}
    sizes = Counter(roots.values())
    return {s: (roots[s], sizes[roots[s]]) for s in sams}


def test_identity_clusters_match_union_find(odd):
    got = {r.sam: (r.cluster_id, r.cluster_size) for r in odd.identity_clusters.collect()}
    want = _union_find(odd.directory.select("sam", "email", "name").collect())
    assert got == want


def test_identity_clusters_follow_long_chains(spark):
    # A made-up chain a0 - a1 - ... - a39 linked alternately by mailbox and by name.
    rows = []
    for i in range(40):
        rows.append((f"a{i:02d}", f"m{i // 2}@x.example", f"p {(i + 1) // 2}"))
    directory = spark.createDataFrame(rows, "sam string, email string, name string")
    from idrecon.operators.clusters import identity_clusters

    got = {r.sam: (r.cluster_id, r.cluster_size) for r in identity_clusters(directory).collect()}
    assert set(got.values()) == {("a00", 40)}


def test_role_bundles_match_brute_force(odd):
    bundles = odd.role_mining.collect()
    baskets = [set(r.groups) for r in odd.directory.where(F.col("enabled") & (F.size("groups") > 0))
               .select("sam", "groups").dropDuplicates(["sam"]).collect()]
    for b in bundles:
        assert sum(1 for s in baskets if set(b.groups) <= s) == b.accounts
    pairs = Counter(p for s in baskets for p in combinations(sorted(s), 2))
    frequent = {p for p, c in pairs.items() if c >= M.MIN_BUNDLE_SHARE * len(baskets)}
    assert frequent == {tuple(b.groups) for b in bundles if b.group_count == 2}


def test_role_prediction_beats_the_majority_role_on_held_out_rows(spark, data_dir):
    sheet = Review.from_folder(spark, str(data_dir / "sf0.01")).role_sheet.where(F.col("role").isNotNull())
    train, test = sheet.randomSplit([0.8, 0.2], seed=11)
    model = M.train_role_model(train)
    people = test.select("name", F.col("user_name").alias("sam"), "title", "department", "groups", "role")
    scored = M.predict_roles(model, people).join(test.select("name", "role"), "name")
    accuracy = scored.where(F.col("predicted_role") == F.col("role")).count() / scored.count()
    majority = test.groupBy("role").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert accuracy > max(0.5, majority + 0.2)


def test_summary_counts_add_up(odd):
    summary = {(r.report, r.department): r.findings for r in odd.review_summary_by_department.collect()}
    for report in ("new_hires", "stale_logons"):
        total = sum(v for (name, _), v in summary.items() if name == report)
        assert total == getattr(odd, report).count()


def test_people_with_multiple_accounts_lists_sorted_logins(odd):
    master = odd.account_master.select("name", "sam").where(F.col("name").isNotNull()).distinct().collect()
    by_name = {}
    for r in master:
        by_name.setdefault(r.name, set()).add(r.sam)
    want = {n: sorted(s) for n, s in by_name.items() if len(s) >= 2}
    got = {r.name: list(r.sams) for r in odd.people_with_multiple_accounts.collect()}
    assert got == want
