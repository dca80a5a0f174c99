"""Long pattern lists give what testing each pattern gives, and small groups are counted exactly. Rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from idrecon.operators import accounts as A
from idrecon.operators.analytics import approx_group_membership_counts


def test_a_join_with_substrings_equals_testing_each_pattern(spark):
    draw = random.Random(4)
    word = lambda low, high: "".join(draw.choices("abcdeXYé.$%_", k=draw.randint(low, high)))
    logins = [word(0, 12) for _ in range(3000)] + [None, "", "kiosk"] * 3
    patterns = [word(4, 9) for _ in range(20_000)] + ["kiosk", "way too long to be in any login"]
    accounts = spark.createDataFrame([(login,) for login in logins], "sam string")
    for lower in (True, False):
        kept = [r.sam for r in A.lacking_patterns(accounts, "sam", patterns, lower).collect()]
        fold = str.lower if lower else str
        longest = {fold(login)[i:j] for login in logins if login for i in range(len(login)) for j in range(i + 1, len(login) + 1)}
        present = [p for p in set(patterns) if p in longest]
        want = [login for login in logins if login is None or not any(p in fold(login) for p in present)]
        assert sorted(kept, key=str) == sorted(want, key=str) and len(want) < len(logins)


def test_small_groups_are_counted_exactly(spark):
    sizes = {"one": 1, "hundred": 100, "more": 130, "many": 20_000}
    rows = [(f"u{i}", [group for group, size in sizes.items() if i < size]) for i in range(20_000)]
    directory = spark.createDataFrame([*rows, *rows[:50], (None, ["one"])], "sam string, groups array<string>")
    counts = {r.group_name: r.accounts_estimate for r in approx_group_membership_counts(directory, lg_config_k=10).collect()}
    assert counts["one"] == 1 and counts["hundred"] == 100
    assert all(abs(counts[group] - size) <= 0.1 * size for group, size in sizes.items())
