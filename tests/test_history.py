"""Ownership over successive masters. All logins and people are made up."""

from __future__ import annotations

import datetime as dt

from idrecon.operators.history import owners_on, ownership_history

DAYS = [dt.date(2025, 1, 1), dt.date(2025, 7, 1), dt.date(2026, 1, 1), dt.date(2026, 7, 1)]
MASTERS = [[("a", "ann"), ("b", "bo"), ("b", "bo")], [("a", "ann"), ("b", "cy"), (None, "dee")],
           [("a", "eve"), ("a", "ann"), ("b", None)], [("a", "eve"), ("b", "bo")]]


def test_intervals_follow_unbroken_runs_of_masters(spark):
    masters = {day: spark.createDataFrame(rows, "sam string, name string") for day, rows in zip(DAYS, MASTERS, strict=True)}
    history = ownership_history(masters)
    assert sorted(tuple(r) for r in history.collect() if r.valid_to) == [
        ("a", "ann", DAYS[0], DAYS[3]), ("b", "bo", DAYS[0], DAYS[1]), ("b", "cy", DAYS[1], DAYS[2])]
    assert sorted(tuple(r) for r in history.collect() if not r.valid_to) == [("a", "eve", DAYS[2], None), ("b", "bo", DAYS[3], None)]
    for day, rows in zip(DAYS, MASTERS, strict=True):
        held = {row for row in rows if None not in row}
        assert {tuple(r) for r in owners_on(history, day).collect()} == held
        assert {tuple(r) for r in owners_on(history, day + dt.timedelta(days=30)).collect()} == held
    assert owners_on(history, dt.date(2024, 1, 1)).count() == 0
