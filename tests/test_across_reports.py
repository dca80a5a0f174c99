"""The worklist and the reporting lines, against answers worked out by hand and brute force. All people are made up."""

from __future__ import annotations

import random

from pathlib import Path

from scenario import review

from idrecon.operators.reporting_line import access_by_reporting_line, reporting_lines
from idrecon.sources.snapshots import work_root


def test_worklist_has_every_finding_of_a_login_once(spark):
    rows = {r.sam: (r.findings, r.owners) for r in review(spark).account_worklist.collect()}
    assert rows == {
        "bchan": (["password_never_expires", "stale_logons", "stale_passwords"], ["bo chan"]),
        "deng": (["stale_logons"], ["di eng"]),
        "gho": (["password_not_required"], ["gus ho"]),
        "fgil": (["orphan_accounts"], []),
        "zold": (["orphan_accounts"], []),
        "a-alee": (["stale_admin_accounts"], ["ann lee"]),
        "a-zold": (["orphan_admins", "stale_admin_accounts"], []),
        "vkay": (["contractor_stale_logons"], []),
    }


def test_lines_equal_a_walk_up_from_each_person(spark):
    draw = random.Random(4)
    # A chain of 40, a tree, a circle of three with people below it, and some people with two supervisors.
    above = {(f"c{i}", f"c{i + 1}") for i in range(40)} | {(f"t{i}", f"t{i // 3}") for i in range(1, 60)}
    above |= {("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("own", "own")}
    above |= {(f"t{draw.randrange(60)}", f"c{draw.randrange(40)}") for _ in range(10)}
    expected = set()
    for person, _ in above:
        found, new = set(), {person}
        while new:
            new = {b for a, b in above if a in new} - found
            found |= new
        expected |= {(person, boss) for boss in found}
    rows = [*above, *list(above)[:9], ("top", None), (None, "c3")]
    found = reporting_lines(spark.createDataFrame(rows, "name string, supervisor string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_access_counts_shared_logins_once_and_leaves_supervisors_out(spark):
    roster = spark.createDataFrame(
        [("ann", " Bo "), ("cy", "Bo"), ("bo", "Di"), ("di", "Bo"), ("ed", None), (None, "Flo")], "name string, supervisor string")
    master = spark.createDataFrame([("ann", "s1"), ("cy", "s1"), ("cy", "s2"), ("bo", "s3"), ("di", "s4"), ("ed", "s5")], "name string, sam string")
    admins = spark.createDataFrame([("bo", "a-s3"), ("cy", "a-s2")], "name string, admin_sam string")
    weak = spark.createDataFrame([("s1",), ("s1",), ("s4",), ("s5",)], "sam string")
    found = {tuple(r) for r in access_by_reporting_line(roster, master, admins, weak).collect()}
    assert found == {("bo", 3, 3, 3, 1, 2), ("di", 1, 3, 3, 2, 1), ("flo", 0, 0, 0, 0, 0)}


def test_deep_lines_are_not_stored_person_by_person(spark):
    """A chain of 60 has 1,770 pairs of a person and a supervisor above, with 1,000 letters each here."""
    def stored():
        return sum(f.stat().st_size for f in Path(work_root(spark).removeprefix("file:")).rglob("*") if f.is_file())

    names = [f"{i:02}" + "x" * 500 for i in range(60)]
    roster = spark.createDataFrame(list(zip(names, names[1:])), "name string, supervisor string")
    master = spark.createDataFrame([(name, name[:2]) for name in names], "name string, sam string")
    before = stored()
    found = access_by_reporting_line(roster, master, master.selectExpr("name", "sam AS admin_sam").limit(0), master.limit(1))
    assert {r.supervisor[:2]: (r.people, r.logins) for r in found.collect()} == {f"{i:02}": (i, i) for i in range(1, 60)}
    assert stored() - before < 1_000_000
