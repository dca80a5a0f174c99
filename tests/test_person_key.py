"""Reviews that tell people apart by number. All people are made up for the test."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from idrecon.plans.reports import Review
from idrecon.policy import ReviewPolicy
from idrecon.sources.inputs import ReviewInputs
from idrecon.sources.schemas import MissingColumnsError, raw_schema

# Two people are called Ann Lee; the second is new. Bo Chan (3) has married and is called Bo Li now. Cy (5) moved to the
# retired mailbox of nobody else. Dee has no number.
ROSTER = [("Ann", "Lee", "ann@staff.example", "1"), ("Ann", "Lee", "ann2@staff.example", " 2 "),
          ("Bo", "Li", "bo@staff.example", "3"), ("Cy", "Diaz", "cy@old.example", "5"), ("Dee", "Eng", "dee@staff.example", None)]
SHEET = [("Ann Lee", "ann@staff.example", "staff", "1"), ("Bo Chan", "bo@staff.example", "staff", "3"),
         ("Cyrus Diaz", "cy@staff.example", "staff", "5")]
ACCOUNTS = [("ann", "ann@staff.example", "Staff"), ("ann2", "ann2@staff.example", "Staff,VPN"),
            ("bo", "bo@staff.example", "Staff,Payroll"), ("cy", "cy@staff.example", "Staff"), ("dee", "dee@staff.example", "Staff")]
DECISIONS = [("Ann Lee", "ann2", "2")]


@pytest.fixture(scope="module")
def raw(spark):
    def table(name, rows, *columns):
        schema: StructType = raw_schema(name, "number")
        return spark.createDataFrame(
            [tuple(dict(zip(columns, row, strict=True)).get(f) for f in schema.fieldNames()) for row in rows], schema)

    return {
        "roster": table("roster", ROSTER, "first_name", "last_name", "email_address", "number"),
        "role_sheet": table("role_sheet", SHEET, "name_concat", "email_address", "ad_groups", "number"),
        "directory_accounts": table("directory_accounts", ACCOUNTS, "sam_account_name", "email_address", "member_of"),
        "review_decisions": table("review_decisions", DECISIONS, "name", "sam_account_name", "number"),
    }


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_namesakes_stay_apart_and_a_new_name_is_no_new_hire(raw):
    by_number = Review(ReviewInputs(raw=raw, policy=replace(ReviewPolicy(), person_key="number")))
    by_name = Review(ReviewInputs(raw=raw, policy=ReviewPolicy()))
    assert rows(by_number.new_hires, "number", "name") == [("2", "ann lee")]
    assert rows(by_name.new_hires, "name") == [("bo li",), ("dee eng",)]
    assert rows(by_number.added_entitlements, "number", "group_name") == [("3", "payroll")]
    # The role sheet gives Cy's mailbox by number, although the name changed too.
    assert rows(by_number.recover_emails, "number", "name", "email") == [("5", "cy diaz", "cy@staff.example")]
    assert rows(by_number.review_queue, "number", "sam") == [("5", "cy")]
    # Dee has no number, so is in the master but never compared with the last review.
    assert ("dee eng", "dee") in rows(by_number.account_master, "name", "sam")


def test_decisions_replace_one_namesake_only(raw):
    by_number = Review(ReviewInputs(raw=raw, policy=replace(ReviewPolicy(), person_key="number")))
    assert rows(by_number.upsert_master.where("name = 'ann lee'"), "number", "sam") == [("1", "ann"), ("2", "ann2")]
    by_name = Review(ReviewInputs(raw=raw, policy=ReviewPolicy()))
    assert rows(by_name.upsert_master.where("name = 'ann lee'"), "sam") == [("ann2",)]
    assert by_number.next_baseline.columns[:3] == ["number", "name", "sam"]


def test_tables_must_carry_the_number(raw):
    lacking = raw | {"roster": raw["roster"].drop("number")}
    with pytest.raises(MissingColumnsError, match="number"):
        Review(ReviewInputs(raw=lacking, policy=replace(ReviewPolicy(), person_key="number"))).unmatched_people
