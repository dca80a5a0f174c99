"""Key normalisation, group lists, flags, timestamps and literal pattern matching."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idrecon.functions import columns as C


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("out")).collect()[0].out


@pytest.mark.parametrize("raw, key", [
    (" Ann.Lee@Corp.Example ", "ann.lee@corp.example"),
    ("\tx@y.example ", "x@y.example"),
    ("   ", None),
    ("", None),
    (None, None),
    ("ÉLODIE@STAFF.EXAMPLE", "élodie@staff.example"),
])
def test_norm(spark, raw, key):
    assert one(spark, C.norm("v"), raw) == key


def test_norm_is_idempotent(spark):
    df = spark.createDataFrame([(" A b ",), (" Ø\t",)], "v string")
    once = df.select(C.norm("v").alias("v"))
    assert once.select(C.norm("v").alias("v")).collect() == once.collect()


def test_person_name_skips_null_part_and_keeps_inner_space(spark):
    df = spark.createDataFrame([("Ann ", "Lee"), (None, "Lee"), (None, None), ("Jo", " ")], "f string, l string")
    got = [r.n for r in df.select(C.person_name("f", "l").alias("n")).collect()]
    assert got == ["ann  lee", "lee", None, "jo"]


def test_group_array_splits_on_every_comma_and_dedupes(spark):
    assert one(spark, C.group_array("v"), "A, b,,A") == ["a", "b"]
    assert one(spark, C.group_array("v"), None) == []
    assert one(spark, C.group_array("v"), "Staff, VPN ,") == ["staff", "vpn"]


@pytest.mark.parametrize("raw, value", [("True", True), (" TRUE ", True), ("false", False), ("", False),
                                        (None, False), ("yes", False)])
def test_flag(spark, raw, value):
    assert one(spark, C.flag("v"), raw) is value


@pytest.mark.parametrize("raw, value", [
    ("4/5/2016 1:02:03 PM", dt.datetime(2016, 4, 5, 13, 2, 3)),
    ("12/31/2024 12:00:00 AM", dt.datetime(2024, 12, 31, 0, 0, 0)),
    ("01/05/2024 01:02:03 PM", dt.datetime(2024, 1, 5, 13, 2, 3)),
    (" 2024-03-10 02:30:00 ", dt.datetime(2024, 3, 10, 2, 30, 0)),
    ("3/10/2024 2:30:00 AM", dt.datetime(2024, 3, 10, 2, 30, 0)),
    ("2/30/2024 1:00:00 AM", None),
    ("1/1/2024 0:00:00 AM", None),
    ("junk", None),
    ("never", None),
    ("0", None),
    ("", None),
])
def test_parse_timestamp_does_not_depend_on_the_session_zone(spark, raw, value):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, C.parse_timestamp("v"), raw) == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_patterns_are_literal_and_unanchored(spark):
    df = spark.createDataFrame([("abbot12",), ("pay$roll",), ("p100",), ("plain",), (None,)], "v string")
    hit = [r.v for r in df.where(C.contains_any("v", ["bot", "$", "00"])).collect()]
    assert hit == ["abbot12", "pay$roll", "p100"]
    dots = spark.createDataFrame([("a.b",), ("axb",)], "v string")
    assert [r.v for r in dots.where(C.contains_any("v", ["."])).collect()] == ["a.b"]


def test_cut_off_is_strict_and_days_are_calendar_days(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 16, 23, 59, 59),), (dt.datetime(2026, 5, 17, 0, 0, 0),)],
                               "t timestamp_ntz")
    rows = df.select(C.before_cutoff("t", dt.date(2026, 5, 17)).alias("stale"),
                     C.days_since("t", dt.date(2026, 7, 1)).alias("days")).collect()
    assert [(r.stale, r.days) for r in rows] == [(True, 46), (False, 45)]
    assert one(spark, C.days_since(F.lit(None).cast("timestamp_ntz"), dt.date(2026, 7, 1)), "x") is None


def test_long_pattern_lists_are_tested_whole(spark):
    from idrecon.functions.columns import contains_any

    df = spark.createDataFrame([("x-p19999-y",), ("plain",), (None,)], "t string")
    rows = df.select(contains_any("t", [f"p{i}-" for i in range(20_000)])).collect()
    assert [r[0] for r in rows] == [True, False, False]
