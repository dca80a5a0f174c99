"""Keyed helpers against Spark's plain operators and brute force, with a hot key and null keys."""

from __future__ import annotations

from collections import Counter

from idrecon.operators.joins import first_per_key, having_key, lacking_key, left_join, mark, upsert


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_left_join_equals_a_left_outer_join(spark):
    # A made-up hot key 'h' on the right, null keys on both sides, and a key missing on the right.
    left = spark.createDataFrame([("h", 1), ("a", 2), (None, 3), ("z", 4)], "k string, l int")
    right = spark.createDataFrame([("h", i) for i in range(50)] + [("a", 7), (None, 8)], "k string, r int")
    want = left.join(right, "k", "left")
    got = left_join(left, right, "k").select(*want.columns)
    assert rows(got) == rows(want)


def test_semi_and_anti_never_match_null(spark):
    left = spark.createDataFrame([("a",), (None,), ("b",)], "k string")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert rows(having_key(left, right, "k")) == Counter({("a",): 1})
    assert rows(lacking_key(left, right, "k")) == Counter({(None,): 1, ("b",): 1})


def test_mark_never_multiplies_rows(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    right = spark.createDataFrame([("a",), ("a",), ("a",)], "k string")
    got = {(r.k, r.v, r.hit) for r in mark(left, right, "k", "hit").collect()}
    assert got == {("a", 1, True), ("b", 2, False), (None, 3, False)}


def test_first_per_key_orders_nulls_last_then_by_tiebreak(spark):
    df = spark.createDataFrame(
        [("e1", None, 0), ("e1", "zed", 1), ("e1", "amy", 1), ("e1", "amy", 0), ("e2", None, 1)],
        "k string, name string, priority int")
    got = {r.k: (r.name, r.priority) for r in first_per_key(df, "k", ["name", "priority"]).collect()}
    assert got == {"e1": ("amy", 0), "e2": (None, 1)}


def test_upsert_replaces_every_row_of_a_key(spark):
    old = spark.createDataFrame([("n1", "x"), ("n1", "y"), ("n2", "z")], "name string, v string")
    new = spark.createDataFrame([("n1", "w")], "name string, v string")
    assert rows(upsert(old, new, "name")) == Counter({("n2", "z"): 1, ("n1", "w"): 1})
    assert rows(upsert(upsert(old, new, "name"), new, "name")) == rows(upsert(old, new, "name"))
