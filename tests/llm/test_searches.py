"""Periodic runs, URL rules and hard negatives against brute force. All rows are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from idrecon.llm.hard_negatives import Search, mine_hard_negatives
from idrecon.llm.periodic import find_runs, lyndon_lengths, with_runs
from idrecon.llm.url_rules import DigestArray, judge_urls


# Periodic runs ---------------------------------------------------------------------------------------------

def brute_runs(words, least):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and s + n >= start + length and period % p == 0 for s, n, p in found)
            if length >= max(2 * period, 2) and not inside:
                found.add((start, length, period))
            start = end + 1
    return sorted((run for run in found if run[1] >= least), key=lambda run: (run[0], run[2]))


def test_longest_lyndon_words():
    draw = random.Random(1)
    for _ in range(300):
        letters = draw.choices(range(draw.choice([1, 2, 3])), k=draw.randint(0, 14))
        longest = [max(end - start for end in range(start + 1, len(letters) + 1)
                       if all(letters[start:end] < letters[cut:end] for cut in range(start + 1, end)))
                   for start in range(len(letters))]
        assert lyndon_lengths(letters) == longest


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    draw = random.Random(least)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 60):
            words += [b"%d" % draw.randrange(draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 7))] * draw.choice([1, 1, 2, 4])
        assert find_runs(words, least) == brute_runs(words, least)


def test_runs_of_documents(spark):
    rows = [(1, "a b c " * 5 + "d", "x"), (2, None, "x"), (3, "", "x"), (4, "one  two\nthree", "x"), (4, "one  two\nthree", "x"),
            (5, "word " * 50_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in with_runs(documents).collect())
    assert found == [(1, [(0, 15, 3)], "a b c d"), (2, [], ""), (3, [], ""), (4, [], "one two three"),
                     (4, [], "one two three"), (5, [(0, 50_000, 1)], "word")]
    assert with_runs(documents.limit(0)).count() == 0


# URL rules -------------------------------------------------------------------------------------------------

RULES = [("org/", "allow"), ("Bad.org", "block"), ("bad.org/ok/", "allow"), ("é.net/ü", "block"), (None, "block"),
         ("both.com", "allow"), ("both.com", "block"), ("", "block")]
VERDICTS = {
    "http://A.Bad.ORG/x?y": ("a.bad.org", "/x", "bad.org", "block"),
    "http://bad.org/ok/1#z": ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
    "http://notbad.org/": ("notbad.org", "/", "org/", "allow"),
    "http://notbad.org": ("notbad.org", "", None, "allow"),
    "ftp://é.net/über": ("é.net", "/über", "é.net/ü", "block"),
    "https://both.com?q=/": ("both.com", "", "both.com", "block"),
    "bad.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("rules_per_file", [2, 1000])
def test_the_longest_rule_decides(spark, rules_per_file):
    urls = spark.createDataFrame([(url, "kept", "replaced") for url in VERDICTS], "url string, more string, host string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    judged = judge_urls(urls, rules, rules_per_file=rules_per_file)
    assert judged.columns == ["url", "more", "host", "path", "rule", "verdict"]
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == VERDICTS
    assert {r.verdict for r in judge_urls(urls, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(urls.limit(0), rules).count() == 0


def test_texts_with_equal_digests_are_told_apart(scratch):
    path = os.path.join(scratch, "rules")
    DigestArray.write(path, [(7, "first", True), (7, "second", False), (-1, "third", True)])
    array = DigestArray(path)
    texts = [b"second", b"other", b"third", b"first", b"gone"]
    places = array.find(np.array([7, 7, 2**64 - 1, 7, 9], np.uint64), texts)
    assert [int(place) for place in places] == [1, -1, 2, 0, -1]


# Hard negatives --------------------------------------------------------------------------------------------

def brute_negatives(rows, anchors):
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, of) for i, of, other in rows)
        for match, positive in [(-s, i) for s, i, of in scored if of == label and i != anchor][:5]:
            hard = [(i, -s) for s, i, of in scored if of != label and 50 * match <= -100 * s <= 95 * match][:3]
            found += [(anchor, positive, rank + 1, i, match, score) for rank, (i, score) in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 400, 2_000_000])
def test_hard_negatives_equal_brute_force(spark, size):
    draw = np.random.default_rng(size)
    centres = draw.integers(-size, size, (6, 8))
    vectors = [(centres[i % 6] + draw.integers(-size // 3, size // 3 + 1, 8)).astype(float).tolist() for i in range(300)]
    vectors[100:160] = [vectors[0]] * 60  # a common vector
    rows = [(i, int(draw.integers(0, 4)), vector) for i, vector in enumerate(vectors)]
    odd = [(900, None, [1.0] * 8), (901, 1, None), (902, 1, [float("nan")] * 8), (903, 1, [None] * 8),
           (904, 2, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<double>").repartition(5)
    anchor = F.col("vec_id") % 10 == 0
    want = brute_negatives(rows, set(range(0, 300, 10)))
    for per_block in (7, 1000):
        found = mine_hard_negatives(table, anchor, scale=1, anchors_per_block=per_block)
        assert sorted(tuple(r) for r in found.collect()) == want
    assert mine_hard_negatives(table.limit(0), anchor).count() == 0


def test_rows_out_of_reach_are_not_scored():
    draw = np.random.default_rng(2)
    near = np.array([1000, 0, 0]) + draw.integers(-3, 4, (20, 3))
    low, high = np.full((20, 1), 900_000), np.full((20, 1), 2**40)
    search = Search(np.arange(20), np.zeros(20, int), near, low, high, 2, same_label=False)
    scored = []
    keep = search._keep
    search._keep = lambda places, scores, *rest: (scored.append(scores.size), keep(places, scores, *rest))
    rows = np.concatenate([near[:10], draw.integers(-300, 300, (990, 3))])
    search.add(np.arange(100, 1100), np.ones(1000, int), rows)
    assert sum(scored) < 1000 + 20 * 40  # all rows at the root only
    assert set(search.found.ravel().tolist()) <= set(range(100, 110)) and (search.found >= 0).all()
