"""Periodic runs of words: stretches that repeat themselves, such as a sentence pasted ten times in a row.

A run is a stretch of words with smallest period q (words q apart are equal) that is at least twice as long as q and
that no neighbouring word extends. By the runs theorem the words from some place of every run up to its period form a
Lyndon word, the longest one starting there, under the order of words or under the opposite order. So the longest
Lyndon word at every place, under both orders, gives a candidate period; comparing the text with itself that far apart
shows how long the run is.

The longest Lyndon words come from the first phase of Baier's suffix sorter. It groups places by the word they start
with and takes the groups from the greatest to the smallest: each place before members of the group absorbs them and
moves to a new group just above its old one. What a place has absorbed when its own group is taken is its longest
Lyndon word.

A run of at least ``min_words`` words consists of shorter stretches, half as long, that the text holds twice. All other
words are set aside first, so ordinary prose costs little more than splitting it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MIN_WORDS = 12

Run = tuple[int, int, int]  # start, length, period

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word starting at each place; ``letters`` are compared as numbers."""
    count = len(letters)
    names = {letter: number for number, letter in enumerate(sorted(set(letters)))}
    group = [names[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in names]
    for place, number in enumerate(group):
        members[number].append(place)
    below = list(range(-1, len(names) - 1))  # the next smaller group; a new group goes directly above an old one
    above = list(range(1, len(names) + 1))
    length = [1] * count
    # Places whose group is still to come, as a linked list.
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))

    current = len(names) - 1
    while current >= 0:
        absorbed: dict[int, dict[int, list[int]]] = {}
        for place in members[current]:
            if group[place] != current or (before[place] >= 0 and group[before[place]] == current):
                continue  # moved to another group, or not the first of neighbouring members
            repeats, end = 1, after[place]
            while end < count and group[end] == current:
                repeats, end = repeats + 1, after[end]
            owner = before[place]
            if end < count:
                before[end] = owner
            if owner >= 0:
                after[owner] = end
                length[owner] += repeats * length[place]
                absorbed.setdefault(repeats, {}).setdefault(group[owner], []).append(owner)
        # More repeats make a greater word; the last group put above an old one is the smallest of the new ones.
        for repeats in sorted(absorbed, reverse=True):
            for old, owners in absorbed[repeats].items():
                new = len(members)
                members.append(owners)
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
                for owner in owners:
                    group[owner] = new
        current = below[current]
    return length


def _common(text: bytes, a: int, b: int, width: int) -> int:
    """How many items of ``width`` bytes agree from the items ``a`` and ``b`` (a < b) on."""
    a, b, agreed, step = a * width, b * width, 0, width
    left = len(text) - b
    while agreed < left and text[a + agreed : a + min(agreed + step, left)] == text[b + agreed : b + min(agreed + step, left)]:
        agreed = min(agreed + step, left)
        step *= 2
    while step > width:
        step //= 2
        if agreed + step <= left and text[a + agreed : a + agreed + step] == text[b + agreed : b + agreed + step]:
            agreed += step
    return agreed // width


def _runs_of_part(words: np.ndarray, min_words: int) -> set[Run]:
    """All runs of a stretch of word numbers."""
    count, width = len(words), words.itemsize
    forward, backward = words.tobytes(), words[::-1].tobytes()
    found: set[Run] = set()
    for letters in (words, -words):
        periods = np.array(lyndon_lengths(letters.tolist()))
        places = np.arange(count)
        # A run goes on beyond its Lyndon word on one side at least.
        ahead, behind = places + periods, places - 1
        goes_on = (ahead < count) & (words[np.minimum(ahead, count - 1)] == words)
        goes_on |= (behind >= 0) & (words[behind] == words[ahead - 1])
        reached: dict[int, int] = defaultdict(int)  # by period: where its last run ends
        for place in np.flatnonzero(goes_on).tolist():
            period = int(periods[place])
            if place + period <= reached[period]:
                continue
            end = place + period
            if end < count:
                end += _common(forward, place, end, width)
            start = place
            if start:
                start -= _common(backward, count - place - period, count - place, width)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= min_words:
                    found.add((start, end - start, period))
    return found


def _repeated_stretches(words: np.ndarray, least: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of at least ``min_words`` words covered by sequences of ``least`` words that occur twice."""
    if len(words) < min_words:
        return
    marks = np.zeros(len(words) - least + 1, np.uint64)
    for i in range(least):
        marks = marks * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(marks)].astype(np.uint64)
    order = np.argsort(marks)
    equal = marks[order[1:]] == marks[order[:-1]]
    if not equal.any():
        return
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    change[twice] += 1
    change[twice + least] -= 1
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change[:-1]) > 0, False]))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= min_words:
            yield start, end


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` words as (start, length, period), in ascending order."""
    if len(words) < min_words:
        return []
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int32)
    found: list[Run] = []
    for start, end in _repeated_stretches(coded, (min_words + 1) // 2, min_words):
        found += ((start + at, length, period) for at, length, period in _runs_of_part(coded[start:end], min_words))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with only the first period of each run left."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else (words[i] for i in np.flatnonzero(kept)))


def with_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with the columns ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed`` (the text with single spaces, each run cut to its first period).

    Words are what stands between ASCII white space and are compared exactly. A missing, empty or short text has no
    runs; a missing text collapses to an empty one. Repeated rows give repeated results. Other columns are kept, but
    columns already called ``runs`` or ``collapsed`` are replaced.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    kept = documents.drop("runs", "collapsed")
    place = kept.columns.index("text")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(place):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words, min_words)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                collapsed.append(collapse(words, found).decode())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                [*batch.schema.names, "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return kept.mapInArrow(search, StructType([*kept.schema.fields, *added.fields]))
