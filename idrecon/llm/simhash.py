"""Near-duplicate documents by SimHash, found around the anchor points of a covering code.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of all shingles of the text. Texts
are near-duplicates when their fingerprints differ in few bits.

Close pairs are found without comparing all pairs. Two fingerprints that differ in at most four bits differ in
at most two bits of their first or of their second half. Each half's 31 leading bits are covered by the perfect
Hamming code, whose codewords lie within one bit of every point. Somewhere between two such halves lies a point
one step from either; its codeword is an anchor within two bits of both. So every distinct fingerprint is copied
to all anchors within two bits (the covering radius plus the threshold counted from that midpoint), at most 16
per half, and fingerprints are compared only where they share an anchor. Anchors have 26 bits, which keeps the
groups small; exact copies share one fingerprint and are compared once.

Groups of near-duplicates are connected components over distinct fingerprints. Every fingerprint has one home among
its anchors, where close fingerprints join a first group. Then all anchors link only different groups, so a large group
of near-copies needs few links beside those for members that their home did not join to the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from idrecon.llm.words import whole_text
from idrecon.operators.clusters import connected_components
from idrecon.sources.snapshots import work_root

SHINGLE_WORDS = 4
MAX_BITS = 4
COMPARED_AT_ONCE = 1 << 20

_shingle_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: lower-cased A-Z, shingles of whole words, XXH64 with seed 42.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return _shingle_hash(b" ".join(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(_shingle_hash, shingles), np.dtype("<u8"), count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        votes += np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document; a missing text counts as empty."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        read, "doc_id long, fingerprint long")


def _anchor_steps() -> np.ndarray:
    """By syndrome of the Hamming code of length 31: the bits to flip to reach each codeword within two bits."""
    steps = np.zeros((32, 16), np.int64)
    for syndrome in range(1, 32):
        pairs = [(i, i ^ syndrome) for i in range(1, 32) if i < i ^ syndrome]
        steps[syndrome] = [1 << (syndrome - 1), *(1 << (i - 1) | 1 << (j - 1) for i, j in pairs)]
    return steps


_STEPS = _anchor_steps()


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (position in ``points``, anchor) of fingerprints given as signed 64-bit numbers."""
    owners, found = [], []
    for half, shift in enumerate((0, 32)):
        bits = (points >> shift) & 0x7FFFFFFF
        syndrome = np.zeros(bits.size, np.int64)
        for i in range(31):
            syndrome ^= ((bits >> i) & 1) * (i + 1)
        near = bits[:, None] ^ _STEPS[syndrome]
        wanted = np.ones(near.shape, bool)
        wanted[syndrome == 0, 1:] = False  # a codeword is its only anchor within two bits
        owner, _ = np.nonzero(wanted)
        owners.append(owner)
        found.append(near[wanted] | half << 31)
    return np.concatenate(owners), np.concatenate(found)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _joined(points: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point of one anchor the smallest group that it reaches over close points and members of its groups."""
    smallest, left = groups.copy(), np.arange(points.size)
    while left.size:
        reached = new = left[groups[left] == groups[left[0]]]
        left = left[groups[left] != groups[left[0]]]
        while new.size and left.size:
            close = np.zeros(left.size, bool)
            step = max(1, COMPARED_AT_ONCE // left.size)
            for start in range(0, new.size, step):
                close |= (_apart(points[left], points[new[start : start + step], None]) <= max_bits).any(axis=0)
            close = np.isin(groups[left], groups[left[close]])
            new, left = left[close], left[~close]
            reached = np.concatenate([reached, new])
        smallest[reached] = groups[reached].min()
    return smallest


def _by_anchor(table: DataFrame, join: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(a, b) arrays that ``join`` makes of the points and groups of each anchor; ``table`` has anchor, point, grp."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in chain(batches, [None]):
            last = held.shape[1]
            if batch is not None:
                held = np.concatenate([held, [column.to_numpy() for column in batch.columns]], axis=1)
                last = int(np.searchsorted(held[0], held[0, -1])) if held.size else 0  # the last anchor may go on
            starts = np.flatnonzero(np.diff(held[0, :last], prepend=-1))
            found = [join(held[1, i:j], held[2, i:j]) for i, j in zip(starts, [*starts[1:], last], strict=True) if j > i]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.record_batch({"a": a, "b": b})
            held = held[:, last:]

    return table.select("anchor", "point", "grp").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "a long, b long")


def grouped_points(points: DataFrame, max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """First groups (fingerprint, grp) of all points, and links (a, b) between groups. Together they connect exactly
    the fingerprints within ``max_bits`` of each other, directly or through others. ``points`` has one column
    ``fingerprint`` without repeats."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")

    def spread(at_home: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point, group = batch[0].to_numpy(), batch[1].to_numpy()
            owner, anchor = anchors(point)
            if at_home:  # the anchor nearest to the first half
                home = (np.diff(owner, prepend=-1) > 0) & (anchor >> 31 == 0)
                owner, anchor = owner[home], anchor[home]
            yield pa.record_batch({"anchor": anchor, "point": point[owner], "grp": group[owner]})

    def groups_here(point: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return point, _joined(point, group, max_bits)

    def links_here(point: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        smallest = _joined(point, group, max_bits) if point.size > 1 else group
        return group[group != smallest], smallest[group != smallest]

    schema = "anchor long, point long, grp long"
    at_home = points.select("fingerprint", F.col("fingerprint").alias("grp")).mapInArrow(partial(spread, True), schema)
    first = _by_anchor(at_home, groups_here).toDF("fingerprint", "grp").checkpoint()
    return first, _by_anchor(first.mapInArrow(partial(spread, False), schema), links_here).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest doc_id reachable over links.

    Documents without a doc_id are linked like any other but never name a group; repeated rows give repeated
    results.
    """
    work_root(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    first, links = grouped_points(points.select("fingerprint"), max_bits)
    roots = connected_components(links).select(F.col("node").alias("grp"), F.col("label").alias("root"))
    named = points.join(first, "fingerprint").groupBy("grp").agg(F.min("first_id").alias("first_id")).join(
        roots, "grp", "left").withColumn("root", F.coalesce("root", "grp"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("grp", "component_id")
    return marked.join(first.join(groups, "grp"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each group left: the one with the smallest doc_id. Rows without a doc_id stay."""
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
