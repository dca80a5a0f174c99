"""Hard negatives for training embeddings: rows of another label that score almost as high as a true match.

Each anchor is scored against all rows by inner product. Its positives are the best rows of its own label; the hard
negatives of a positive are the best rows of other labels within a window below the positive's score.

The anchors of a block form a minimum spanning tree. A row's score at an anchor differs from its score at the parent
anchor by at most the length of the edge times the norm of the row. So the tree is walked from its root: a row whose
bounds miss every window of an anchor is not scored there and hands its wider bounds on; the others are scored exactly.

Anchors come to the driver in blocks of bounded size and are sent to the tasks that read the rows, so no row is
shuffled. Tasks keep the few best rows for each window, and one small grouping merges them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95  # of the positive's score
SCALE = 256
ANCHORS_PER_BLOCK = 16_384
TREE_ANCHORS = 2_048
ROWS_AT_ONCE = 4_096
MAX_SCORE = 2**56  # a hundred times as much still fits into 64 bits


@dataclass
class Tree:
    """A spanning tree over the anchors at ``places``, by depth: (anchors, their parents' rank in the level above,
    edge lengths)."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def spanning_tree(vectors: np.ndarray, places: np.ndarray) -> Tree:
    """A minimum spanning tree (Prim) over the vectors at ``places``, rooted at the first."""
    chosen = vectors[places].astype(np.float64)
    squares = (chosen**2).sum(axis=1)
    count = len(places)
    nearest, parent = np.full(count, np.inf), np.zeros(count, np.int64)
    waiting = np.ones(count, bool)
    depth, levels = np.zeros(count, np.int64), [[(0, 0, 0.0)]]
    rank = np.zeros(count, np.int64)
    last = 0
    waiting[0] = False
    for _ in range(count - 1):
        apart = squares + squares[last] - 2 * (chosen @ chosen[last])
        closer = waiting & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], last
        last = int(np.argmin(np.where(waiting, nearest, np.inf)))
        waiting[last] = False
        above = parent[last]
        depth[last] = depth[above] + 1
        if depth[last] == len(levels):
            levels.append([])
        rank[last] = len(levels[depth[last]])
        levels[depth[last]].append((last, rank[above], float(np.linalg.norm(chosen[last] - chosen[above]))))
    return Tree([(places[np.array([a for a, _, _ in level])], np.array([p for _, p, _ in level]),
                  np.array([e for _, _, e in level], np.float32)) for level in levels])


class Search:
    """The best rows in each anchor's windows, collected over the rows of one task.

    ``low`` and ``high`` bound the windows (anchors x windows, both ends included); a window with low > high is empty.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 best: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.high, self.same_label = high, same_label
        # What a row must beat: rows come by ascending id, so a later row with an equal score is never better.
        self.beat = low - 1
        self.scores = np.repeat(self.beat[:, :, None], best, axis=2)
        self.found = np.full(self.scores.shape, -1, np.int64)
        self.largest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        places = np.arange(len(ids))
        self.trees = [spanning_tree(vectors, places[i : i + TREE_ANCHORS]) for i in range(0, len(ids), TREE_ANCHORS)]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look at more rows, given by ascending id."""
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        reach = self.largest * norms.max(initial=0)
        if reach >= MAX_SCORE:
            raise ValueError(f"scores must stay below {MAX_SCORE}; use a smaller scale")
        # Whole numbers are exact in a floating type that holds every partial sum.
        kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        anchors, rows = self.vectors.astype(kind), vectors.astype(kind).T
        norms = norms.astype(np.float32) * np.float32(1.001) + 1
        for tree in self.trees:
            lower = upper = None
            for places, parents, edges in tree.levels:
                if lower is None:
                    reached = np.ones(len(ids), bool)
                    lower = upper = np.zeros((1, len(ids)), np.float32 if kind is np.float32 else np.float64)
                else:
                    spread = (edges * np.float32(1.001) + 1)[:, None] * norms  # with room for rounding
                    lower, upper = lower[parents] - spread, upper[parents] + spread
                    beat, high = self.beat[places].min(axis=1), self.high[places].max(axis=1)
                    possible = (upper > beat.astype(upper.dtype)[:, None]) & (lower <= high.astype(upper.dtype)[:, None])
                    reached = possible.any(axis=0)
                columns = np.flatnonzero(reached)
                if columns.size:
                    scores = anchors[places] @ (rows if columns.size == len(ids) else rows[:, columns])
                    self._keep(places, scores, ids[columns], labels[columns])
                    lower[:, columns] = upper[:, columns] = scores

    def _keep(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        wanted = (self.labels[places][:, None] == labels) == self.same_label
        if self.same_label:
            wanted &= self.ids[places][:, None] != ids
        for window in range(self.high.shape[1]):
            beat, high = (ends[places, window].astype(scores.dtype)[:, None] for ends in (self.beat, self.high))
            better = wanted & (scores > beat) & (scores <= high)
            anchor, row = np.nonzero(better)
            if not anchor.size:
                continue
            changed = np.unique(anchor)
            at, best = places[changed], self.scores.shape[2]
            # Earlier finds stand first, so that a stable sort prefers the smaller id.
            owner = np.concatenate([np.repeat(changed, best), anchor])
            score = np.concatenate([self.scores[at, window].ravel(), scores[anchor, row].astype(np.int64)])
            found = np.concatenate([self.found[at, window].ravel(), ids[row]])
            order = np.lexsort((-score, owner))
            first = np.searchsorted(owner[order], changed)
            kept = order[first[:, None] + np.arange(best)]
            self.scores[at, window], self.found[at, window] = score[kept], found[kept]
            self.beat[at, window] = self.scores[at, window, -1]

    def results(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.found >= 0)
        return pa.record_batch({"anchor_id": self.ids[anchor], "window": window.astype(np.int32),
                                "id": self.found[anchor, window, place], "score": self.scores[anchor, window, place]})


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as a matrix; a short list goes on with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), np.concatenate([np.arange(n) for n in lengths])] = values
    return matrix


def _best_in_windows(rows: DataFrame, width: int, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], low: np.ndarray,
                     high: np.ndarray, best: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, id, score, rank) of the best rows in each window of each anchor."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            found = found or Search(*anchors, low, high, best, same_label)
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = _matrix(batch["vector"], width)
            start, step = 0, ROWS_AT_ONCE // 16  # a few rows first, to know what later ones must beat
            while start < len(ids):
                found.add(ids[start : start + step], labels[start : start + step], vectors[start : start + step])
                start, step = start + step, ROWS_AT_ONCE
        if found:
            yield found.results()

    by_window = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (rows.sortWithinPartitions("id")
            .mapInArrow(search, "anchor_id long, window int, id long, score long")
            .withColumn("rank", F.row_number().over(by_window)).where(F.col("rank") <= best))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        scale: int = SCALE, anchors_per_block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells which rows are anchors. Components are
    rounded down to whole multiples of 1 / ``scale``, so scores are whole numbers, exact and equal on every machine. Of
    equal scores the smaller vec_id comes first. An anchor has up to ``positives`` positives; a positive has up to
    ``negatives`` negatives, scored at 50 to 95 percent of it. One that has none gives no row.

    Rows with a missing vec_id, label or vector, or with a missing or non-finite component, take no part. A short
    vector counts as going on with zeros. A repeated vec_id can be found as often as it occurs, but is one anchor.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    known = known.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                         whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    width, count = known.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    blocks = -(-count // anchors_per_block)
    mined = [_mine_block(known.drop("is_anchor"), width, known.where(
        F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)), positives, negatives)
        for block in range(blocks)]
    if not mined:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, mined)


def _mine_block(rows: DataFrame, width: int, anchors: DataFrame, positives: int, negatives: int) -> DataFrame:
    table = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector").orderBy("id").toArrow().combine_chunks()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = _matrix(table["vector"].combine_chunks(), width) if len(ids) else np.zeros((0, width), np.int64)
    every = np.iinfo(np.int64)
    low, high = (np.full((len(ids), 1), end) for end in (every.min // 2, every.max // 2))
    matches = _best_in_windows(rows, width, (ids, labels, vectors), low, high, positives, same_label=True).select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    found = matches.drop("positive_id").toArrow()
    score = found["positive_score"].to_numpy()
    low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    at = np.searchsorted(ids, found["anchor_id"].to_numpy()), found["window"].to_numpy()
    low[at], high[at] = -(-LOWEST_PERCENT * score // 100), HIGHEST_PERCENT * score // 100
    hard = _best_in_windows(rows, width, (ids, labels, vectors), low, high, negatives, same_label=False)
    return hard.join(matches, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
