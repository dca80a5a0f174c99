"""Mixing sources to target sizes, with documents that may belong to several sources.

Documents are summed up by membership pattern, the set of sources they belong to. Which source draws how many
words from which pattern is a minimum-cost flow: every pattern offers its words once at no cost and again at a
cost that rises with each repetition, and every source takes up to its target. Costs lie only on a pattern's own
offers, so the cheapest flow is found by filling up the first offers as far as they go, then the second, and so
on. The graph has one node per pattern and source, not per document.

A pattern's documents are then taken whole, in a seeded random order: all of them as often as the flow passes
over the pattern completely, and for the rest a part that comes as near as whole documents allow.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idrecon.llm.words import whole_text, word_count
from idrecon.sources.snapshots import work_root

MAX_REPEATS = 2
# Parts of a pattern in random order; running sums go over parts first, then over one part's documents.
PARTS = 4096

Pattern = tuple[str | None, ...]


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share ``total`` words among sources by weight, none above ``max_repeats`` times its size; what a full source
    cannot take goes to the others by weight. All are full when the total is out of reach."""
    targets: dict[str | None, float] = {}
    open_sources = list(sizes)
    while open_sources:
        rest = total - sum(targets.values())
        weight = sum(weights[source] for source in open_sources)
        shares = {source: rest * weights[source] / weight for source in open_sources}
        full = [source for source in open_sources if shares[source] > max_repeats * sizes[source]]
        if not full:
            return targets | shares
        targets |= {source: float(max_repeats * sizes[source]) for source in full}
        open_sources = [source for source in open_sources if source not in targets]
    return targets


def words_by_pattern(capacity: Mapping[Pattern, int], targets: Mapping[str | None, float],
                     max_repeats: int = MAX_REPEATS) -> dict[Pattern, int]:
    """Words to take from each pattern: the cheapest flow from the patterns' offers to the sources' targets."""
    left = {source: round(target) for source, target in targets.items()}
    offered = dict.fromkeys(capacity, 0)
    sent: dict[tuple[Pattern, str | None], int] = {}
    users: dict[str | None, set[Pattern]] = {source: set() for source in targets}
    for _ in range(max_repeats):
        for pattern, words in capacity.items():
            offered[pattern] += words
        for pattern in capacity:
            while offered[pattern]:
                # Breadth-first from the pattern: to its sources, and on through patterns that can give a source
                # up for another one.
                came: dict[tuple[str, object], tuple[str, object] | None] = {("pattern", pattern): None}
                queue, end = deque([("pattern", pattern)]), None
                while queue and end is None:
                    kind, node = queue.popleft()
                    if kind == "pattern":
                        following = [("source", source) for source in node if source in left]
                    elif left[node]:
                        end = (kind, node)
                        break
                    else:
                        following = [("pattern", user) for user in users[node]]
                    for step in following:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                moves = list(zip(path, path[1:], strict=False))
                amount = min([offered[pattern], left[end[1]],
                              *(sent[b[1], a[1]] for a, b in moves if a[0] == "source")])
                for a, b in moves:
                    pair, change = ((a[1], b[1]), amount) if a[0] == "pattern" else ((b[1], a[1]), -amount)
                    sent[pair] = sent.get(pair, 0) + change
                    (users[pair[1]].add if sent[pair] else users[pair[1]].discard)(pair[0])
                offered[pattern] -= amount
                left[end[1]] -= amount
    taken = dict.fromkeys(capacity, 0)
    for (pattern, _), words in sent.items():
        taken[pattern] += words
    return taken


def sized(documents: DataFrame, memberships: Column) -> DataFrame:
    """(doc_id, pattern, size) of every document: its sources in order and its number of words, stored once."""
    work_root(documents.sparkSession)
    return documents.select(
        "doc_id", F.array_sort(F.array_distinct(memberships)).cast("array<string>").alias("pattern"),
        word_count(whole_text()).alias("size")).checkpoint()


def pattern_sizes(sizes: DataFrame) -> dict[Pattern, int]:
    rows = sizes.groupBy("pattern").agg(F.sum("size").alias("words")).collect()
    return {tuple(row["pattern"] or ()): row["words"] for row in sorted(rows, key=lambda row: repr(row["pattern"]))}


def copies(sizes: DataFrame, words: Mapping[Pattern, int], seed: int = 7) -> DataFrame:
    """``sizes`` with ``copies``: how often the mix takes each document, given the words to take per pattern.

    Every pattern's whole documents come within half a document of its words. The same rows and seed give the same
    mix; of several rows with one doc_id, which one is taken is left open.
    """
    spark = sizes.sparkSession
    capacity = pattern_sizes(sizes)
    plan = [(list(pattern), words.get(pattern, 0) // size if size else 0, words.get(pattern, 0) % size if size else 0)
            for pattern, size in capacity.items()]
    passes = spark.createDataFrame(plan, T.StructType([
        T.StructField("pattern", T.ArrayType(T.StringType())), T.StructField("passes", T.LongType()),
        T.StructField("rest", T.LongType())]))
    order = F.xxhash64("doc_id", F.lit(seed))
    drawn = sizes.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))

    # Where the part-by-part running sum passes the rest, the document-by-document sum goes on inside that part.
    by_part = Window.partitionBy("pattern").orderBy("part")
    parts = drawn.groupBy("pattern", "part").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(by_part) - F.col("words")).join(passes, "pattern").select(
        "pattern", "part", "passes", (F.col("rest") - F.col("before")).alias("room"),
        (F.col("rest") - F.col("before") >= F.col("words")).alias("whole"))
    placed = drawn.join(parts, ["pattern", "part"])
    split = ~F.col("whole") & (F.col("room") > 0)
    running = F.sum("size").over(Window.partitionBy("pattern", "part").orderBy("order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    inside = placed.where(split).withColumn("sum", running).withColumn(
        "more", (F.col("sum") - F.col("size") / 2 <= F.col("room")).cast("long"))
    outside = placed.where(~split).withColumn("more", F.col("whole").cast("long"))
    columns = ["doc_id", "pattern", "size", (F.col("passes") + F.col("more")).alias("copies")]
    return inside.select(*columns).unionByName(outside.select(*columns))


def mix(documents: DataFrame, memberships: Column, targets: Mapping[str | None, float],
        max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """(doc_id, pattern, size, copies) of every document, so that each source comes near its target in words."""
    sizes = sized(documents, memberships)
    return copies(sizes, words_by_pattern(pattern_sizes(sizes), targets, max_repeats), seed)


def weights_in_turn(sources: Sequence[str | None], turn: Sequence[float] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights given in turn to the sources in code point order, a missing source last."""
    ordered = sorted(sources, key=lambda source: (source is None, source or ""))
    return {source: turn[i % len(turn)] for i, source in enumerate(ordered)}


def mix_by_source(documents: DataFrame, share: float = 1.5, seed: int = 7) -> tuple[DataFrame, dict, dict]:
    """Mix ``share`` times all words from the column ``source``; also returns each source's size and target."""
    sizes = sized(documents, F.array("source"))
    capacity = pattern_sizes(sizes)
    by_source = {pattern[0]: words for pattern, words in capacity.items()}
    targets = source_targets(by_source, weights_in_turn(list(by_source)), share * sum(by_source.values()))
    return copies(sizes, words_by_pattern(capacity, targets), seed), by_source, targets


def mixed_documents(documents: DataFrame, share: float = 1.5, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, a repeated document as repeated rows."""
    chosen = mix_by_source(documents, share, seed)[0].where("copies > 0").groupBy("doc_id").agg(
        F.max("copies").alias("copies"))
    names = [f"`{name}`" for name in documents.columns]
    repeated = documents.join(chosen.withColumnsRenamed({"doc_id": "chosen id", "copies": "times taken"}),
                              F.col("doc_id").eqNullSafe(F.col("chosen id")))
    return repeated.withColumn("time taken", F.explode(F.sequence(F.lit(1), F.col("times taken")))).select(*names)
