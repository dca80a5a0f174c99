"""Log-likelihood of whole documents under a gated recurrent language model.

Words are lower-cased (A-Z); each text ends with an end token. The network (:mod:`idrecon.llm.recurrent`) predicts
frequent words one by one and all others by the kind of their ending; which rare word it is then follows from the
word's count among those with that ending. Counts and network cover every training document: after a start on a few
documents in one task, all tasks train on their own documents and the weights are averaged, ``ROUNDS`` times until each
document had its turn. Documents are dealt at random, so small sources and languages count the same in every task.

Counting works on one row per document and rare word. The most frequent words, up to ``HEAD``, never become such rows:
each task sums them up, so no word's rows can fill a task.

Missing texts count as empty and hold the end token only. Rows that repeat a document get the same scores. The scores and
known tokens of rows without a doc_id leave out the counts of rare words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from idrecon.llm.recurrent import ENDINGS, WORDS, Network, score, train
from idrecon.llm.words import whole_text
from idrecon.sources.snapshots import work_root

HEAD = 1 << 16
# Documents of the first training, which gives all tasks the same start.
START_DOCUMENTS = 1500
ROUNDS = 4
# Words of a training task over all rounds, and the most tasks; beyond that the tasks grow.
TASK_WORDS, TRAINING_TASKS = 2_000_000, 1024
# Texts are trained on together up to so many words.
TRAINED_TOGETHER = 2_000_000
# Averaged weights are whole multiples of one part in so many, so their sum is the same in any order.
PRECISION = 1 << 20
# Texts are scored together up to so many characters.
TOGETHER = 16_000_000
END = b""

_word_hash = partial(xxh64_intdigest, seed=42)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def symbols(words: list[bytes], head: dict[bytes, int]) -> np.ndarray:
    """Network symbols of a text with its end token."""
    found = [head.get(word, HEAD) for word in words]
    return np.array([number if number < WORDS else WORDS + ending(word)
                     for number, word in zip(found, words, strict=True)] + [head[END]], np.int32)


def _frequent_words(documents: DataFrame) -> tuple[dict[bytes, int], int]:
    """Numbers of the end token and the most frequent words, the commonest first, and the count of all words. Words
    that occur once are never among them; of equally frequent words all are or none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter[bytes] = Counter()

        def finish() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(times.keys(), pa.binary()), "times": pa.array(times.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                times.update(words_of(text.as_py()))
                if len(times) >= 4 * HEAD:
                    yield finish()
                    times.clear()
        yield finish()

    counted = documents.select("text").mapInArrow(count, "word binary, times long").groupBy("word").agg(
        F.sum("times").alias("times")).checkpoint()
    levels = sorted((tuple(row) for row in counted.groupBy("times").count().collect()), reverse=True)
    least, room = levels[0][0] + 1 if levels else 1, HEAD - 1
    for times, words in levels:
        room -= words
        if room < 0 or times < 2:
            break
        least = times
    found = sorted((-row["times"], bytes(row["word"])) for row in counted.where(F.col("times") >= least).collect())
    return {END: 0} | {word: number for number, (_, word) in enumerate(found, 1)}, sum(a * b for a, b in levels)


def _learn(documents: DataFrame, head: dict[bytes, int], words: int) -> Network:
    """The network trained on all of the documents, which hold so many words."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [symbols(words_of(text.as_py()), head).astype(np.uint16).tobytes() for text in part["text"]]
                yield pa.record_batch({"draw": part["draw"], "symbols": pa.array(texts, pa.binary())})

    def averaged(chosen: DataFrame, network: Network, epochs: int, rate: float) -> Network:
        def further(own: Network, texts: list[np.ndarray], size: int) -> Network:
            return train(texts, own, epochs, min(256, max(16, size // 2000)), rate=rate)  # few words, more steps

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, texts, size = network, [], 0
            for batch in batches:
                for text in batch["symbols"]:
                    texts.append(np.frombuffer(text.as_py(), np.uint16).astype(np.int32))
                    size += texts[-1].size
                    if size >= TRAINED_TOGETHER:
                        own, texts, size = further(own, texts, size), [], 0
            if texts:
                own = further(own, texts, size)
            if own is not network:
                weights = np.rint(own.flat().astype(float) * PRECISION).astype(np.int64)
                yield pa.record_batch({"place": np.arange(weights.size, dtype=np.int32), "weight": weights})

        means = chosen.select("symbols").mapInArrow(learn, "place int, weight long").groupBy("place").agg(
            F.avg("weight").alias("weight")).toArrow().sort_by("place")
        return network.with_weights(means["weight"].to_numpy() / PRECISION) if len(means) else network

    tasks = min(TRAINING_TASKS, 1 + words // TASK_WORDS)
    encoded = documents.select(F.xxhash64("doc_id", "text").alias("draw"), "text").mapInArrow(
        encode, "draw long, symbols binary").repartition(tasks, "draw").sortWithinPartitions("draw").checkpoint()
    share = min(1.0, START_DOCUMENTS / max(1, encoded.count()))
    begin = F.pmod(F.xxhash64("draw"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    network = averaged(encoded.where(begin).coalesce(1), Network.fresh(), 2, 0.01)
    for number in range(ROUNDS):
        network = averaged(encoded.where(F.pmod("draw", F.lit(ROUNDS)) == number), network, 1,
                           0.004 * (1 - number / ROUNDS))
    return network


def _count_rare(documents: DataFrame, training: Column, head: dict[bytes, int]) -> DataFrame:
    """(word, doc_id, kind, trained, times): a row for each document and rare word, where ``kind`` is its ending, and
    for each task and frequent word, where doc_id is null and ``kind`` is -1 less the word's number."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.zeros(HEAD, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, columns = batch.slice(start, 256), ([], [], [], [], [])
                for doc_id, text, trains in zip(*(part[name].to_pylist() for name in ("doc_id", "text", "training")),
                                                strict=True):
                    times = Counter(words_of(text))
                    rare = [word for word in times if word not in head]
                    if trains:
                        frequent[head[END]] += 1
                        for word in times.keys() & head.keys():
                            frequent[head[word]] += times[word]
                    columns[0].extend(map(_word_hash, rare))
                    columns[1].extend([doc_id] * len(rare))
                    columns[2].extend(map(ending, rare))
                    columns[4].extend(map(times.__getitem__, rare))
                    columns[3].extend([times[word] if trains else 0 for word in rare])
                yield pa.record_batch({
                    "word": np.array(columns[0], np.uint64).view(np.int64), "doc_id": pa.array(columns[1], pa.int64()),
                    "kind": pa.array(columns[2], pa.int32()), "trained": pa.array(columns[3], pa.int64()),
                    "times": pa.array(columns[4], pa.int64())})
        seen = np.flatnonzero(frequent)
        yield pa.record_batch({
            "word": seen, "doc_id": pa.nulls(seen.size, pa.int64()), "kind": (-1 - seen).astype(np.int32),
            "trained": frequent[seen], "times": frequent[seen]})

    return documents.select("doc_id", "text", training.alias("training")).mapInArrow(
        count, "word long, doc_id long, kind int, trained long, times long")


def log_likelihoods(documents: DataFrame, training: Column) -> DataFrame:
    """One row per document: doc_id, ``n_tokens``, ``n_known`` (tokens that training documents hold), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model), both as log10 of the text's probability.

    ``training`` tells which documents may be learned from.
    """
    work_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"),
                                 F.coalesce(training, F.lit(False)).alias("trains"))
    head, words = _frequent_words(documents.where("trains"))
    network = _learn(documents.where("trains"), head, words)

    # The count of each rare word beside its documents, and sums by document and by kind in one pass.
    word = Window.partitionBy("word")
    counted = _count_rare(documents, F.col("trains"), head).withColumn("count", F.sum("trained").over(word)).withColumn(
        "part", F.when(F.col("count") > 0, 1 / F.count("*").over(word)).otherwise(0.0))
    sums = counted.groupingSets(
        [["doc_id"], ["kind"]], "doc_id", "kind").agg(
        F.grouping("kind").alias("by_document"), F.sum("trained").alias("trained"), F.sum("part").alias("distinct"),
        F.sum(F.log10(F.col("count") + 0.5) * F.col("times")).alias("rare_log"),
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known")).checkpoint()
    counts, by_ending, distinct = np.zeros(HEAD), np.zeros((2, ENDINGS)), 0.0
    for row in sums.where("by_document = 0").collect():  # one row per frequent word and ending
        distinct += row["distinct"]
        if row["kind"] < 0:
            counts[-1 - row["kind"]] = row["trained"]
        else:
            by_ending[:, row["kind"]] = row["trained"], row["distinct"]
    train_tokens = int(counts.sum() + by_ending[0].sum())
    scored = _score(documents, network, head, counts, by_ending)

    rare = sums.where("by_document = 1 and doc_id is not null").select("doc_id", "rare_log", "rare_known")
    times = F.count("*").over(Window.partitionBy("doc_id"))
    joined = scored.withColumn("rows", times).join(rare, "doc_id", "left").withColumns({
        "rare_log": F.coalesce(F.col("rare_log") / F.col("rows"), F.lit(0.0)),
        "rare_known": F.coalesce(F.col("rare_known") / F.col("rows"), F.lit(0.0))})
    spread = float(np.log10(train_tokens + 0.5 * (round(distinct) + 1)))
    return joined.select(
        "doc_id", "n_tokens", (F.col("head_known") + F.round("rare_known")).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + F.col("rare_log") - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("network_log") + F.col("rare_log")).alias("score"))


def _score(documents: DataFrame, network: Network, head: dict[bytes, int], counts: np.ndarray,
           by_ending: np.ndarray) -> DataFrame:
    """What a document's scores take from the network and from the counts of frequent words; the logarithms of its
    rare words' counts are still to be added to both."""
    logs = np.log10(counts + 0.5)
    # Frequent words that the network does not predict one by one belong to their endings.
    totals = by_ending.copy()
    for word, number in head.items():
        if number >= WORDS:
            totals[:, ending(word)] += counts[number], counts[number] > 0
    among = np.log10(totals[0] + 0.5 * (totals[1] + 1))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        texts: list[np.ndarray] = []
        size = 0

        def finish() -> pa.RecordBatch:
            found = score(network, texts) / np.log(10)
            columns = list(zip(*held, strict=True))
            return pa.record_batch({
                "doc_id": pa.array(columns[0], pa.int64()), "n_tokens": pa.array(columns[1], pa.int64()),
                "head_known": pa.array(columns[2], pa.int64()), "head_log": pa.array(columns[3], pa.float64()),
                "network_log": np.array(columns[4]) + found})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                words = words_of(text)
                numbers = np.array([head.get(word, -1) for word in words] + [head[END]])
                own = symbols(words, head)
                known = numbers[numbers >= 0]
                rare = own >= WORDS
                held.append((doc_id, own.size, int((counts[known] > 0).sum()), float(logs[known].sum()),
                             float(logs[known[known >= WORDS]].sum() - among[own[rare] - WORDS].sum())))
                texts.append(own)
                size += len(text)
                if size >= TOGETHER:
                    yield finish()
                    held, texts, size = [], [], 0
        if held:
            yield finish()

    return documents.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_tokens long, head_known long, head_log double, network_log double")
