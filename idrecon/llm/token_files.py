"""Token files: documents as token ids, range-coded, in ascending doc_id order.

A token file set is a folder of Parquet files. Each row is a bundle of whole documents: ``first_id``, the documents'
``doc_ids`` and ``lengths`` in tokens (with the end token), ``part`` and ``place``, which order the bundles, and
``coded``, all their ids as :mod:`idrecon.llm.range_coder` writes them. Bundles can be decoded one by one, in any
order and on any machine; a damaged one is noticed by its checksums.

Missing texts are encoded as empty ones, so they hold the end token only. Documents without a doc_id come first.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idrecon.llm.range_coder import IDS, decode, encode
from idrecon.llm.words import whole_text
from idrecon.sources.snapshots import work_root

# A bundle is closed at the first document that brings it to so many ids.
BUNDLE_IDS = 1 << 21
# Known pieces of text that are kept with their ids: so many new ones, and those in use before them.
KNOWN_PIECES = 100_000
# Texts whose unseen pieces are encoded together.
TOGETHER = 16


# A word with the white space before it, or white space that ends a text.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class PieceEncoder:
    """Encodes texts piece by piece, each a word with the white space before it, and keeps the ids of pieces it has
    seen.

    Byte-level BPE never joins a word with white space after it, so a text's ids are those of its pieces. The unseen
    pieces of some texts are encoded in one call and told apart by the number of bytes that each id stands for.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.widths = np.zeros(IDS, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[token_id] = len(token.content.encode())
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2")

    def learn(self, pieces: list[str]) -> None:
        """Encode unseen pieces that all are words after white space, so that they can follow each other."""
        ids = self.encode("".join(pieces))
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = [0, *(2 * np.searchsorted(np.cumsum(self.widths[ids]), ends, "right")).tolist()]
        coded = ids.tobytes()
        self.known.update(zip(pieces, map(coded.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def recall(self, pieces: set[str]) -> set[str]:
        """Those of the pieces that have not been seen; the others are known from now on."""
        unseen = pieces.difference(self.known)
        new = unseen.difference(self.earlier)
        self.known.update((piece, self.earlier[piece]) for piece in unseen - new)
        return new

    def ids(self, text: str) -> bytes:
        """The ids as little-endian 16-bit numbers."""
        return self.ids_of_each([text])[0]

    def ids_of_each(self, texts: list[str]) -> list[bytes]:
        if len(self.known) >= KNOWN_PIECES:
            self.known, self.earlier = {}, self.known
        by_text = [_PIECE.findall(text) for text in texts]
        # Only the first piece can lack white space, and only the last one can lack a word.
        for piece in self.recall({piece for pieces in by_text for piece in (*pieces[:1], *pieces[-1:])}):
            self.known[piece] = self.encode(piece).tobytes()
        unseen = self.recall(set().union(*by_text))
        if unseen:
            self.learn(list(unseen))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in by_text]


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode all texts, end each with ``end_id`` and write them to a new folder. Vocabularies have up to 65,536
    ids."""
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name, end = os.path.basename(tokenizer_path), np.array([end_id], "<u2").tobytes()

    def bundle(place: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        row = {
            "part": [TaskContext.get().partitionId()], "place": [place], "doc_ids": [doc_ids],
            "lengths": [[len(text) // 2 for text in texts]],
            "coded": [encode(np.frombuffer(b"".join(texts), "<u2"))],
        }
        return pa.RecordBatch.from_pydict(row, pa.schema([
            ("part", pa.int32()), ("place", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("coded", pa.binary())]))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, doc_ids, texts, held = PieceEncoder(SparkFiles.get(name)), 0, [], [], 0
        for batch in batches:
            for some in (batch.slice(start, TOGETHER) for start in range(0, len(batch), TOGETHER)):
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.ids_of_each(some["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(ids) // 2 + 1
                    if held >= BUNDLE_IDS:
                        yield bundle(place, doc_ids, texts)
                        place, doc_ids, texts, held = place + 1, [], [], 0
        if doc_ids:
            yield bundle(place, doc_ids, texts)

    ordered = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, "part int, place int, doc_ids array<long>, lengths array<long>, coded binary").write.parquet(
        path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it and
    ``ids`` holds little-endian 16-bit numbers."""
    files = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda sum_, length: sum_ + length)
    # One row per bundle of about two million ids, so this list stays small next to the files.
    by_part = files.select("part", "place", total.alias("ids"))
    parts = by_part.groupBy("part").agg(F.sum("ids").alias("ids"))
    before_part = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("place")
    starts = by_part.withColumn("bundle_start", F.sum("ids").over(inside) - F.col("ids")).join(
        before_part, "part").select("part", "place", (F.col("part_start") + F.col("bundle_start")).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch["lengths"][row].values.to_numpy(zero_copy_only=False)
                ids = decode(batch["coded"][row].as_py()).tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                for i in range(0, lengths.size, 1000):
                    some = slice(i, i + 1000)
                    yield pa.record_batch({
                        "doc_id": batch["doc_ids"][row].values[some],
                        "start": begins[some] + batch["start"][row].as_py(), "n_tokens": lengths[some],
                        "ids": pa.array([ids[2 * a : 2 * b] for a, b in zip(begins[some], ends[some], strict=True)],
                                        pa.binary())})

    return files.join(F.broadcast(starts), ["part", "place"]).select("start", "doc_ids", "lengths", "coded").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def wide_crc32(ids: bytes) -> int:
    """The CRC-32 of the ids as little-endian 32-bit numbers."""
    return zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4"))


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the documents as token files to a new folder under the shared work folder, read them back, and give
    (doc_id, start, n_tokens, ids_crc32) of each."""
    spark = documents.sparkSession
    path = f"{work_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(documents, path, tokenizer_path)

    @F.udf("long", useArrow=True)
    def checksum(ids: bytes) -> int:
        return wide_crc32(ids)

    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))
