"""URL filters: allow and block rules looked up in a sorted array of digests.

A rule is a host and the start of a path, written as one text (``example.org/es/``). It fits the host, all its
subdomains, and every path that starts with its path. The longest rule that fits decides.

The rules are stored as files that hold their 64-bit xxHash digests in ascending order, where each text ends, the
verdicts and the texts. Spark copies the files to every machine that runs tasks, a new one included. Tasks map them
into memory, so only the pages that a search touches are read, however long the list is. For each URL every text that
could be a rule is digested; all digests of a batch are found by one vectorised binary search and confirmed by
comparing the stored texts, so two texts with the same digest are never mixed up.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from idrecon.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"
RULES_PER_FILE = 1_000_000  # the most rules that the driver holds at a time
SEED = 42  # of Spark's xxhash64


class DigestArray:
    """One file of rules, mapped into memory: digests in ascending order, with their texts and verdicts."""

    def __init__(self, path: str):
        count = int(np.fromfile(path, np.int64, 1)[0])
        whole = np.memmap(path, np.uint8, "r")
        self.digests = whole[8 : 8 + 8 * count].view(np.uint64)
        self.ends = whole[8 + 8 * count : 16 + 16 * count].view(np.int64)
        self.blocks = whole[16 + 16 * count : 16 + 17 * count]
        self.texts = whole[16 + 17 * count :]

    @staticmethod
    def write(path: str, rules: Iterable[tuple[int, str, bool]]) -> None:
        """Write (digest, text, whether it blocks) rows."""
        rows = sorted((digest % (1 << 64), text.encode(), blocks) for digest, text, blocks in rules)
        with open(path, "wb") as file:
            file.write(np.int64(len(rows)).tobytes())
            file.write(np.array([digest for digest, _, _ in rows], np.uint64).tobytes())
            file.write(np.cumsum([0, *(len(text) for _, text, _ in rows)], dtype=np.int64).tobytes())
            file.write(bytes(blocks for _, _, blocks in rows))
            file.writelines(text for _, text, _ in rows)

    def find(self, digests: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """The place of each text among the rules, or -1."""
        places = np.searchsorted(self.digests, digests)
        found = np.full(len(texts), -1)
        open_ = np.arange(len(texts))
        while open_.size:
            open_ = open_[places[open_] < len(self.digests)]
            open_ = open_[self.digests[places[open_]] == digests[open_]]
            for i in open_.tolist():
                at = places[i]
                if self.texts[self.ends[at] : self.ends[at + 1]].tobytes() == texts[i]:
                    found[i] = at
            open_ = open_[found[open_] < 0]
            places[open_] += 1  # another text with the same digest may follow
        return found


def url_parts(urls: DataFrame, column: str = "url") -> DataFrame:
    """The rows with ``host`` (A-Z lower-cased) and ``path`` (without query and fragment). Both are empty for a
    missing URL and one without ``://``."""
    after = F.coalesce(F.when(F.instr(column, "://") > 0, F.substr(column, F.instr(column, "://") + 3)), F.lit(""))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    return urls.withColumns({
        "host": lower_ascii(host), "path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)})


def store_rules(rules: DataFrame, rules_per_file: int = RULES_PER_FILE) -> tuple[list[str], list[int]]:
    """Store the rules for all tasks of the session; returns the files' names and the lengths of the rules' paths.

    ``rules`` has the columns ``rule`` and ``verdict``. Hosts are compared in lower case. Rows without a rule are left
    out; a rule with both verdicts blocks. The driver holds one file's rules at a time.
    """
    spark = rules.sparkSession
    path = F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1)
    known = rules.where(F.length("rule") > 0).select(
        F.concat(lower_ascii(F.regexp_extract("rule", "^[^/]*", 0)), path).alias("rule"),
        F.coalesce(F.col("verdict") == BLOCK, F.lit(False)).alias("blocks"),
    ).groupBy("rule").agg(F.bool_or("blocks").alias("blocks")).withColumn("digest", F.xxhash64("rule"))
    count, lengths = known.agg(F.count("*"), F.sort_array(F.collect_set(F.length(path)))).first()
    files = -(-count // rules_per_file)
    names = []
    # The session's own folder, which Spark removes; other machines get their copies from Spark.
    folder = os.path.join(SparkFiles.getRootDirectory(), "rules")
    os.makedirs(folder, exist_ok=True)
    for number in range(files):
        part = known.where(F.pmod("digest", F.lit(files)) == number).select("digest", "rule", "blocks")
        name = f"rules-{uuid.uuid4().hex}"
        DigestArray.write(os.path.join(folder, name), part.toLocalIterator())
        spark.sparkContext.addFile(os.path.join(folder, name))
        names.append(name)
    return names, lengths


def _possible_rules(host: str, path: str, path_lengths: list[int]) -> Iterator[str]:
    """Every text that could be a rule for the URL, the longest first; of equal ones that with the longer host."""
    hosts = [host]
    while "." in hosts[-1]:
        hosts.append(hosts[-1].split(".", 1)[1])
    texts = [(len(h) + n, len(h), h + path[:n]) for h in hosts if h for n in path_lengths if n <= len(path)]
    return (text for _, _, text in sorted(texts, reverse=True))


def judge_urls(urls: DataFrame, rules: DataFrame, column: str = "url", rules_per_file: int = RULES_PER_FILE) -> DataFrame:
    """The rows with ``host``, ``path``, the ``rule`` that decides (null if none fits) and the ``verdict``.

    A URL that no rule fits is allowed, as is every URL if there are no rules. Repeated rows give repeated results;
    columns of the input with one of these four names are replaced.
    """
    names, path_lengths = store_rules(rules, rules_per_file)
    parts = url_parts(urls.drop("host", "path", "rule", "verdict"), column)
    added = StructType.fromDDL("rule string, verdict string")

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in names]
        for batch in batches:
            hosts, paths = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            owners: list[int] = []
            texts: list[bytes] = []
            for row, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                possible = [text.encode() for text in _possible_rules(host, path, path_lengths)]
                texts += possible
                owners += [row] * len(possible)
            digests = np.fromiter((xxh64_intdigest(text, seed=SEED) for text in texts), np.uint64, len(texts))
            rule: list[str | None] = [None] * len(hosts)
            verdict = [ALLOW] * len(hosts)
            best = [len(texts)] * len(hosts)  # a URL's longest texts come first
            for array in arrays:
                places = array.find(digests, texts)
                for i in np.flatnonzero(places >= 0).tolist():
                    row = owners[i]
                    if i < best[row]:
                        best[row], rule[row] = i, texts[i].decode()
                        verdict[row] = BLOCK if array.blocks[places[i]] else ALLOW
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return parts.mapInArrow(judge, StructType([*parts.schema.fields, *added.fields]))
