"""Cross-site boilerplate: lines that stand on many sites are removed from all documents.

Each distinct line gets a HyperLogLog sketch of the sites it stands on. Sketches merge by aggregation, so a line that
occurs millions of times is a few hundred bytes per task and never a list. Estimates far from the limit decide
directly; lines whose estimate is near it get an exact count of distinct sites.

Lines are compared without outer white space, and blank lines stay. Lines of one or two words are also shared by chance,
so they must stand on ``SHORT_FACTOR`` times as many sites. Missing sites count as one site, missing texts stay missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrecon.sources.snapshots import work_root

MIN_SITES = 8
SHORT_FACTOR = 2
# Estimates within this share of the limit are counted exactly; the sketches' own error is about 3 %.
NEAR = 0.25
_SKETCH_BITS = 10
# Up to so many line hashes are sent to every task. Longer lists are joined by a shuffle, each line in several parts.
BROADCAST_LINES = 1_000_000
PARTS = 64


def _line_hash(line: Column) -> Column:
    """An even number for lines of three words or more, an odd one for shorter lines, null for blank lines."""
    trimmed = F.trim(line)
    marked = F.xxhash64(trimmed).bitwiseAND(F.lit(-2))
    return F.when(trimmed.rlike(r"\S\s+\S+\s+\S"), marked).when(trimmed.rlike(r"\S"), marked.bitwiseOR(F.lit(1)))


def _lines(documents: DataFrame, *columns: str) -> DataFrame:
    hashes = F.transform(F.split("text", "\n"), _line_hash)
    return documents.select(*columns, F.explode(F.array_distinct(F.array_compact(hashes))).alias("line"))


def _among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows (doc_id, line and others) whose line is ``wanted``, without one task reading all rows of a line."""
    if wanted.count() <= BROADCAST_LINES:
        return lines.join(F.broadcast(wanted), "line", "left_semi")
    parts = wanted.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    dealt = lines.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
    return dealt.join(parts, ["line", "part"], "left_semi").drop("part")


def widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``line`` of the lines that stand on at least ``min_sites`` sites, short ones on more."""
    work_root(documents.sparkSession)
    seen = _lines(documents.select("doc_id", "text", F.coalesce(F.col(site), F.lit("")).alias("site")), "doc_id", "site")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS)))
    limit = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, min_sites * SHORT_FACTOR).otherwise(min_sites)
    likely = seen.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= limit * (1 - NEAR)).checkpoint()
    near = likely.where(F.col("sites") <= limit * (1 + NEAR)).select("line")
    exact = _among(seen, near).select("site", "line").distinct().groupBy("line").count().where(F.col("count") >= limit)
    return likely.where(F.col("sites") > limit * (1 + NEAR)).select("line").unionByName(exact.select("line"))


def recurring_lines(documents: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """The lines that stand on at least ``min_sites`` sites, for people to review: (line, sites, documents, occurrences).

    Outer spaces, tabs, carriage returns and no-break spaces do not count, nor do empty lines. Documents without a site
    count among the documents only. Lines are first counted by site, so a line's rows never meet in one task.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r\u00a0")))
    held = documents.select(F.col(site).alias("site"), F.filter(lines, lambda line: line != "").alias("lines"))
    once_each = held.select("site", F.explode(F.array_distinct("lines")).alias("line")).groupBy("site", "line").agg(
        F.count("*").alias("documents"), F.lit(0).cast("long").alias("occurrences"))
    each = held.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.lit(0).cast("long").alias("documents"), F.count("*").alias("occurrences"))
    return once_each.unionByName(each).groupBy("site", "line").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")).groupBy("line").agg(
        F.count("site").alias("sites"), F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"),
    ).where(F.col("sites") >= min_sites)


# Reference SQL (DuckDB) of recurring_lines over a table ``documents``.
RECURRING_LINES_SQL = """
WITH held AS (
  SELECT doc_id, source, unnest(list_transform(string_split(text, chr(10)),
    lambda l: trim(l, ' ' || chr(9) || chr(13) || chr(160)))) AS line
  FROM documents
)
SELECT line, count(DISTINCT source) AS sites, count(DISTINCT doc_id) AS documents, count(*) AS occurrences
FROM held WHERE line <> '' GROUP BY line HAVING count(DISTINCT source) >= 5
"""


def remove_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(doc_id, text, removed_lines) of every document, its other lines in order."""
    spread = widespread_lines(documents, site, min_sites).checkpoint()
    found = _among(_lines(documents, "doc_id"), spread).groupBy("doc_id").agg(
        F.collect_set("line").alias("removed")).withColumnRenamed("doc_id", "found_id")
    texts = documents.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(
        F.array_contains("removed", _line_hash(line)), F.lit(False)))
    return texts.select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept)).alias("removed_lines"))
