"""A table that changes a few keys at a time, with every earlier state still readable.

Rows are dealt to parts by the hash of their key. A new version writes only the parts that its keys fall into, and a
manifest: one small row per part, naming the version that holds it. Reading a version reads the parts its manifest names,
so a change of one key costs one part, and old versions share the files that did not change.

Writing a version again, as after a restart, replaces that version and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idrecon.operators.joins import lacking_key

MANIFEST_SCHEMA = "part int, held_by long"


class PartedTable:
    """A table under ``root`` whose rows are replaced by ``key``.

    ``parts`` must stay the same for all versions; a large table has so many that one is quickly written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, parts: int = 16):
        self.spark, self.root, self.schema, self.key, self.parts = spark, root, schema, key, parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")

    def versions(self) -> list[int]:
        """All versions, oldest first (one number each)."""
        try:
            manifests = self.spark.read.schema(f"{MANIFEST_SCHEMA}, version long").parquet(f"{self.root}/manifest")
        except AnalysisException:
            return []
        return sorted(r.version for r in manifests.select("version").distinct().collect())

    def _manifest(self, version: int | None) -> dict[int, int]:
        if version is None:
            return {}
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/manifest/version={version}").collect()
        return {r.part: r.held_by for r in rows if r.part is not None}

    def _read(self, held: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/rows/version={version}/part={part}" for part, version in held.items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version``, by default the latest one."""
        return self._read(self._manifest(version if version is not None else max(self.versions(), default=None)))

    def rows_of(self, keys: DataFrame, before: int) -> DataFrame:
        """The rows with one of ``keys`` in the last version before ``before``; reads only their parts."""
        held = self._manifest(max((v for v in self.versions() if v < before), default=None))
        wanted = {r.part for r in keys.select(self._part()).distinct().collect()}
        return self._read({part: version for part, version in held.items() if part in wanted}).join(
            keys.select(self.key).distinct(), self.key, "left_semi")

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> None:
        """Write ``version``: the last one before it, with all rows of ``keys`` replaced by ``rows``.

        ``rows`` may have new keys. Rows without a key are only ever added. Equal rows are kept once.
        """
        held = self._manifest(max((v for v in self.versions() if v < version), default=None))
        changed = keys.select(self.key).unionByName(rows.select(self.key)).select(self._part()).distinct().collect()
        touched = {r.part for r in changed}
        old = self._read({part: holder for part, holder in held.items() if part in touched})
        columns = self.schema.fieldNames()
        new = lacking_key(old, keys, self.key).select(*columns).unionByName(rows.select(*columns)).distinct()
        target = f"{self.root}/rows/version={version}"
        new.withColumn("part", self._part()).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(target)
        written = self.spark.read.schema(StructType([*self.schema.fields]).add("part", "integer")).parquet(target)
        held = {part: holder for part, holder in held.items() if part not in touched}
        held |= {r.part: version for r in written.select("part").distinct().collect()}
        # A version without rows still has a manifest.
        manifest = self.spark.createDataFrame(list(held.items()) or [(None, None)], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifest/version={version}")
