"""Durable tables: snapshots, run folders and the shared work area.

Every write goes to a new location. Overwriting a path that the same plan reads would fail half-way and
leave the path empty, so a target equal to (or inside, or containing) an input is refused before anything is
written. The shared work area is the cluster's checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from idrecon.functions.columns import ident, sql_string

ROWS_PER_BUCKET = 250_000


class UnsafeTargetError(ValueError):
    """A write target that is one of the job's inputs."""


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set by the cluster or the caller).

    Only a local-mode session without the setting gets a fresh folder of its own, since there the machine is
    the whole cluster; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="idrecon-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _canonical(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file://"):
        p = p[len("file://"):]
    elif p.startswith("file:"):
        p = p[len("file:"):]
    if "://" not in p:
        p = os.path.normpath(os.path.abspath(p))
    return p


def refuse_inputs(target: str, inputs: Iterable[str]) -> None:
    """Raise when ``target`` is an input path, lies inside one, or contains one."""
    t = _canonical(target)
    for i in inputs:
        c = _canonical(i)
        if t == c or t.startswith(c + "/") or c.startswith(t + "/"):
            raise UnsafeTargetError(f"refusing to write {target}: it overlaps the input {i}")


def snapshot_id(now: dt.datetime | None = None) -> str:
    """Sortable, unique snapshot name: UTC time plus a random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def new_snapshot_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot={snapshot_id()}"


def write_table(df: DataFrame, path: str, inputs: Iterable[str] = (), mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` after checking it is not an input. Returns the path."""
    refuse_inputs(path, inputs)
    df.write.mode(mode).parquet(path)
    return path


def _table_name(path: str) -> str:
    return "idrecon_" + hashlib.sha256(path.encode()).hexdigest()[:24]


def write_by_key(df: DataFrame, path: str, key: str, buckets: int, inputs: Iterable[str] = (),
                 dealt: bool = False) -> DataFrame:
    """Write ``df`` as Parquet, dealt to files by the hash of ``key``, replacing what an earlier attempt left at ``path``.

    Tables written with the same number of buckets join on their keys, or count by them, without a shuffle. One task
    reads all rows of a key, so this is for keys that few rows share: logins and people, not mailboxes. ``dealt`` says
    that the rows are in so many partitions by the key already.
    """
    refuse_inputs(path, inputs)
    rows = df if dealt else df.repartition(buckets, key)
    rows.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(_table_name(path))
    return df.sparkSession.table(_table_name(path))


def read_by_key(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read what :func:`write_by_key` wrote, also in another session."""
    name = _table_name(path)
    columns = ", ".join(f"{ident(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({ident(key)}) "
              f"SORTED BY ({ident(key)}) INTO {buckets} BUCKETS LOCATION {sql_string(path)}")
    return spark.table(name)


def write_snapshot(df: DataFrame, root: str, table: str, inputs: Iterable[str] = ()) -> str:
    """Write ``df`` as a new snapshot of ``table`` under ``root``; earlier snapshots stay readable."""
    return write_table(df, new_snapshot_path(root, table), inputs)


def store(df: DataFrame, table: str) -> DataFrame:
    """``df`` written once as a new snapshot in the shared work area, to be read as often as needed."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, f"{work_root(spark)}/tables", table))
