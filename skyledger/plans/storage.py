"""Stored tables: where they live and how they are replaced safely.

Stored tables live under a shared folder taken from the session: the
``skyledger.warehouse.dir`` setting when present, otherwise a ``skyledger``
folder inside ``spark.checkpoint.dir`` (the shared folder a cluster names for
lineage cuts).  Only a local session without either gets a fresh scratch
folder of its own; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.

A full write stores a new version of its table beside the earlier one and
takes effect once it is complete.  Partitioned tables are updated by rewriting only the partitions a change
touches (dynamic partition overwrite).  The new partition contents are first
written to a staging folder and recorded in a commit log, so a job stopped
part-way resumes from the staged copy instead of recomputing from a table
that may be half replaced.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

WAREHOUSE_SETTING = "skyledger.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints of this library."""
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/skyledger"
    if spark.sparkContext.master.startswith("local"):
        scratch = tempfile.mkdtemp(prefix="skyledger-")
        spark.sparkContext.setCheckpointDir(scratch + "/checkpoints")
        return scratch
    raise RuntimeError("set spark.checkpoint.dir (or skyledger.warehouse.dir) to a shared folder")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of ``job`` over one source folder, which every rerun replaces."""
    return f"{shared_root(spark)}/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


#: Marks a version of a table whose files are all written.
_COMPLETE = "_complete"


def hadoop(spark: SparkSession, path: str) -> tuple:
    """(file system, path) to handle ``path`` on whatever storage it lies."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a table, oldest first; the last one is in use.

    Earlier ones stay for readers that began before it.  They may be deleted
    once nobody reads them; the library does not do so.
    """
    fs, table = hadoop(spark, path)
    found = [f"{path}/{entry.getPath().getName()}" for entry in fs.listStatus(table)] if fs.exists(table) else []
    return sorted(v for v in found if fs.exists(hadoop(spark, f"{v}/{_COMPLETE}")[1]))


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(versions(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of the last complete version, with their declared types.

    A version keeps its schema beside it: folder names would turn text keys into
    numbers, and a table without rows has no file to ask.
    """
    stored = versions(spark, path)
    if not stored:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.schema(spark.read.parquet(f"{stored[-1]}_schema").schema).parquet(stored[-1])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the whole table at ``path`` with ``df``; returns the folder of the rows.

    The rows become a new version, which readers see once it is complete.  A stop
    before that leaves the earlier version in use, and ``df`` may read it.
    """
    version = f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.parquet(f"{version}_schema")
    df.write.parquet(version, partitionBy=partition_by)
    fs, mark = hadoop(df.sparkSession, f"{version}/{_COMPLETE}")
    fs.create(mark).close()
    return version


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for; others stay as they are."""
    stored = versions(df.sparkSession, path)
    if not stored:
        write_table(df, path, partition_by)
        return
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(stored[-1])


def at_once(*steps: Callable[[], object]) -> None:
    """Run independent steps, such as writes of several tables, at the same time.

    Spark then fills the cores that one table's last tasks leave idle.  The first
    failure is raised once all steps have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(step) for step in steps]
    for step in running:
        step.result()


def _partition_filter(values: list[tuple], cols: list[str]) -> Column:
    """Predicate selecting the listed partitions (NULL values included)."""
    cond = F.lit(False)
    for v in values:
        term = F.lit(True)
        for c, x in zip(cols, v):
            term = term & (F.col(c).isNull() if x is None else (F.col(c) == F.lit(x)))
        cond = cond | term
    return cond


class CommitLog:
    """Append-only record of applied batches, stored as a small Parquet table."""

    SCHEMA = StructType(
        [
            StructField("batch_id", StringType(), False),
            StructField("state", StringType(), False),
            StructField("at", TimestampType(), False),
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entries(self) -> DataFrame:
        fs, log = hadoop(self.spark, self.path)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path) if fs.exists(log) else self.spark.createDataFrame([], self.SCHEMA)

    def states(self, batch_id: str) -> set[str]:
        return {r.state for r in self._entries().where(F.col("batch_id") == batch_id).select("state").collect()}

    def record(self, batch_id: str, state: str) -> None:
        row = [(batch_id, state, datetime.now(timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def replace_partitions(
    spark: SparkSession,
    table_path: str,
    batch_id: str,
    build,
    partition_cols: list[str],
) -> None:
    """Rewrite the partitions of ``table_path`` produced by ``build`` for one batch.

    ``build(existing)`` receives the stored table (or ``None`` when it does not
    exist yet) and returns the complete new contents of every partition it
    touches.  The result is staged and logged as staged, then swapped in with a
    dynamic partition overwrite and logged as committed; partitions not in the
    result stay as they are.

    A batch already committed is skipped, so replaying it changes nothing.  A
    stop before the "staged" entry leaves the table untouched, and whatever was
    staged is written anew.  A stop after it is mended by swapping in the staged
    copy again, never by rebuilding from a half-replaced table.
    """
    log = CommitLog(spark, f"{table_path}_log")
    states = log.states(batch_id)
    if "committed" in states:
        return
    staged = f"{table_path}_staging/batch={batch_id}"
    written = None
    if "staged" not in states:
        existing = read_table(spark, table_path) if table_exists(spark, table_path) else None
        written = write_table(build(existing), staged)
        log.record(batch_id, "staged")
    swap_in(spark, staged, table_path, partition_cols)
    log.record(batch_id, "committed")
    if written:
        remove(spark, written, f"{written}_schema")


def remove(spark: SparkSession, *paths: str) -> None:
    """Delete folders; only for those that the running call wrote itself."""
    for path in paths:
        fs, folder = hadoop(spark, path)
        fs.delete(folder, True)


def swap_in(spark: SparkSession, staged: str, table_path: str, partition_cols: list[str]) -> None:
    """Overwrite the partitions present in ``staged`` with its rows; others stay."""
    overwrite_partitions(read_table(spark, staged), table_path, partition_cols)


LOAD_BATCH = "load_batch"

#: Batches of a table that are kept apart before they are merged into one.
BATCHES_APART = 16

#: Load batch of the rows that were merged.
_MERGED = "merged"


def add_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Store ``df`` as the partition of its load batch, without touching others; doing so again replaces it."""
    overwrite_partitions(df.withColumn(LOAD_BATCH, F.lit(batch_id)), path, [LOAD_BATCH])


def merge_batches(
    spark: SparkSession,
    path: str,
    merge: Callable[[DataFrame], DataFrame],
    next_batch: str,
    apart: int = BATCHES_APART,
) -> None:
    """Merge the load batches stored at ``path`` into one when enough were added since the last time.

    To be called before ``next_batch`` is added.  Batches are merged once they take
    up as much room as the rows merged before, so all merges together write at
    most twice what was added, however many batches there are.  If ``next_batch``
    is stored already, it is about to be replaced and so left out: no total holds
    a replayed batch twice.
    """
    stored = versions(spark, path)
    if not stored:
        return
    fs, table = hadoop(spark, stored[-1])
    folders = {entry.getPath().getName(): entry.getPath() for entry in fs.listStatus(table) if entry.isDirectory()}
    merged = folders.pop(f"{LOAD_BATCH}={_MERGED}", None)
    folders.pop(f"{LOAD_BATCH}={next_batch}", None)
    if not folders or len(folders) % apart:
        return
    size = lambda folder: fs.getContentSummary(folder).getLength()
    if merged is None or sum(map(size, folders.values())) >= size(merged):
        rows = read_table(spark, path).where(F.col(LOAD_BATCH) != next_batch).drop(LOAD_BATCH)
        write_table(merge(rows).withColumn(LOAD_BATCH, F.lit(_MERGED)), path, [LOAD_BATCH])


def touched_partitions(df: DataFrame, partition_cols: list[str]) -> list[tuple]:
    """Distinct partition values of ``df``: one small row per partition, never data rows."""
    return [tuple(r) for r in df.select(*partition_cols).distinct().collect()]


def rows_in_partitions(existing: DataFrame, partition_cols: list[str], values: list[tuple]) -> DataFrame:
    """Stored rows of the listed partitions only; the filter prunes the scan."""
    return existing.where(_partition_filter(values, partition_cols))
