"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is reused across steps or loop iterations is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, its lineage is truncated,
and Spark plans later joins from its actual size instead of an estimate.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from nearkin import filesystem

PINNED_ROWS_PER_TASK = 4_000_000

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Single-process local mode defaults to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


@cache
def _application_folder(application_id: str, parent: str) -> str:
    """Create a folder for this application's scratch data that is deleted when the application exits."""
    folder = f"{parent}/nearkin-{application_id}-{uuid.uuid4().hex}"
    fs, path = filesystem.get_fs_and_path(SparkSession.active(), folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique shared folder path that is cleaned up when the active scope or the application exits."""
    parent = _scope_folder.get() or _application_folder(
        spark.sparkContext.applicationId, get_shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so that it does not accumulate in streaming jobs."""
    folder = new_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = filesystem.get_fs_and_path(spark, folder)
        fs.delete(path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows as Parquet to a new ``folder`` (a scratch folder by default) and read them back."""
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def pinned(stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache a materialized table, partitioned and sorted by a join key, for repeated joins in a loop.

    These joins shuffle only the other side and broadcast nothing. Lost partitions are reloaded from the table.
    """
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    partitioned = stored.repartition(
        max(parallelism, math.ceil(stored.count() / PINNED_ROWS_PER_TASK)), key
    )
    cached = partitioned.sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Spark only uses a cached table's partitioning and sort order once the cache is populated.
        cached.count()
        yield cached.hint("merge")
    finally:
        cached.unpersist()
