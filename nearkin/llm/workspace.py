"""Scratch space for operators whose intermediate data is far larger than their result."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from nearkin.plans.scratch import materialize, new_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_ref_counts: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes its scratch tables on exit, and yield a function that saves one result for later use.

    Within the scope, Spark deletes each step's shuffle files once its table is written, rather than at a later garbage
    collection. They are no longer needed for recovery by then, so disk usage does not accumulate across steps.
    """
    result_folder = new_scratch_folder(spark, "result")
    with _shuffle_cleanup(spark), scratch_scope(spark):
        yield lambda df: materialize(df, result_folder)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so the last overlapping scope to exit restores it."""
    with _lock:
        if not _ref_counts[spark]:
            _previous_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_KEY)
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                spark.conf.set(SHUFFLE_CLEANUP_KEY, _previous_settings.pop(spark))
