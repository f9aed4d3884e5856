"""Track which steps of a job have finished."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from nearkin import filesystem
from nearkin.plans.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from nearkin.plans.scratch import scratch_scope
from nearkin.rules import ArticleRules, validate_and_serialize_rules

RULES_FILE = "_rules.json"


class ProgressTracker:
    """Track job progress in a folder with one marker file per finished step.

    A marker is written only after its step returns, so an interrupted step is rerun. Steps must
    therefore be idempotent and overwrite any partial output from an earlier attempt.

    Args:
        rules: The rules the steps run with. They are recorded on first use, and later runs must match them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ArticleRules | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        if rules and filesystem.exists(spark, f"{folder}/{RULES_FILE}"):
            validate_and_serialize_rules(
                rules, filesystem.read_text(spark, f"{folder}/{RULES_FILE}")
            )
        elif rules:
            filesystem.create_text(
                spark, folder, RULES_FILE, validate_and_serialize_rules(rules, None)
            )

    def finished(self) -> list[str]:
        """Return the names of the finished steps."""
        return filesystem.list_names(self.spark, self.folder)

    def run(
        self,
        steps: Mapping[str, Callable[[], object]],
        max_concurrency: int = MAX_CONCURRENT_ACTIONS,
    ) -> list[str]:
        """Run the unfinished steps concurrently and return their names. The steps must be independent."""
        finished = set(self.finished())
        pending = [name for name in steps if name not in finished]

        def run_step(name: str) -> None:
            with scratch_scope(self.spark):
                steps[name]()
            filesystem.create_text(self.spark, self.folder, name)

        run_concurrently(
            self.spark, [partial(run_step, name) for name in pending], max_concurrency
        )
        return pending
