"""Publish the moderation tables: the deduplicated feed and the evidence behind moderators' review decisions.

Both are written using only Spark, so any file system available to the session is supported. Unsupported
file systems are rejected before processing starts, and a rerun overwrites the output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nearkin import filesystem
from nearkin.operators.accounts.evidence import review_evidence
from nearkin.operators.articles.feed import deduplicate_feed
from nearkin.operators.articles.fingerprints import articles_with_arrival
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize, scratch_scope
from nearkin.rules import ARTICLE_RULES, ArticleRules
from nearkin.sources.tables import write_partitioned, write_table

FEED_TABLES = {"feed": "kept", "held_back": "NOT kept"}


def publish_feed(
    deliveries: DataFrame, output_dir: str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Write retained articles to ``feed`` and the rest to ``held_back``, partitioned by day; return their union."""
    spark = deliveries.sparkSession
    write = partial(
        write_partitioned,
        root=filesystem.validate_filesystem(spark, output_dir),
        column="dt",
    )
    with scratch_scope(spark):
        flagged = materialize(
            deduplicate_feed(articles_with_arrival(deliveries), rules)
        )
        writes = [
            partial(write, flagged.filter(predicate), name=name)
            for name, predicate in FEED_TABLES.items()
        ]
        return union_all(run_concurrently(spark, writes))


def publish_review_evidence(
    reviews: DataFrame,
    deliveries: DataFrame,
    output_dir: str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Write each review with its point-in-time evidence to ``review_evidence``, and return that table."""
    spark = reviews.sparkSession
    filesystem.validate_filesystem(spark, output_dir)
    with scratch_scope(spark):
        evidence = review_evidence(
            reviews.distinct(), articles_with_arrival(deliveries), rules
        )
        return write_table(evidence, output_dir, "review_evidence")
