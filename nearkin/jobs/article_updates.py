"""Incrementally merge new and late-arriving fingerprints into stored tables without reprocessing history.

Only stored days within the lookback window of a new article are read, only matches involving new articles
are computed, and only changed partitions are written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from nearkin.functions.days import (
    as_day,
    day_literal,
    day_start_timestamp,
    format_month,
    add_days_clamped,
    get_window_days,
)
from nearkin.operators.articles.fingerprints import (
    ARTICLE_KEY,
    ARTICLE_SCHEMA,
    BUCKET_KEY,
    explode_bands,
    distinct_articles,
    filter_lookback_window,
    valid_deliveries,
)
from nearkin.operators.articles.matching import (
    ARTICLE_PAIR,
    ARTICLE_PAIR_SCHEMA,
    GROUP,
    expand_pairs,
    link_fresh_groups,
)
from nearkin.operators.articles.repeats import repost_groups
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups, join_aggregates
from nearkin.rules import ARTICLE_RULES, ArticleRules
from nearkin.sources.store import Store
from nearkin.sources.tables import Table, get_partition_values

ARTICLES = Table("articles", ARTICLE_SCHEMA, "dt")
REPEATS = Table("repeats", ARTICLE_SCHEMA, "dt")
PAIRS = Table("pairs", f"{ARTICLE_PAIR_SCHEMA}, origin string", "dt_1")
MONTHLY_REPEATS = Table(
    "repeat_counts_monthly",
    "month string, account_id string, n_repeats bigint, last_batch int",
    "month",
)
BAND_INDEX = Table(
    "band_index", f"{ARTICLE_SCHEMA}, band int, band_value int, indexed_on date", "dt"
)

# Batches up to this size touch few band buckets, so it is cheaper to filter out the other buckets'
# stored articles at scan time than to shuffle them.
SMALL_BATCH_ROWS = 5_000


def _flag_new_articles(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, flagging articles not yet stored as ``fresh``. Range-partitioned by day."""
    combined = union_all([batch, existing.withColumn("stored", lit(True))]).select(
        *ARTICLE_KEY, "stored"
    )
    by_day = combined.repartitionByRange("dt", "simhash", "account_id")
    return by_day.groupBy(*ARTICLE_KEY).agg((count("stored") == 0).alias("fresh"))


class ArticleBatch:
    """A batch of articles, possibly with duplicates, compared against the store's ``articles`` table.

    Args:
        reread: Whether ``articles`` is cheap to read twice, in which case it is not materialized.

    Attributes:
        new: The batch's distinct articles that are not yet stored, clustered by day.
    """

    def __init__(
        self,
        store: Store,
        articles: DataFrame,
        rules: ArticleRules = ARTICLE_RULES,
        reread: bool = False,
    ) -> None:
        self._store = store
        self._rules = rules
        batch = (
            articles.select(*ARTICLE_KEY)
            if reread
            else materialize(articles.select(*ARTICLE_KEY))
        )
        rows_per_day = dict(batch.groupBy("dt").count().collect())
        day_offsets = range(-rules.lookback_days, rules.lookback_days + 1)
        self._days = {
            str(add_days_clamped(day, offset))
            for day in rows_per_day
            for offset in day_offsets
        }
        if sum(rows_per_day.values()) <= SMALL_BATCH_ROWS:
            entries = explode_bands(store.read(ARTICLES, self._days), rules)
            flagged = _flag_new_articles(
                batch,
                entries.join(explode_bands(batch, rules), BUCKET_KEY, "left_semi"),
            )
        else:
            # Already stored duplicates can only be in the batch's own days, so the surrounding days skip the shuffle.
            batch_days = {str(day) for day in rows_per_day}
            surrounding = store.read(ARTICLES, self._days - batch_days).withColumn(
                "fresh", lit(False)
            )
            flagged = _flag_new_articles(
                batch, store.read(ARTICLES, batch_days)
            ).unionByName(surrounding)
        self._copies = DuplicateGroups(flagged, [*GROUP, "fresh"])
        self.new = self._copies.rows.filter("fresh").drop("fresh")

    def _links(self) -> DataFrame:
        return link_fresh_groups(self._copies.groups, self._rules)

    def _pairs(self, links: DataFrame) -> DataFrame:
        return expand_pairs(self._copies, links).select(*ARTICLE_PAIR)

    def _repeats(self, links: DataFrame) -> DataFrame:
        reposts = join_aggregates(
            self._copies.rows, repost_groups(links), GROUP, "left_semi"
        )
        return materialize(
            reposts.join(
                self._store.read(REPEATS, self._days), ARTICLE_KEY, "left_anti"
            ).select(*ARTICLE_KEY)
        )

    def new_pairs(self) -> DataFrame:
        """Return the matched pairs with a new article on either side."""
        return self._pairs(self._links())

    def new_repeats(self) -> DataFrame:
        """Return the new or stored articles that are now reposts but are not yet in the ``repeats`` table."""
        return self._repeats(self._links())

    def new_pairs_and_repeats(self) -> list[DataFrame]:
        """Return the new pairs and new reposts, both materialized from a single matching pass."""
        links = materialize(self._links())
        return run_concurrently(
            self._store.spark,
            [lambda: materialize(self._pairs(links)), lambda: self._repeats(links)],
        )


def merge_pairs(
    store: Store,
    deliveries: DataFrame,
    published_before: date | str | None = None,
    rules: ArticleRules = ARTICLE_RULES,
) -> None:
    """Merge deliveries into the stored articles and pairs in one commit. Previously merged rows are ignored.

    Args:
        published_before: The first unpublished day. An added pair's ``origin`` is ``late`` if it
            corrects an earlier day and ``new`` otherwise. Omit for the initial load, whose pairs
            are marked ``stored``.
    """
    article_batch = ArticleBatch(store, valid_deliveries(deliveries), rules)
    with store.commit() as txn:
        txn.append(ARTICLES, article_batch.new, clustered=True)
        txn.append(
            PAIRS,
            article_batch.new_pairs().withColumn(
                "origin", _classify_origin(published_before)
            ),
        )


def _classify_origin(published_before: date | str | None) -> Column:
    if published_before is None:
        return lit("stored")
    return when(col("dt_1") < day_literal(published_before), "late").otherwise("new")


def apply_repeat_batch(
    store: Store,
    batch_id: int,
    deliveries: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
) -> bool:
    """Update the monthly repost counts with batch ``batch_id``. Batch ids start at 1.

    Returns False without changing anything if the batch was already applied, so an interrupted job
    can recover by replaying all batches. Raises ValueError if an earlier batch is still missing.
    """
    if store.has_applied(batch_id):
        return False
    expected_id = (store.latest.position or 0) + 1
    if batch_id != expected_id:
        raise ValueError(f"batch {expected_id} must be applied before batch {batch_id}")
    article_batch = ArticleBatch(store, valid_deliveries(deliveries), rules)
    reposts = article_batch.new_repeats()
    increments = reposts.withColumns(
        {"month": format_month("dt"), "n_repeats": lit(1), "last_batch": lit(batch_id)}
    )
    months = get_partition_values(increments, "month")
    totals = (
        union_all([increments, store.read(MONTHLY_REPEATS, months)])
        .groupBy("month", "account_id")
        .agg(
            F.sum("n_repeats").alias("n_repeats"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    with store.commit(batch_id) as txn:
        txn.append(ARTICLES, article_batch.new, clustered=True)
        txn.append(REPEATS, reposts)
        txn.replace(MONTHLY_REPEATS, totals, months)
    return True


def update_band_index(
    store: Store,
    deliveries: DataFrame,
    day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
) -> None:
    """Advance the band index to ``day``, covering the articles in its window that were loaded by the end of that day.

    New and late-arriving articles are appended with ``indexed_on`` set to ``day``, and partitions outside the
    window are dropped. An empty store gets a new index. Raises ValueError if the index is already past ``day``.
    """
    day = as_day(day)
    if store.has_applied(day.toordinal() + 1):
        raise ValueError(
            f"the index is already at {date.fromordinal(store.latest.position)}, after {day}"
        )
    window_days = [
        str(window_day) for window_day in get_window_days(day, rules.lookback_days)
    ]
    loaded = filter_lookback_window(deliveries, day, rules).filter(
        col("loaded_at") < day_start_timestamp(add_days_clamped(day, 1))
    )
    unindexed = distinct_articles(loaded).join(
        store.read(BAND_INDEX, window_days).filter("band = 1"), ARTICLE_KEY, "left_anti"
    )
    with store.commit(day.toordinal()) as txn:
        txn.drop(BAND_INDEX, set(store.partitions(BAND_INDEX)) - set(window_days))
        txn.append(
            BAND_INDEX,
            explode_bands(unindexed, rules).withColumn("indexed_on", day_literal(day)),
        )
