"""The nightly article job: keep the repost tables and the band index current, and log what each run changed.

A run takes the deliveries loaded since the last finished run, so it also makes up for nights that were
missed. It corrects whichever earlier days and months they touch, and publishes everything in one commit.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nearkin.functions.days import (
    as_day,
    day_literal,
    day_start_timestamp,
    add_days_clamped,
    get_window_days,
)
from nearkin.jobs.article_updates import ARTICLES, REPEATS, ArticleBatch
from nearkin.jobs.repost_tables import TABLES
from nearkin.operators.articles.fingerprints import (
    ARTICLE_SCHEMA,
    explode_bands,
    rejected_deliveries,
    valid_deliveries,
)
from nearkin.operators.articles.repeats import account_pair_counts, aggregate_by_month
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import union_all, fill_missing_counts
from nearkin.plans.scratch import materialize, scratch_scope
from nearkin.rules import ARTICLE_RULES, ArticleRules
from nearkin.sources.catalog import SCHEMAS
from nearkin.sources.store import Transaction, Store
from nearkin.sources.tables import Table, get_partition_values

WINDOW_INDEX = Table("band_index", f"{ARTICLE_SCHEMA}, band int, band_value int", "dt")
QUARANTINE = Table(
    "rejected_deliveries",
    f"{SCHEMAS['fingerprints']}, status string, run_day date",
    "run_day",
)
RUN_LOG = Table(
    "run_log",
    "run_day date, table_name string, n_rows bigint, total bigint, n_inserted bigint, n_updated bigint,"
    " n_deleted bigint",
    "run_day",
)
# Per-table removal counts for the purges that followed each run.
PURGE_LOG = Table(
    "purge_log",
    "run_day date, table_name string, n_updated bigint, n_deleted bigint, total_removed bigint",
    "run_day",
)
LOGGED_TABLES = [*TABLES, WINDOW_INDEX.name]


def run_nightly_reposts(
    deliveries: DataFrame,
    output_dir: str,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Update the tables under ``output_dir`` through the end of a UTC day, and return that run's ``run_log`` rows.

    The log has one row per table: its row count, the total reposts or pairs those rows represent, and the number
    of keys inserted, updated and deleted. Running a day at or before the last finished run is a no-op.
    The rules must match the stored tables'.
    """
    return apply_nightly_run(
        Store(deliveries.sparkSession, output_dir, rules=rules),
        deliveries,
        as_day(run_day),
        rules,
    )


def apply_nightly_run(
    store: Store, deliveries: DataFrame, day: date, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Like :func:`run_nightly_reposts`, but takes a store already opened with the same rules."""
    if not store.has_applied(day.toordinal()):
        last_run_day = get_last_run_day(store)
        batch = deliveries.filter(
            col("loaded_at") < day_start_timestamp(add_days_clamped(day, 1))
        )
        if store.latest.position:
            batch = batch.filter(
                col("loaded_at")
                >= day_start_timestamp(add_days_clamped(last_run_day, 1))
            )
        with scratch_scope(store.spark), store.commit(day.toordinal()) as txn:
            article_batch = ArticleBatch(store, valid_deliveries(batch), rules)
            metric_deltas = [
                read_table_sizes(store),
                *_merge_matches(store, txn, article_batch),
                *_update_window_index(
                    store, txn, article_batch.new, last_run_day, day, rules
                ),
            ]
            txn.append(
                QUARANTINE,
                rejected_deliveries(batch).withColumn("run_day", day_literal(day)),
            )
            txn.append(
                RUN_LOG,
                _sum_metric_deltas(metric_deltas).withColumn(
                    "run_day", day_literal(day)
                ),
            )
    return store.read(RUN_LOG, [str(day)])


def get_last_run_day(store: Store) -> date:
    """Return the day of the last finished run, or ``date.min`` if there is none."""
    return date.fromordinal(store.latest.position or 1)


def read_table_sizes(store: Store) -> DataFrame:
    """Return rows that sum to each table's current ``n_rows`` and ``total``, reading only the logs."""
    partitions = [str(get_last_run_day(store))]
    purged = store.read(PURGE_LOG, partitions).selectExpr(
        "table_name", "-n_deleted AS n_rows", "-total_removed AS total"
    )
    return (
        store.read(RUN_LOG, partitions)
        .select("table_name", "n_rows", "total")
        .unionByName(purged)
    )


def compute_rollup_amounts(
    pairs: DataFrame, reposts: DataFrame
) -> dict[Table, DataFrame]:
    """Aggregate the given pairs and reposts for each of the six rollup tables."""
    daily_rollups = {
        "repeat_counts": reposts.groupBy("dt", "account_id").agg(
            count("*").alias("n_repeats")
        ),
        "sameday_account_pairs": account_pair_counts(pairs.filter("dt_1 = dt_2")),
        "account_pairs": account_pair_counts(pairs),
    }
    amounts = {TABLES[f"{name}_daily"]: daily for name, daily in daily_rollups.items()}
    return amounts | {
        TABLES[f"{name}_monthly"]: aggregate_by_month(daily, daily.columns[-1])
        for name, daily in daily_rollups.items()
    }


def _merge_matches(
    store: Store, txn: Transaction, article_batch: ArticleBatch
) -> list[DataFrame]:
    """Append the new articles, pairs and reposts, upsert the six rollups, and return the metric deltas."""
    pairs, reposts = article_batch.new_pairs_and_repeats()
    txn.append(ARTICLES, article_batch.new)
    txn.append(TABLES["pairs"], pairs)
    txn.append(REPEATS, reposts)
    increments = compute_rollup_amounts(pairs, reposts)
    rollup_updates = run_concurrently(
        store.spark,
        [partial(_increment_rollup, store, *item) for item in increments.items()],
    )

    metric_deltas = [
        _get_metric_deltas(ARTICLES, article_batch.new),
        _get_metric_deltas(TABLES["pairs"], pairs),
    ]
    for table, updates in zip(increments, rollup_updates, strict=True):
        txn.upsert(table, updates, table.columns[:-1])
        metric_deltas.append(
            _get_metric_deltas(
                table,
                updates,
                inserted="int(is_new)",
                updated="int(NOT is_new)",
                total="gain",
            )
        )
    return metric_deltas


def _increment_rollup(store: Store, table: Table, gains: DataFrame) -> DataFrame:
    """Return the rollup rows to upsert, with their new value, the increment (``gain``) and an ``is_new`` flag."""
    *keys, measure = table.columns
    gains = materialize(gains.withColumnRenamed(measure, "gain"))
    joined = gains.join(
        store.read(table, get_partition_values(gains, table.partition_by)), keys, "left"
    )
    return materialize(
        joined.selectExpr(
            *keys,
            "gain",
            f"{measure} IS NULL AS is_new",
            f"coalesce({measure}, 0) + gain AS {measure}",
        )
    )


def _update_window_index(
    store: Store,
    txn: Transaction,
    new_articles: DataFrame,
    last_run_day: date,
    run_day: date,
    rules: ArticleRules,
) -> list[DataFrame]:
    """Index the window's new articles and those stored ahead of their date, and drop expired partitions."""
    window_days = get_window_days(run_day, rules.lookback_days)
    early_arrivals = store.read(
        ARTICLES, [str(day) for day in window_days if day > last_run_day]
    )
    in_window = new_articles.filter(
        col("dt").between(day_literal(window_days[0]), day_literal(window_days[-1]))
    )
    entries = explode_bands(in_window.unionByName(early_arrivals), rules)
    expired = set(store.partitions(WINDOW_INDEX)) - set(map(str, window_days))
    txn.drop(WINDOW_INDEX, expired)
    txn.append(WINDOW_INDEX, entries)
    expired_deltas = _get_metric_deltas(
        WINDOW_INDEX,
        store.read(WINDOW_INDEX, expired),
        inserted="0",
        deleted="1",
        total="-1",
    )
    return [_get_metric_deltas(WINDOW_INDEX, entries), expired_deltas]


def _get_metric_deltas(
    table: Table,
    df: DataFrame,
    inserted: str = "1",
    updated: str = "0",
    deleted: str = "0",
    total: str = "1",
) -> DataFrame:
    """Return each row's contribution to its table's run log metrics."""
    count_exprs = [
        f"{inserted} AS n_inserted",
        f"{updated} AS n_updated",
        f"{deleted} AS n_deleted",
    ]
    size_exprs = [f"{inserted} - {deleted} AS n_rows", f"{total} AS total"]
    return df.selectExpr(f"'{table.name}' AS table_name", *size_exprs, *count_exprs)


def _sum_metric_deltas(metric_deltas: list[DataFrame]) -> DataFrame:
    totals = (
        union_all(metric_deltas)
        .groupBy("table_name")
        .agg(*(F.sum(name).alias(name) for name in RUN_LOG.columns[2:]))
    )
    return fill_missing_counts(totals, table_name=LOGGED_TABLES)
