"""Take closed accounts out of the tables that the nightly article job keeps, so that it can go on from there.

Nothing is matched again. The pairs that go say which repeats go with them, and both say how much each rollup loses.
A partition that loses anything is written anew and not patched, since a patch would leave the old rows in their files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from nearkin.functions.days import day_literal
from nearkin.jobs.article_updates import ARTICLES, REPEATS
from nearkin.jobs.nightly_reposts import (
    LOGGED_TABLES,
    PURGE_LOG,
    QUARANTINE,
    RUN_LOG,
    WINDOW_INDEX,
    get_last_run_day,
    compute_rollup_amounts,
    read_table_sizes,
)
from nearkin.jobs.repost_tables import TABLES
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.repeats import repost_articles
from nearkin.operators.names.changes import closed_accounts
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.frames import union_all, fill_missing_counts
from nearkin.plans.scratch import materialize, new_scratch_folder, scratch_scope
from nearkin.sources.store import Store
from nearkin.sources.tables import Table, get_partition_values

NIGHTLY_TABLES = (
    *TABLES.values(),
    REPEATS,
    WINDOW_INDEX,
    QUARANTINE,
    RUN_LOG,
    PURGE_LOG,
)
METRIC_COLUMNS = ("n_rows", "total", "n_updated", "n_deleted", "total_removed")


@dataclass(frozen=True)
class TablePurge:
    """The purge plan for one table.

    Attributes:
        partitions: The affected partitions.
        kept: The rows remaining in those partitions after the purge.
        lost: The deleted or decremented rows, with the amount removed (``loss``) and the amount ``remaining``.
    """

    table: Table
    partitions: list[str]
    kept: DataFrame
    lost: DataFrame


def has_nightly_run(store: Store) -> bool:
    """Whether the nightly article job has finished a run in this store."""
    return RUN_LOG.name in store.latest.writes


def purge_nightly_tables(store: Store, feed: DataFrame) -> DataFrame:
    """Rewrite the nightly job's tables in one commit, as if the currently closed accounts never had any deliveries.

    This includes the band index and the quarantine table. Returns each logged table's post-purge ``n_rows`` and
    ``total``, its updated and deleted row counts, and ``total_removed``. Removals are also recorded in ``purge_log``.
    The purge is idempotent. Filter later deliveries with :func:`exclude_closed_accounts` to keep the accounts out.

    Replaced files written by this ``store`` instance are deleted. Files from earlier runs are only listed, by
    :func:`nearkin.jobs.purge.files_to_erase`, and the purge is not complete until the caller has deleted them.
    """
    if not has_nightly_run(store) or set(store.latest.writes) - {
        table.name for table in NIGHTLY_TABLES
    }:
        raise ValueError(
            f"{store.root} does not hold just the tables of the nightly article job"
        )
    spark = store.spark
    report_folder = new_scratch_folder(spark, "report")
    with scratch_scope(spark), store.commit() as txn:
        purges = _plan_purges(store, materialize(closed_accounts(feed)))
        for purge in purges:
            if purge.partitions:
                txn.replace(purge.table, purge.kept, purge.partitions)
        by_table = union_all(
            [read_table_sizes(store), *map(_get_metric_deltas, purges)]
        ).groupBy("table_name")
        totals = by_table.agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
        report = materialize(
            fill_missing_counts(totals, table_name=LOGGED_TABLES), report_folder
        )
        removals = report.filter("total_removed > 0")
        txn.append(
            PURGE_LOG,
            removals.withColumn("run_day", day_literal(get_last_run_day(store))),
        )
    store.erase_own_unused_folders()
    return report


def exclude_closed_accounts(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Filter out deliveries from currently closed accounts, so a late or duplicate delivery cannot undo a purge.

    Rows with a null account id are kept. The closed ids are materialized so that Spark can broadcast them
    based on size or split a skewed join key.
    """
    return deliveries.join(
        materialize(closed_accounts(feed)), "account_id", "left_anti"
    ).select(*deliveries.columns)


def _plan_purges(store: Store, closed: DataFrame) -> list[TablePurge]:
    base_tables = (TABLES["pairs"], ARTICLES, WINDOW_INDEX, QUARANTINE)
    pair_purge, *other_purges = run_concurrently(
        store.spark,
        [partial(_plan_account_purge, store, table, closed) for table in base_tables],
    )
    repost_purge = _plan_orphaned_repeat_purge(store, pair_purge)
    decrements = compute_rollup_amounts(pair_purge.lost, repost_purge.lost)
    rollup_purges = run_concurrently(
        store.spark,
        [partial(_plan_rollup_decrement, store, *item) for item in decrements.items()],
    )
    return [pair_purge, *other_purges, repost_purge, *rollup_purges]


def _plan_account_purge(store: Store, table: Table, closed: DataFrame) -> TablePurge:
    """Plan the deletion of rows that reference a closed account in any account id column.

    ``closed`` is materialized so that Spark can split a skewed join key.
    """
    account_columns = [
        column for column in table.columns if column.startswith("account_id")
    ]
    has_closed_account = coalesce(
        *(f"closed_{column}" for column in account_columns), lit(False)
    )

    def add_closed_flags(df: DataFrame) -> DataFrame:
        for column in account_columns:
            flags = closed.selectExpr(
                f"account_id AS {column}", f"true AS closed_{column}"
            )
            df = df.join(flags, column, "left")
        return df

    deleted = _mark_deleted(
        add_closed_flags(store.read(table))
        .filter(has_closed_account)
        .select(*table.columns)
    )
    partitions = get_partition_values(deleted, table.partition_by)
    retained = (
        add_closed_flags(store.read(table, partitions))
        .filter(~has_closed_account)
        .select(*table.columns)
    )
    return TablePurge(table, partitions, retained, deleted)


def _plan_orphaned_repeat_purge(store: Store, pair_purge: TablePurge) -> TablePurge:
    """Plan the deletion of reposts left with no supporting pair. Such pairs are all in the article's day partition."""
    deleted = _mark_deleted(
        store.read(REPEATS, pair_purge.partitions).join(
            repost_articles(pair_purge.kept), ARTICLE_KEY, "left_anti"
        )
    )
    days = get_partition_values(deleted, REPEATS.partition_by)
    return TablePurge(
        REPEATS,
        days,
        store.read(REPEATS, days).join(deleted, ARTICLE_KEY, "left_anti"),
        deleted,
    )


def _plan_rollup_decrement(store: Store, table: Table, losses: DataFrame) -> TablePurge:
    """Plan the subtraction of ``losses`` from a rollup, deleting the rows that reach zero."""
    *keys, measure = table.columns
    losses = materialize(losses.withColumnRenamed(measure, "loss"))
    partitions = get_partition_values(losses, table.partition_by)
    joined = store.read(table, partitions).join(losses, keys, "left")
    decremented = materialize(
        joined.selectExpr(*keys, "loss", f"{measure} - coalesce(loss, 0) AS remaining")
    )
    retained = decremented.filter("remaining > 0").withColumnRenamed(
        "remaining", measure
    )
    return TablePurge(table, partitions, retained, decremented.filter("loss > 0"))


def _mark_deleted(df: DataFrame) -> DataFrame:
    return materialize(df).withColumns({"loss": lit(1), "remaining": lit(0)})


def _get_metric_deltas(cut: TablePurge) -> DataFrame:
    """Return each deleted or decremented row's contribution to its table's metrics."""
    return cut.lost.selectExpr(
        f"'{cut.table.name}' AS table_name",
        "-int(remaining = 0) AS n_rows",
        "-loss AS total",
        "int(remaining > 0) AS n_updated",
        "int(remaining = 0) AS n_deleted",
        "loss AS total_removed",
    )
