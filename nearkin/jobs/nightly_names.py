"""The nightly name job: update accounts, similar-name pairs and clusters, and report cluster membership changes.

Only changed accounts are rematched, and only clusters with an added or removed pair are recomputed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nearkin.functions.days import (
    as_day,
    day_literal,
    day_start_timestamp,
    add_days_clamped,
)
from nearkin.jobs.account_updates import (
    ACCOUNTS,
    NAME_PAIRS,
    PairRefresh,
    dump_to_account_rows,
    build_sharded_pairs,
)
from nearkin.operators.accounts.groups import name_clusters, name_network
from nearkin.operators.graphs.components import spanning_edges
from nearkin.operators.names.members import clean_accounts
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize, scratch_scope
from nearkin.plans.skew import join_aggregates
from nearkin.rules import NAME_RULES, NameRules
from nearkin.sources.store import Store
from nearkin.sources.tables import Table

CLUSTERS = Table(
    "clusters",
    "account_id string, cluster_id string, cluster_size bigint, shard int",
    "shard",
)
CLUSTER_CHANGES = Table(
    "cluster_changes",
    "run_day date, account_id string, old_cluster_id string, old_cluster_size bigint, cluster_id string,"
    " cluster_size bigint, n_stayed bigint",
    "run_day",
)
PAIR_COLUMNS = ["block_key", "account_id_1", "account_id_2", "distance"]


def run_nightly_names(
    dump: DataFrame,
    feed: DataFrame,
    output_dir: str,
    run_day: date | str,
    rules: NameRules = NAME_RULES,
) -> DataFrame:
    """Apply the change feed through the end of a UTC day, and return that run's ``cluster_changes`` rows.

    Each row is an account whose cluster membership changed, with the id (smallest account id) and size of its
    old and new clusters, and the number of accounts they share. An empty store is first bootstrapped from the
    dump. Running a day at or before the last finished run is a no-op. The rules must match the stored tables'.
    """
    day = as_day(run_day)
    store = Store(dump.sparkSession, output_dir, rules=rules)
    with scratch_scope(store.spark):
        if not store.latest.version:
            _load_dump(store, dump, rules)
        if not store.has_applied(day.toordinal()):
            refresh = PairRefresh(
                store,
                feed.filter(
                    col("changed_at") < day_start_timestamp(add_days_clamped(day, 1))
                ),
                rules,
            )
            cluster_changes = materialize(
                _get_cluster_changes(store, refresh.difference)
            )
            sharded = cluster_changes.withColumn("shard", store.shard_of("account_id"))
            with store.commit(day.toordinal()) as txn:
                refresh.apply(txn)
                txn.upsert(
                    CLUSTERS,
                    sharded,
                    ["account_id"],
                    removed=col("cluster_id").isNull(),
                )
                txn.append(
                    CLUSTER_CHANGES,
                    cluster_changes.withColumn("run_day", day_literal(day)),
                )
    return store.read(CLUSTER_CHANGES, [str(day)])


def _load_dump(store: Store, dump: DataFrame, rules: NameRules) -> None:
    accounts = materialize(dump_to_account_rows(store, dump))
    pairs = materialize(
        build_sharded_pairs(store, clean_accounts(accounts, rules), rules)
    )
    with store.commit() as txn:
        txn.append(ACCOUNTS, accounts)
        txn.append(NAME_PAIRS, pairs)
        txn.append(
            CLUSTERS,
            _build_clusters(pairs).withColumn("shard", store.shard_of("account_id")),
        )


def _build_clusters(pairs: DataFrame) -> DataFrame:
    """Build clusters from pairs colocated by block. Most clusters fit in one block, so few edges are needed."""
    edges = spanning_edges(
        pairs.select(*PAIR_COLUMNS[1:]), "account_id_1", "account_id_2"
    )
    return name_clusters(name_network(edges)).drop("n_links")


def _get_cluster_changes(store: Store, pair_changes: DataFrame) -> DataFrame:
    """Return the accounts whose cluster membership is changed by the added and removed pairs."""
    stored = (
        store.read(CLUSTERS)
        .drop("shard")
        .toDF("account_id", "old_cluster_id", "old_cluster_size")
    )
    endpoints = pair_changes.selectExpr(
        "explode(array(account_id_1, account_id_2)) AS account_id"
    )
    affected_clusters = (
        stored.join(endpoints, "account_id", "left_semi")
        .select("old_cluster_id")
        .distinct()
    )
    old_members = materialize(
        join_aggregates(stored, affected_clusters, ["old_cluster_id"], "left_semi")
    )

    old_pairs = store.read(NAME_PAIRS).join(
        old_members.selectExpr("account_id AS account_id_1"),
        "account_id_1",
        "left_semi",
    )
    deltas = union_all([old_pairs, pair_changes]).selectExpr(
        *PAIR_COLUMNS, "if(change = 'removed', -1, 1) AS step"
    )
    pairs = (
        deltas.repartition("block_key")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("step").alias("n_pairs"))
        .filter("n_pairs > 0")
    )
    joined = materialize(
        old_members.join(
            _build_clusters(pairs.sortWithinPartitions("block_key")),
            "account_id",
            "full",
        )
    )
    overlaps = joined.groupBy("old_cluster_id", "cluster_id").agg(
        count("*").alias("n_stayed")
    )
    with_overlaps = join_aggregates(
        joined, overlaps, ["old_cluster_id", "cluster_id"], "left"
    ).fillna(0)
    return with_overlaps.filter("n_stayed < greatest(old_cluster_size, cluster_size)")
