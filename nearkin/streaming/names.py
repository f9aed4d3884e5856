"""Streaming jobs over the nickname change feed, which contains duplicates and arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from nearkin.functions.days import utc_day
from nearkin.operators.names.changes import last_change, with_trimmed_ids
from nearkin.operators.names.matching import match_within_blocks, with_name_features
from nearkin.operators.names.members import capped_members, clean_accounts
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize
from nearkin.rules import NAME_RULES, NameRules
from nearkin.sources.catalog import SCHEMAS
from nearkin.sources.store import DEFAULT_SHARDS, Transaction, Store
from nearkin.sources.tables import Table, get_partition_values
from nearkin.streaming.batches import create_store_writer, filter_new_rows

# Duplicates of a change have the same date, so deduplication only reads the batch's date partitions.
CHANGE_FEED = Table(
    "feed", f"{SCHEMAS['nickname_changes']}, changed_on date", "changed_on"
)
CURRENT_NICKNAMES = Table(
    "current_nicknames",
    "account_id string, nickname string, closed boolean, change_id bigint, changed_at timestamp,"
    " n_changes bigint, shard int",
    "shard",
)
ALERTS = Table(
    "alerts",
    "change_id bigint, other_account_id string, other_name string, account_id string, name string,"
    " distance int, changed_on date",
    "changed_on",
)


def _filter_new_changes(batch_df: DataFrame, store: Store) -> DataFrame:
    dated_df = materialize(
        with_trimmed_ids(batch_df).withColumn("changed_on", utc_day("changed_at"))
    )
    return materialize(filter_new_rows(store, CHANGE_FEED, dated_df, ["change_id"]))


def track_nicknames(
    feed: DataFrame, root: str, shards: int = DEFAULT_SHARDS
) -> DataStreamWriter:
    """Upsert each changed account's latest change and change count into ``current_nicknames``.

    Each micro-batch reads only the shards containing its accounts. For a large table, set ``shards`` well above
    the number of accounts per batch. The shard count is fixed by the first batch.
    """

    def process_batch(
        batch_df: DataFrame, store: Store, transaction: Transaction
    ) -> None:
        new_df = _filter_new_changes(batch_df, store).withColumns(
            {"n_changes": lit(1), "shard": store.shard_of("account_id")}
        )
        stored_df = store.read(CURRENT_NICKNAMES, get_partition_values(new_df, "shard"))
        current_df = (
            union_all(
                [
                    new_df,
                    stored_df.join(
                        new_df.select("account_id").distinct(),
                        "account_id",
                        "left_semi",
                    ),
                ]
            )
            .groupBy("account_id", "shard")
            .agg(last_change(), F.sum("n_changes").alias("n_changes"))
            .select("*", "last.*")
            .withColumn("nickname", when(~col("closed"), col("nickname")))
        )
        transaction.append(CHANGE_FEED, new_df)
        transaction.upsert(CURRENT_NICKNAMES, current_df, ["account_id"])

    return create_store_writer(feed, root, process_batch, shards=shards)


def alert_on_lookalikes(
    feed: DataFrame, members: DataFrame, root: str, rules: NameRules = NAME_RULES
) -> DataStreamWriter:
    """Append a row to ``alerts`` for each fuzzy match between a new nickname and a member of another account.

    ``members`` is static, and only its blocks below the size cap are compared.
    """
    existing_names_df = materialize(
        with_name_features(capped_members(members, rules), rules)
    )

    def process_batch(
        batch_df: DataFrame, store: Store, transaction: Transaction
    ) -> None:
        new_df = _filter_new_changes(batch_df, store)
        new_names_df = with_name_features(
            clean_accounts(new_df.filter("NOT closed"), rules), rules
        )
        alerts_df = match_within_blocks(
            new_names_df, existing_names_df, expr("account_id_1 <> account_id_2"), rules
        ).selectExpr(
            *(
                f"{column}_1 AS {column}"
                for column in ("change_id", "changed_on", "account_id", "name")
            ),
            "account_id_2 AS other_account_id",
            "name_2 AS other_name",
            "distance",
        )
        transaction.append(CHANGE_FEED, new_df)
        transaction.append(ALERTS, alerts_df)

    return create_store_writer(feed, root, process_batch)
