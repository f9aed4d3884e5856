"""Incrementally update the stored accounts and their look-alike pairs from the change feed.

Each account row records the last change applied to it, and closed accounts are kept as tombstones. Stale
and duplicate changes are therefore ignored, and the result does not depend on the feed's order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit

from nearkin.functions.names import block_key
from nearkin.functions.text import trim_blanks
from nearkin.operators.names.changes import last_change, with_trimmed_ids
from nearkin.operators.names.matching import similar_names
from nearkin.operators.names.members import MEMBER_COLUMNS, clean_accounts
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize
from nearkin.rules import NAME_RULES, NameRules
from nearkin.sources.store import Transaction, Store
from nearkin.sources.tables import Table, get_partition_values

ACCOUNTS = Table(
    "accounts",
    "account_id string, nickname string, closed boolean, change_id bigint, changed_at timestamp,"
    " in_dump boolean, shard int",
    "shard",
)
NAME_PAIRS = Table(
    "name_pairs",
    "block_key string, account_id_1 string, name_1 string, account_id_2 string, name_2 string, distance int, shard int",
    "shard",
)


def dump_to_account_rows(store: Store, snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot of ``account_id`` and ``nickname`` to the accounts table schema."""
    accounts = with_trimmed_ids(snapshot).select("account_id", "nickname").distinct()
    accounts = accounts.selectExpr(
        "*",
        "false AS closed",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
        "true AS in_dump",
    )
    return accounts.withColumn("shard", store.shard_of("account_id"))


def store_accounts(store: Store, snapshot: DataFrame) -> None:
    """Overwrite the accounts table with a snapshot."""
    with store.commit() as txn:
        txn.replace(
            ACCOUNTS, dump_to_account_rows(store, snapshot), store.partitions(ACCOUNTS)
        )


def read_active_accounts(store: Store) -> DataFrame:
    """Read the accounts that are not closed, with their ``origin`` and latest ``change_id``."""
    origin_expr = "CASE WHEN change_id IS NULL THEN 'kept' WHEN in_dump THEN 'updated' ELSE 'inserted' END AS origin"
    return (
        store.read(ACCOUNTS)
        .filter("NOT closed")
        .selectExpr("account_id", "nickname", origin_expr, "change_id")
    )


def merge_changes(store: Store, feed: DataFrame) -> None:
    """Apply a change feed batch of account creations, renames and closures in a single commit."""
    with store.commit() as txn:
        txn.upsert(ACCOUNTS, _get_account_upserts(store, feed)[0], ["account_id"])


def _get_account_upserts(store: Store, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return upserts for accounts with a newer change than the stored one, and the stored rows of all feed accounts."""
    latest_changes = (
        with_trimmed_ids(feed)
        .groupBy("account_id")
        .agg(last_change())
        .select("account_id", "last.*")
    )
    latest_changes = materialize(
        latest_changes.withColumn("shard", store.shard_of("account_id"))
    )
    candidates = store.read(ACCOUNTS, get_partition_values(latest_changes, "shard"))
    affected_accounts = materialize(
        candidates.join(latest_changes, "account_id", "left_semi")
    )
    stored_versions = affected_accounts.groupBy("account_id").agg(
        F.max("changed_at").alias("stored_at"),
        F.max("change_id").alias("stored_id"),
        F.max("in_dump").alias("in_dump"),
    )
    is_newer = expr(
        "stored_id IS NULL OR (changed_at, change_id) > (stored_at, stored_id)"
    )
    upserts = latest_changes.join(stored_versions, "account_id", "left").filter(
        is_newer
    )
    return (
        upserts.fillna({"in_dump": False}).select(*ACCOUNTS.columns),
        affected_accounts,
    )


def store_name_pairs(store: Store, rules: NameRules = NAME_RULES) -> None:
    """Compute and store the look-alike pairs for all active accounts."""
    pairs = build_sharded_pairs(
        store, clean_accounts(read_active_accounts(store), rules), rules
    )
    with store.commit() as txn:
        txn.replace(NAME_PAIRS, pairs, store.partitions(NAME_PAIRS))


class PairRefresh:
    """Incremental update to the stored accounts and their pairs for one change feed batch.

    Only member rows of changed accounts are rematched, each within its block. A block that crosses the
    size cap is fully recomputed, because crossing it also adds or removes pairs of unchanged members.

    Attributes:
        updates: The rows to upsert for the changed accounts.
        difference: The pairs whose ``change`` is ``added`` or ``removed``.
    """

    def __init__(
        self, store: Store, feed: DataFrame, rules: NameRules = NAME_RULES
    ) -> None:
        upserts, affected_accounts = _get_account_upserts(store, feed)
        self.updates = materialize(upserts)
        old_rows = affected_accounts.filter("NOT closed").join(
            self.updates, "account_id", "left_semi"
        )
        deltas = [
            old_rows.withColumn("step", lit(-1)),
            self.updates.filter("NOT closed").withColumn("step", lit(1)),
        ]
        deltas = materialize(
            clean_accounts(union_all(deltas), rules).select(*MEMBER_COLUMNS, "step")
        )
        members = materialize(_get_affected_block_members(store, deltas, rules))
        blocks = materialize(
            _get_changed_blocks(members, rules).withColumn(
                "shard", store.shard_of("block_key")
            )
        )

        flagged_members = members.filter("is_member").join(
            blocks.filter("is_compared").drop("shard"), "block_key"
        )
        flagged_members = materialize(
            flagged_members.selectExpr(*MEMBER_COLUMNS, "crosses OR moved AS due")
        )
        new_pairs = similar_names(flagged_members, rules, "due").withColumn(
            "shard", store.shard_of("block_key")
        )
        stored = store.read(NAME_PAIRS, get_partition_values(blocks, "shard")).join(
            blocks.drop("shard"), "block_key"
        )
        old_pairs = stored.filter(
            "crosses OR arrays_overlap(movers, array(account_id_1, account_id_2))"
        )
        self.difference = materialize(
            _diff_pairs(old_pairs.select(*NAME_PAIRS.columns), new_pairs)
        )

    def apply(self, txn: Transaction) -> None:
        """Write only the changed accounts and pairs."""
        txn.upsert(ACCOUNTS, self.updates, ["account_id"])
        txn.upsert(
            NAME_PAIRS,
            self.difference,
            NAME_PAIRS.columns,
            removed=col("change") == "removed",
        )


def _get_affected_block_members(
    store: Store, deltas: DataFrame, rules: NameRules
) -> DataFrame:
    """Return the old and new members of blocks with removals (``step`` -1) or additions (``step`` 1).

    Only accounts in these blocks are cleaned.
    """
    active_accounts = (
        store.read(ACCOUNTS).filter("NOT closed").select("account_id", "nickname")
    )
    keyed = active_accounts.withColumn(
        "block_key", block_key(trim_blanks("nickname"), rules.prefix_len)
    )
    stored_members = clean_accounts(
        keyed.join(deltas.select("block_key").distinct(), "block_key", "left_semi"),
        rules,
    )
    return (
        union_all([stored_members.selectExpr(*MEMBER_COLUMNS, "0 AS step"), deltas])
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            expr("bool_or(step = 0) AS was_member"),
            expr("bool_or(step = 1) OR NOT bool_or(step = -1) AS is_member"),
            expr("bool_or(step <> 0) AS moved"),
        )
    )


def _get_changed_blocks(members: DataFrame, rules: NameRules) -> DataFrame:
    """Return the blocks that are below the size cap before or after the update.

    ``crosses`` flags blocks that cross the cap. For the others, ``movers`` lists the changed account ids.
    """
    was_below_cap, is_below_cap = (
        count_if(column) < rules.block_cap for column in ("was_member", "is_member")
    )
    cap_flags = members.groupBy("block_key").agg(
        is_below_cap.alias("is_compared"),
        (was_below_cap != is_below_cap).alias("crosses"),
    )
    blocks = materialize(cap_flags.filter("is_compared OR crosses"))
    changes = (
        members.filter("moved")
        .join(blocks.filter("NOT crosses"), "block_key", "left_semi")
        .groupBy("block_key")
    )
    return blocks.join(
        changes.agg(collect_set("account_id").alias("movers")), "block_key", "left"
    )


def refresh_name_pairs(
    store: Store, feed: DataFrame, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Merge a change feed batch into the stored accounts and their pairs, and return the changed pairs."""
    refresh = PairRefresh(store, feed, rules)
    with store.commit() as txn:
        refresh.apply(txn)
    return refresh.difference.drop("shard")


def build_sharded_pairs(
    store: Store, cleaned_accounts: DataFrame, rules: NameRules
) -> DataFrame:
    """Compute the look-alike pairs for cleaned accounts, in the name pairs table schema."""
    members = materialize(cleaned_accounts.select(*MEMBER_COLUMNS).distinct())
    return similar_names(members, rules).withColumn(
        "shard", store.shard_of("block_key")
    )


def _diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return the symmetric difference of the two pair sets, with ``change`` set to ``added`` or ``removed``."""
    return (
        union_all(
            [
                new_pairs.withColumn("step", lit(1)),
                old_pairs.withColumn("step", lit(-1)),
            ]
        )
        .groupBy(*NAME_PAIRS.columns)
        .agg(
            expr(
                "CASE sum(step) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' END AS change"
            )
        )
        .filter("change IS NOT NULL")
    )
