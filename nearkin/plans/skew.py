"""Skew-resistant joins between rows and their groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from nearkin.plans.frames import as_side, shuffle_partitions, side_columns
from nearkin.plans.scratch import materialize

SHARD_ROWS = 500
FAN_OUT_ROWS = 50


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join newly computed per-key aggregates back onto rows that may contain a hot key.

    Joining an aggregate directly ties each key to one task, which Spark cannot split, so the aggregates
    are materialized first. If they are small, Spark broadcasts them and the rows are not shuffled at
    all; otherwise both sides come from a plain shuffle, whose skewed partitions Spark can split.
    """
    return rows.join(materialize(aggregates), list(keys), how)


def fan_out(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    shard_rows: int = FAN_OUT_ROWS,
) -> DataFrame:
    """Join ``rows`` to ``partners`` when a key may produce far more output rows than it has input rows.

    Spark splits a join by input bytes, so it would process such a key in one task. Keys with many partners
    are salted into shards of about ``shard_rows`` rows. ``partners`` is read twice, so materialize it first.
    """
    shard_counts = _shard_counts(
        partners.groupBy(*keys).agg(count("*").alias("n_copies")), keys, shard_rows
    )
    if shard_counts is None:
        return rows.join(partners, list(keys))
    return _salted_join(rows, partners, list(keys), shard_counts)


def count_duplicates(
    rows: DataFrame, keys: Sequence[str], extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return a materialized table with one row per key, containing ``n_copies`` and any extra aggregates.

    Each file is sorted by any date keys, so that dates and the columns they determine compress well in later shuffles.
    """
    aggregates = {"n_copies": count("*"), **(extra_aggs or {})}
    groups = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    date_keys = [
        name for name, dtype in groups.dtypes if name in keys and dtype == "date"
    ]
    return materialize(groups.sortWithinPartitions(*date_keys) if date_keys else groups)


def pairs_per_link() -> Column:
    """Return the number of row pairs represented by a link between two duplicate groups, or ``within`` one."""
    return F.expr(
        "if(within, n_copies_1 * (n_copies_1 - 1) div 2, n_copies_1 * n_copies_2)"
    )


def with_self_links(cross_links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the cross-group links plus a self-link, flagged ``within``, for each group with more than one row."""
    pair_cols = side_columns(groups.columns, 1) + side_columns(groups.columns, 2)
    self_pairs = (
        groups.filter("n_copies > 1")
        .select(*groups.columns, *groups.columns)
        .toDF(*pair_cols)
    )
    self_links = self_pairs.selectExpr("*", "0 AS distance", "true AS within")
    return cross_links.selectExpr(
        *pair_cols, "distance", "false AS within"
    ).unionByName(self_links)


class DuplicateGroups:
    """Rows grouped by their deduplication keys.

    A similarity join compares ``groups``, so that a million duplicates cost the same as one row. Only
    callers that need individual rows join them back, using :meth:`expand`.

    Attributes:
        rows: The materialized input rows.
        groups: A materialized table with one row per group, with ``n_copies`` and the requested aggregates.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        extra_aggs: Mapping[str, Column] | None = None,
        shard_rows: int = SHARD_ROWS,
    ) -> None:
        self.keys = list(keys)
        self.shard_rows = shard_rows
        self.rows = materialize(rows)
        self.groups = count_duplicates(self.rows, keys, extra_aggs)

    def expand(self, links: DataFrame, *sides: int) -> DataFrame:
        """Join each link to every row of its group on each given side, adding the row's columns.

        Expanding a self-link on both sides yields all ordered pairs of the group's rows. Large
        groups are salted into shards of about ``shard_rows`` rows that are joined separately.
        """
        shard_counts = _shard_counts(self.groups, self.keys, self.shard_rows)
        for side in sides:
            rows = as_side(self.rows, side)
            keys = side_columns(self.keys, side)
            if shard_counts is None:
                links = links.join(rows, keys)
            else:
                links = _salted_join(
                    links, rows, keys, shard_counts.toDF(*keys, "_shards")
                )
        return links


def _shard_counts(
    groups: DataFrame, keys: Sequence[str], shard_rows: int
) -> DataFrame | None:
    """Return the materialized ``_shards`` count for each key that needs multiple shards, or None if none does."""
    hot_keys = groups.filter(col("n_copies") > shard_rows)
    shard_counts = hot_keys.select(
        *keys, ceil(col("n_copies") / shard_rows).alias("_shards")
    )
    return None if hot_keys.isEmpty() else materialize(shard_counts)


def _salted_join(
    links: DataFrame, rows: DataFrame, keys: list[str], shard_counts: DataFrame
) -> DataFrame:
    """Join on salted keys, assigning each row to one of its key's shards and replicating each link to all of them."""
    n_shards = coalesce("_shards", lit(1))
    salt = pmod(xxhash64(*rows.columns), n_shards).alias("_shard")
    all_salts = explode(sequence(lit(0), n_shards - 1)).alias("_shard")
    salted = rows.join(shard_counts, keys, "left").select(*rows.columns, salt)
    replicated = links.join(shard_counts, keys, "left").select(
        *links.columns, all_salts
    )
    partitioned = replicated.repartition(shuffle_partitions(links), *keys, "_shard")
    return partitioned.join(salted.hint("merge"), [*keys, "_shard"]).drop("_shard")
