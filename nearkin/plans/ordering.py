"""Row numbers, lag/lead values and running totals for groups too large for one window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize

PAGE_ROWS = 100_000


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, without loading a whole group into one task.

    The rows are range-partitioned, then sorted and numbered within each partition. Only the per-partition
    row counts go through a window, to compute each partition's offset. ``order_cols`` must have no ties and
    the group columns must not be null. With no group columns, all rows form one group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.min("_row").alias("first_row"), count("*").alias("n_rows")
    )
    rows_before = F.sum("n_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col("n_rows")
    offsets = partition_stats.select(
        *group_cols, "_slice", (rows_before - col("first_row") + 1).alias("_shift")
    )
    numbered = partitioned.join(offsets, [*group_cols, "_slice"])
    return numbered.select(*df.columns, (col("_row") + col("_shift")).alias(name))


def with_lag_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    column_offsets: Mapping[str, tuple[str, int]],
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns without loading a whole group into one task.

    ``column_offsets`` maps each new column to ``(column, offset)``; offset -1 is the previous row. Each
    group is split into pages that overlap by the largest offset, and each page is one window partition.
    """
    max_offset = max(abs(offset) for _, offset in column_offsets.values())
    pages_expr = f"sequence(greatest(_position - {max_offset}, 0) div {page_rows}, (_position + {max_offset}) div {page_rows})"
    paged = with_row_number(df, group_cols, order_cols, "_position").withColumn(
        "_page", explode(expr(pages_expr))
    )
    window = Window.partitionBy(*group_cols, "_page").orderBy("_position")
    lag_lead_cols = {
        name: (lead(column, offset) if offset > 0 else lag(column, -offset)).over(
            window
        )
        for name, (column, offset) in column_offsets.items()
    }
    return (
        paged.withColumns(lag_lead_cols)
        .filter(f"_page = _position div {page_rows}")
        .drop("_position", "_page")
    )


def with_prior_totals(
    df: DataFrame, events: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add to each row the totals of its group's strictly earlier events, without loading a group into one task.

    Every non-key column of ``events`` is summed, defaulting to 0 if there are no earlier events. Events are
    aggregated by ``order_col`` and range-partitioned, so a running sum never spans more than one partition.
    """
    keys = [*group_cols, order_col]
    value_cols = [column for column in events.columns if column not in keys]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in value_cols]

    def sum_preceding(
        subtotals: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return subtotals.withColumns(
            {name: F.sum(name).over(window) - col(name) for name in value_cols}
        )

    subtotals = union_all([events, df.select(*keys)]).groupBy(*keys).agg(*sum_exprs)
    partitioned = materialize(
        subtotals.repartitionByRange(*keys).withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*group_cols, "_slice"]
    offsets = sum_preceding(
        partitioned.groupBy(*partition_keys).agg(*sum_exprs), group_cols, "_slice"
    ).select(*partition_keys, struct(*value_cols).alias("_shift"))
    totals = sum_preceding(partitioned, partition_keys, order_col).join(
        offsets, partition_keys
    )
    totals = totals.selectExpr(
        *keys, *(f"{name} + _shift.{name} AS {name}" for name in value_cols)
    )
    return df.join(totals, keys, "left").fillna(0, value_cols)
