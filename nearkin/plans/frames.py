"""DataFrame transformation helpers shared by the operators.

In a table of pairs, the columns of the two sides are named ``<column>_1`` and ``<column>_2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, stack


def side_columns(columns: Iterable[str], side: int) -> list[str]:
    """Return the column names suffixed for one side of a pair."""
    return [f"{column}_{side}" for column in columns]


def as_side(df: DataFrame, side: int) -> DataFrame:
    """Rename every column with the suffix for one side of a pair."""
    return df.toDF(*side_columns(df.columns, side))


def unsuffixed_columns(columns: Iterable[str], side: int) -> list[Column]:
    """Return the given columns of one side of a pair, aliased without the suffix."""
    return [col(f"{column}_{side}").alias(column) for column in columns]


def is_ordered_pair(*columns: str) -> Column:
    """Return a predicate for whether side 1 sorts strictly before side 2, lexicographically by these columns."""
    head, *tail = columns
    first = col(f"{head}_1")
    second = col(f"{head}_2")
    return (
        (first < second) | ((first == second) & is_ordered_pair(*tail))
        if tail
        else first < second
    )


def swap_sides(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the two sides of each pair that matches the condition."""
    columns = pairs.columns
    base_names = [column[:-2] for column in columns if column.endswith("_1")]
    swap_map = {
        f"{base_name}_{side}": f"{base_name}_{3 - side}"
        for base_name in base_names
        for side in (1, 2)
    }
    return pairs.withColumn("_swap", condition).selectExpr(
        *(
            (
                f"if(_swap, {swap_map[name]}, {name}) AS {name}"
                if name in swap_map
                else name
            )
            for name in columns
        )
    )


def symmetrize_pairs(pairs: DataFrame, unless: Column | None = None) -> DataFrame:
    """Emit each pair followed by its reverse, in one pass. Pairs matching ``unless`` are emitted only once."""
    exploded = pairs.withColumn("_mirrored", expr("explode(array(false, true))"))
    if unless is not None:
        exploded = exploded.filter(~(col("_mirrored") & unless))
    return swap_sides(exploded, col("_mirrored")).drop("_mirrored")


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once per row.

    Spark inlines a derived column's expression into every filter on it, which repeats expensive
    parsing. Passing the values through a generator prevents this.
    """
    passthrough_cols = [column for column in df.columns if column not in columns]
    return df.select(
        *passthrough_cols, stack(lit(1), *columns.values()).alias(*columns)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def create_literal_grid(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Return the Cartesian product of short lists of literals, for use as the fixed rows of a report."""
    df = spark.range(1, numPartitions=1)
    for name, literals in values.items():
        df = df.withColumn(name, explode(lit(list(literals))))
    return df.select(*values)


def fill_missing_counts(counts: DataFrame, **keys: Sequence) -> DataFrame:
    """Return exactly one row per combination of the given keys, zero-filling those missing from ``counts``."""
    return (
        create_literal_grid(counts.sparkSession, **keys)
        .join(counts, list(keys), "left")
        .fillna(0)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for steps that are compute-heavy for their input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
