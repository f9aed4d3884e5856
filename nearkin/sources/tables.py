"""Plain Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from nearkin import filesystem
from nearkin.plans.scratch import materialize


@dataclass(frozen=True)
class Table:
    """A table definition: folder name, DDL schema and partition column (a day, month or shard)."""

    name: str
    schema: str
    partition_by: str

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()


def read_partitions(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given partition folders of a table, with columns in schema order."""
    reader = spark.read.schema(schema)
    if folders:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*folders).select(*StructType.fromDDL(schema).fieldNames())


def write_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the table ``<root>/<name>`` and read it back."""
    path = filesystem.reserve_output_folder(rows.sparkSession, root, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer partitioned by ``column``, rebalanced so small partitions get one file and large ones many."""
    return rows.hint("rebalance", column).write.partitionBy(column)


def write_partitioned(
    rows: DataFrame,
    root: str,
    name: str,
    column: str,
    covers: Callable[[str], bool] = lambda value: True,
) -> DataFrame:
    """Write the table ``<root>/<name>`` partitioned by day or month, and read it back.

    Args:
        covers: Predicate selecting the existing partition values that belong to this run. Those partitions
            are overwritten, or truncated if the run has no rows for them; all others are left unchanged.
    """
    spark = rows.sparkSession
    path = filesystem.reserve_output_folder(spark, root, name)
    prefix = f"{column}="
    existing = {
        folder.removeprefix(prefix)
        for folder in filesystem.list_names(spark, path)
        if folder.startswith(prefix)
    }
    to_truncate = set(filter(covers, existing))
    if to_truncate:
        rows = materialize(rows)
        to_truncate -= set(get_partition_values(rows, column))
    partitioned_writer(rows, column).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    for value in to_truncate:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{prefix}{value}"
        )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Return the distinct values of a day, month or shard column, formatted as in partition folder names."""
    return sorted(
        value
        for (value,) in rows.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    )
