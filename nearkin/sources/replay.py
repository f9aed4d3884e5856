"""Replay archived tables in their original file format, for jobs that read files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, percentile_approx

from nearkin.functions.text import has_line_break

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def export_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Append each ``line`` to a folder of text files, partitioned by day if there is a ``partition_dt`` column.

    Returns the rows that could not be exported because they contain a line break.
    """
    line = col("line")
    partition_columns = ["dt"] if "partition_dt" in lines.columns else []
    valid = lines.filter(~has_line_break(line)).withColumnRenamed("partition_dt", "dt")
    valid.filter(~line.startswith(BYTE_ORDER_MARK)).write.mode("append").partitionBy(
        *partition_columns
    ).text(folder)
    # Readers strip a file's leading BOM, so a line that starts with one gets its own file and an extra BOM.
    bom_lines = valid.filter(line.startswith(BYTE_ORDER_MARK)).withColumn(
        "line", concat(lit(BYTE_ORDER_MARK), line)
    )
    if not bom_lines.isEmpty():
        bom_lines.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
            *partition_columns
        ).text(folder)
    return lines.filter(has_line_break(line))


def split_into_batches(
    df: DataFrame, arrival: Column, n_batches: int = 3
) -> Iterator[DataFrame]:
    """Split rows into consecutive batches of similar size by a numeric ``arrival``. Nulls go in the first batch."""
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = df.agg(percentile_approx(arrival, quantiles, 100)).first()[0] or []
    batch_index = sum(
        ((arrival > bound).eqNullSafe(True).cast("int") for bound in bounds), lit(0)
    )
    for index in range(n_batches):
        yield df.filter(batch_index == index)
