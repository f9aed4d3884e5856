"""Inputs shared by multiple queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearkin import filesystem
from nearkin.operators.articles.fingerprints import (
    distinct_articles,
    filter_lookback_window,
)
from nearkin.operators.names.matching import similar_names
from nearkin.operators.names.members import distinct_members
from nearkin.plans.scratch import materialize, new_scratch_folder
from nearkin.sources.catalog import read_table
from nearkin.sources.replay import export_lines

# Default run day for the daily queries.
RUN_DAY = date(2024, 3, 2)
RUN_ID = "query"


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members from the ``accounts`` table."""
    return distinct_members(read_table(spark, data_dir, "accounts"))


def stored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the members so that operators can read them several times without repeating the cleaning."""
    return materialize(members(spark, data_dir))


def name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of similar names in the ``accounts`` table."""
    return similar_names(stored_members(spark, data_dir))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct articles from the ``fingerprints`` table."""
    return distinct_articles(read_table(spark, data_dir, "fingerprints"))


def window_articles(
    spark: SparkSession, data_dir: str, run_day: date | str
) -> DataFrame:
    """Return the articles for a run day and its lookback window; the date filter is pushed down to the scan."""
    return distinct_articles(
        filter_lookback_window(read_table(spark, data_dir, "fingerprints"), run_day)
    )


def export_text_files(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[str, DataFrame]:
    """Export a table of archived lines to text files; return the folder and the rows containing line breaks."""
    export_path = new_scratch_folder(spark, table)
    return export_path, export_lines(read_table(spark, data_dir, table), export_path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a scratch folder that lasts for the application's lifetime.

    Reject a folder on a file system that the session cannot access.
    """
    return (
        filesystem.validate_filesystem(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, "output")
    )


def require_empty_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Resolve the output folder and raise if it is not empty, for queries that build tables from scratch."""
    output_path = resolve_output_folder(spark, output_dir)
    if filesystem.has_content(spark, output_path):
        raise FileExistsError(f"{output_path} is not empty")
    return output_path
