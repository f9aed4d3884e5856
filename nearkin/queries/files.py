"""Queries that run the file-based jobs on archived lines replayed as text files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearkin.functions.days import as_day
from nearkin.jobs import articles, loading, names, repost_tables
from nearkin.operators.names.matching import similar_names
from nearkin.operators.names.members import oversized_members
from nearkin.queries.inputs import (
    RUN_DAY,
    RUN_ID,
    resolve_output_folder,
    export_text_files,
)
from nearkin.sources import lines, reports
from nearkin.sources.catalog import read_posts, read_table


def scan_accounts_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the account export into a table, quarantining invalid lines; return each line with its status."""
    input_path, multiline_rows = export_text_files(spark, data_dir, "account_lines")
    all_lines = lines.read_lines(spark, input_path).unionByName(multiline_rows)
    return loading.load_account_lines(
        all_lines, resolve_output_folder(spark, output_dir)
    )


def scan_fingerprints_tsv(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all daily partitions into a table, quarantining invalid lines; return each line with its status."""
    input_path, multiline_rows = export_text_files(spark, data_dir, "fingerprint_lines")
    all_lines = (
        lines.read_daily_folders(spark, input_path)
        .fillna({"partition_dt": ""})
        .unionByName(multiline_rows)
    )
    return loading.load_fingerprint_lines(
        all_lines, resolve_output_folder(spark, output_dir), strict
    )


def scan_lookback_window(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Report the status of the seven partitions that a daily run will read."""
    input_path, multiline_rows = export_text_files(spark, data_dir, "fingerprint_lines")
    return articles.check_window(
        articles.read_window(spark, input_path, run_day).unionByName(multiline_rows),
        run_day,
    )


def fingerprint_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw deliveries into an articles table, quarantining invalid rows; return one row per article."""
    return loading.load_deliveries(
        read_table(spark, data_dir, "fingerprints"),
        resolve_output_folder(spark, output_dir),
    )


def similar_names_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the name job end to end; return one row per published pair, with its text line."""
    input_path, _ = export_text_files(spark, data_dir, "account_lines")
    return names.run_name_job(
        spark, input_path, resolve_output_folder(spark, output_dir), RUN_ID
    ).pairs


def oversized_blocks_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the name job's oversized block report; return one row per listed member."""
    input_path, _ = export_text_files(spark, data_dir, "account_lines")
    return names.publish_oversized_blocks(
        names.read_members(spark, input_path),
        resolve_output_folder(spark, output_dir),
        RUN_ID,
    )


def near_duplicate_articles_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date | str = RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the article job end to end; return one row per published pair, with its text line."""
    input_path, _ = export_text_files(spark, data_dir, "fingerprint_lines")
    return articles.run_article_job(
        spark, input_path, resolve_output_folder(spark, output_dir), run_day, RUN_ID
    )


def article_job_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = date(2024, 2, 25),
    last_day: date | str = date(2024, 3, 5),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the article job over a date range, stopping halfway and resuming; return one row per day and pair."""
    input_path, _ = export_text_files(spark, data_dir, "fingerprint_lines")
    start_date = as_day(first_day)
    end_date = as_day(last_day)
    output_path = resolve_output_folder(spark, output_dir)
    for stop_date in (start_date + (end_date - start_date) // 2, end_date):
        articles.catch_up(spark, input_path, output_path, start_date, stop_date)
    return articles.read_catch_up_pairs(spark, output_path)


def near_duplicate_articles_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill matches for the full history and publish them partitioned by day."""
    return articles.backfill(
        read_table(spark, data_dir, "fingerprints"),
        resolve_output_folder(spark, output_dir),
    )


def repost_tables_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the eight repost tables from the posts; return one row per table and period written."""
    return repost_tables.build_repost_tables(
        read_posts(spark, data_dir), resolve_output_folder(spark, output_dir), RUN_ID
    )


def sink_oversized_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the oversized block report; return one row per output line, with its length."""
    input_path, _ = export_text_files(spark, data_dir, "account_lines")
    oversized = oversized_members(names.read_members(spark, input_path))
    return reports.write_block_report(
        oversized, resolve_output_folder(spark, output_dir), RUN_ID
    )


def sink_name_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the name pairs to text files and read them back as a downstream consumer would."""
    input_path, _ = export_text_files(spark, data_dir, "account_lines")
    output_path = resolve_output_folder(spark, output_dir)
    reports.write_lines(
        similar_names(names.read_members(spark, input_path)),
        reports.name_pair_line(),
        output_path,
        RUN_ID,
    )
    return reports.read_name_pairs(spark, f"{output_path}/{RUN_ID}")


def sink_article_pairs(
    spark: SparkSession,
    data_dir: str,
    run_day: date | str = RUN_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a day's article pairs to text files and read them back as a downstream consumer would."""
    input_path, _ = export_text_files(spark, data_dir, "fingerprint_lines")
    output_path = resolve_output_folder(spark, output_dir)
    reports.write_lines(
        articles.pairs_of_day(spark, input_path, run_day),
        reports.article_pair_line(),
        output_path,
        RUN_ID,
    )
    return reports.read_article_pairs(spark, f"{output_path}/{RUN_ID}")
