"""The article job: match a day's articles to near-duplicates in the daily fingerprint folders.

Lines are read from the folders of the run day and its lookback window. A line's own date, not its folder,
determines whether it belongs to the run day, and late-arriving lines are still match candidates.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from nearkin.filesystem import reserve_output_folder
from nearkin.functions.days import (
    as_day,
    day_literal,
    day_range,
    day_to_string,
    parse_day,
    add_days_clamped,
    get_window_days,
)
from nearkin.jobs.steps import ProgressTracker
from nearkin.operators.articles.fingerprints import ARTICLE_KEY, distinct_articles
from nearkin.operators.articles.matching import (
    ARTICLE_PAIR_SCHEMA,
    match_new_articles,
    match_history,
)
from nearkin.plans.concurrency import MAX_CONCURRENT_ACTIONS
from nearkin.plans.frames import fill_missing_counts
from nearkin.rules import ARTICLE_RULES, ArticleRules
from nearkin.sources.lines import (
    parse_fingerprint_lines,
    read_daily_folders,
    split_fingerprint_lines,
)
from nearkin.sources.reports import article_pair_line, write_lines
from nearkin.sources.tables import read_partitions, write_partitioned


def read_window(
    spark: SparkSession,
    input_dir: str,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Read lines from only the folders of the run day and its lookback window."""
    return read_daily_folders(
        spark, input_dir, get_window_days(run_day, rules.lookback_days)
    )


def check_window(
    lines: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Return one row per folder in the run's window, with a ``missing`` flag and valid, late and early line counts."""
    days = get_window_days(run_day, rules.lookback_days)
    folder_day = parse_day(col("partition_dt"))
    counts = (
        parse_fingerprint_lines(lines)
        .groupBy("partition_dt")
        .agg(
            count("*").alias("n_lines"),
            count("dt").alias("n_valid"),
            count_if(col("dt") < folder_day).alias("n_late"),
            count_if(col("dt") > folder_day).alias("n_early"),
            count_distinct(*ARTICLE_KEY).alias("n_articles"),
        )
    )
    report = fill_missing_counts(
        counts, partition_dt=[day_to_string(day) for day in days]
    )
    return report.select(
        folder_day.alias("folder_day"),
        (col("n_lines") == 0).alias("missing"),
        *counts.columns[1:],
    )


def pairs_of_day(
    spark: SparkSession,
    input_dir: str,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Return the near-duplicate article pairs for one run day."""
    articles = distinct_articles(
        split_fingerprint_lines(read_window(spark, input_dir, run_day, rules))
    )
    return match_new_articles(
        articles.withColumn("fresh", col("dt") == day_literal(run_day)),
        rules,
        any_lag=True,
    )


def run_article_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_day: date | str,
    run_id: str,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Publish a day's pairs as text under ``dt=<run day>/<run id>``, and return them with their ``line``.

    A rerun with the same run id overwrites that folder.
    """
    day_folder = f"{output_dir}/dt={day_to_string(as_day(run_day))}"
    return write_lines(
        pairs_of_day(spark, input_dir, run_day, rules),
        article_pair_line(),
        day_folder,
        run_id,
    )


def catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    first_day: date | str,
    last_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
    days_at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[date]:
    """Run the daily match for each unfinished day in a date range, and return the days processed.

    Each day's pairs are written to the Parquet folder ``run_day=<day>``, and the day is then marked
    finished even if it has no pairs. An interrupted day is overwritten by the next call. Rules that
    differ from the first call's are rejected, since they would be inconsistent with the finished days.
    """

    def process_day(day: date) -> None:
        folder = reserve_output_folder(spark, output_dir, f"run_day={day}")
        pairs_of_day(spark, input_dir, day, rules).write.mode("overwrite").parquet(
            folder
        )

    steps = {
        str(day): partial(process_day, day)
        for day in day_range(as_day(first_day), as_day(last_day))
    }
    return [
        as_day(day)
        for day in _get_day_tracker(spark, output_dir, rules).run(steps, days_at_once)
    ]


def read_catch_up_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the pairs for the days that :func:`catch_up` has finished, with their ``run_day``."""
    folders = [
        f"{output_dir}/run_day={day}"
        for day in _get_day_tracker(spark, output_dir).finished()
    ]
    return read_partitions(
        spark, output_dir, folders, f"run_day date, {ARTICLE_PAIR_SCHEMA}"
    )


def _get_day_tracker(
    spark: SparkSession, output_dir: str, rules: ArticleRules | None = None
) -> ProgressTracker:
    return ProgressTracker(spark, f"{output_dir}/_finished", rules)


def backfill(
    deliveries: DataFrame,
    output_dir: str,
    first_day: date | str = date.min,
    last_day: date | str = date.max,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Match a date range in a single join and write to the ``article_pairs`` table, partitioned by ``dt_1``.

    Only partitions within the range are overwritten. Returns the whole table.
    """
    start, end = as_day(first_day), as_day(last_day)
    in_window = deliveries.filter(
        col("dt").between(
            day_to_string(add_days_clamped(start, -rules.lookback_days)),
            day_to_string(end),
        )
    )
    pairs = match_history(distinct_articles(in_window), rules).filter(
        col("dt_1") >= day_literal(start)
    )
    return write_partitioned(
        pairs,
        output_dir,
        "article_pairs",
        "dt_1",
        covers=lambda day: start <= as_day(day) <= end,
    )
