"""Queries that replay an archived table through a streaming job and return the job's output table.

The table is replayed in several batches, in arrival order. The stream is stopped after each batch
and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from nearkin import filesystem
from nearkin.jobs.article_updates import ARTICLES
from nearkin.plans.scratch import new_scratch_folder
from nearkin.queries import inputs
from nearkin.sources.catalog import read_table, stream_table
from nearkin.sources.lines import stream_daily_folders
from nearkin.sources.replay import export_lines, split_into_batches
from nearkin.sources.store import Store
from nearkin.streaming import articles, ingest, names
from nearkin.streaming.batches import run_available_batches

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

ARRIVAL_ORDER = {
    "fingerprints": "unix_micros(loaded_at)",
    "fingerprint_lines": "try_cast(partition_dt AS bigint)",
    "nickname_changes": "change_id",
    "posts": "unix_micros(sent_at)",
}


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamingJob,
    output_dir: str | None,
) -> Store:
    """Replay a table through a streaming job in batches and return the job's store.

    Fingerprint lines are written as text files, except those containing a line break, which must go through Parquet.
    """
    store_root = inputs.require_empty_output_folder(spark, output_dir)
    parquet_landing_dir = new_scratch_folder(spark, table)
    text_landing_dir = new_scratch_folder(spark, table)
    has_text_source = table == "fingerprint_lines"
    filesystem.create_folder(spark, parquet_landing_dir)
    stream_df = stream_table(spark, parquet_landing_dir, table)
    if has_text_source:
        filesystem.create_folder(spark, text_landing_dir)
        stream_df = stream_df.unionByName(stream_daily_folders(spark, text_landing_dir))
    writer = job(stream_df, store_root)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, table), expr(ARRIVAL_ORDER[table])
    ):
        parquet_df = (
            export_lines(batch_df, text_landing_dir) if has_text_source else batch_df
        )
        parquet_df.write.mode("append").parquet(parquet_landing_dir)
        run_available_batches(writer)
    return Store(spark, store_root)


def stream_fingerprint_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest fingerprint files as they arrive and return the deduplicated articles."""
    return _replay_table(
        spark,
        data_dir,
        "fingerprint_lines",
        ingest.ingest_fingerprint_lines,
        output_dir,
    ).read(ARTICLES)


def stream_post_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the line written to the daily fingerprint folders for each post."""

    def build_writer(posts_df: DataFrame, store_root: str) -> DataStreamWriter:
        return ingest.write_posts_to_daily_folders(
            posts_df, store_root, f"{store_root}/folders"
        )

    return _replay_table(spark, data_dir, "posts", build_writer, output_dir).read(
        ingest.POST_LINES
    )


def stream_near_duplicate_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the near-duplicate pairs emitted for articles that arrive at most three days late."""
    return _replay_table(
        spark, data_dir, "fingerprints", articles.match_articles, output_dir
    ).read(articles.LIVE_PAIRS)


def stream_repeat_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the running article and repost counts per account and day."""
    return _replay_table(
        spark, data_dir, "fingerprints", articles.count_repeats, output_dir
    ).read(articles.DAILY_COUNTS)


def stream_crowded_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return warnings for band buckets that grow large within a seven-day sliding window."""
    return _replay_table(
        spark, data_dir, "fingerprints", articles.watch_buckets, output_dir
    ).read(articles.WARNINGS)


def stream_repost_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fingerprints delivered at least ten times on a single load date."""
    return _replay_table(
        spark, data_dir, "fingerprints", articles.watch_bursts, output_dir
    ).read(articles.BURSTS)


def stream_reported_hash_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running counts of matching articles and accounts for each article reported as stolen."""

    def build_writer(fingerprints_df: DataFrame, store_root: str) -> DataStreamWriter:
        return articles.count_reported_hits(
            fingerprints_df, read_table(spark, data_dir, "reported_hashes"), store_root
        )

    return (
        _replay_table(spark, data_dir, "fingerprints", build_writer, output_dir)
        .read(articles.TALLIES)
        .drop("shard")
    )


def stream_name_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the alerts raised when an account's new nickname is similar to an existing account's."""

    def build_writer(changes_df: DataFrame, store_root: str) -> DataStreamWriter:
        return names.alert_on_lookalikes(
            changes_df, inputs.stored_members(spark, data_dir), store_root
        )

    return (
        _replay_table(spark, data_dir, "nickname_changes", build_writer, output_dir)
        .read(names.ALERTS)
        .drop("changed_on")
    )


def stream_current_nicknames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current nickname and change count for each account in the change feed."""
    store = _replay_table(
        spark, data_dir, "nickname_changes", names.track_nicknames, output_dir
    )
    return store.read(names.CURRENT_NICKNAMES).drop("shard")
