"""Streams that ingest fingerprint lines and posts as articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from nearkin import filesystem
from nearkin.functions.days import format_day
from nearkin.functions.labels import is_ok, add_status_check
from nearkin.jobs.article_updates import ARTICLES
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.articles.posts import fingerprint_posts, with_post_status
from nearkin.plans.scratch import materialize
from nearkin.sources.lines import parse_fingerprint_lines
from nearkin.sources.reports import article_line
from nearkin.sources.store import Transaction, Store
from nearkin.sources.tables import Table, partitioned_writer
from nearkin.streaming.batches import create_store_writer, filter_new_rows

REJECTED_LINES = Table(
    "rejected_lines", "partition_dt string, line string, status string", "status"
)
POST_LINES = Table("post_lines", "post_id bigint, dt date, line string", "dt")
REJECTED_POSTS = Table(
    "rejected_posts",
    "post_id bigint, account_id string, sent_at timestamp, status string",
    "status",
)


def ingest_fingerprint_lines(lines: DataFrame, root: str) -> DataStreamWriter:
    """Store deduplicated articles from a stream of fingerprint lines, and quarantine invalid lines."""

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        parsed = materialize(batch)
        txn.append(
            ARTICLES,
            filter_new_rows(store, ARTICLES, parsed.filter(is_ok()), ARTICLE_KEY),
        )
        txn.append(REJECTED_LINES, parsed.filter(~is_ok()))

    return create_store_writer(parse_fingerprint_lines(lines), root, process_batch)


def write_posts_to_daily_folders(
    posts: DataFrame, root: str, output_dir: str
) -> DataStreamWriter:
    """Fingerprint each post once and append its line to the ``dt=yyyyMMdd`` folder for its day.

    The output is plain text that any reader can consume, so a batch's files are staged under the root
    and moved into place only after the batch commits. A restart moves any files that are still staged.
    """

    def process_batch(batch: DataFrame, store: Store, txn: Transaction) -> None:
        status = add_status_check("bad_account", col("account_id").rlike(r"[\t\r\n]"))
        validated = materialize(
            with_post_status(fingerprint_posts(batch)).withColumn("status", status)
        )
        lines = validated.filter(is_ok()).withColumn("line", article_line())
        new_lines = materialize(filter_new_rows(store, POST_LINES, lines, ["post_id"]))
        writer = partitioned_writer(
            new_lines.select("line", format_day("dt").alias("dt")), "dt"
        )
        staging_dir = f"{root}/staged/{store.latest.version + 1}"
        writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
            staging_dir
        )
        txn.append(POST_LINES, new_lines)
        txn.append(
            REJECTED_POSTS,
            filter_new_rows(
                store, REJECTED_POSTS, validated.filter(~is_ok()), ["post_id"]
            ),
        )

    def publish_staged_files(store: Store) -> None:
        staging_dir = f"{root}/staged/{store.latest.version}"
        for partition in filesystem.list_names(store.spark, staging_dir):
            for name in filesystem.list_names(
                store.spark, f"{staging_dir}/{partition}"
            ):
                filesystem.move(
                    store.spark,
                    f"{staging_dir}/{partition}/{name}",
                    f"{output_dir}/{partition}/{name}",
                )

    return create_store_writer(
        posts, root, process_batch, after_commit=publish_staged_files
    )
