"""The platform's input tables, each stored in the data folder as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin import filesystem

SINGLE_TASK_MAX_BYTES = 128 << 20
_CHANGE_FEED_SCHEMA = "change_id bigint, account_id string, nickname string, closed boolean, changed_at timestamp"
SCHEMAS = {
    "accounts": "account_id string, nickname string",
    "account_lines": "line string",
    "nickname_changes": _CHANGE_FEED_SCHEMA,
    "personal_nickname_changes": _CHANGE_FEED_SCHEMA,
    "protected_names": "name_id bigint, nickname string",
    "fingerprints": "account_id string, simhash string, dt string, loaded_at timestamp",
    "fingerprint_lines": "line string, partition_dt string",
    "posts": "post_id bigint, account_id string, sent_at timestamp, body string",
    "reported_hashes": "report_id bigint, simhash string",
    "name_pair_reviews": (
        "review_id bigint, nickname_1 string, nickname_2 string, reviewed_at timestamp, imitation boolean"
    ),
    "account_reviews": "review_id bigint, account_id string, reviewed_at timestamp, abusive boolean",
    "post_pair_reviews": "review_id bigint, post_id_1 bigint, post_id_2 bigint, is_copy boolean",
    "partner_fingerprints": "account_id string, simhash string, dt string, loaded_at timestamp",
    "takeover_reviews": "review_id bigint, account_id string, dt string, reviewed_at timestamp, taken_over boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``posts``. A single small file is repartitioned across all cores, as text processing is CPU-bound."""
    posts = read_table(spark, data_dir, "posts")
    if filesystem.is_small_file(
        spark, f"{data_dir}/posts.parquet", SINGLE_TASK_MAX_BYTES
    ):
        return posts.repartition(spark.sparkContext.defaultParallelism)
    return posts


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a landing folder using the named table's schema."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(landing_dir)
