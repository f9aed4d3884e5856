"""Queries on fingerprints and posts: matching, provenance and tuning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from nearkin.functions.hashes import count_shared_bands
from nearkin.jobs.moderation import publish_feed
from nearkin.operators import estimates
from nearkin.operators.articles import (
    diagnostics,
    fingerprints,
    matching,
    posts,
    provenance,
    rewrites,
    screening,
)
from nearkin.plans.buckets import BucketLimits
from nearkin.queries import inputs
from nearkin.queries.inputs import RUN_DAY
from nearkin.rules import ARTICLE_RULES
from nearkin.sources.catalog import read_posts, read_table

# Tile every bucket that exceeds a single tile of 20 run-day entries by 1,000 window entries.
SMALL_TILES = BucketLimits(
    left_rows=20, right_rows=1000, tolerated_pairs=0, max_splits=0
)


def _shared_bands() -> Column:
    return count_shared_bands("simhash_1", "simhash_2", ARTICLE_RULES.bands)


def fingerprint_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four band values of each article."""
    return fingerprints.explode_bands(inputs.articles(spark, data_dir))


def near_duplicate_articles(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Pair the run day's articles with their near-duplicates from that day and the previous six days."""
    pairs = matching.match_day(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )
    return pairs.withColumn("shared_bands", _shared_bands())


def near_duplicate_articles_tiled(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Return the daily near-duplicate pairs, using small tiles for hot buckets instead of splitting them."""
    return matching.match_day(
        inputs.window_articles(spark, data_dir, run_day), run_day, limits=SMALL_TILES
    )


def near_duplicate_articles_full_recall(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Return the daily pairs with full recall; ``banded`` is false for pairs that four bands miss."""
    window_articles = inputs.window_articles(spark, data_dir, run_day)
    pairs = matching.match_day(
        window_articles, run_day, ARTICLE_RULES.with_full_recall()
    )
    return pairs.withColumn("banded", _shared_bands() > 0)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct matching pairs across the full history, with their shared band counts."""
    pairs = matching.match_history(inputs.articles(spark, data_dir))
    return pairs.withColumn("shared_bands", _shared_bands()).drop("distance")


def pair_orient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching pairs across the full history, later article first, with the lag in days."""
    pairs = matching.match_history(inputs.articles(spark, data_dir))
    return pairs.drop("distance").selectExpr("*", "datediff(dt_1, dt_2) AS lag_days")


def reported_hash_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all articles that are near-duplicates of a fingerprint reported as stolen."""
    reports = read_table(spark, data_dir, "reported_hashes")
    return screening.reported_hash_matches(reports, inputs.articles(spark, data_dir))


def simhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SimHash of every post with at least one word."""
    fingerprinted = posts.fingerprint_posts(read_posts(spark, data_dir))
    return fingerprinted.filter("n_features > 0").select(
        "post_id", "account_id", "dt", "simhash", "n_features"
    )


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate pairs by post ID, so that a moderator can open both posts."""
    return posts.match_posts(read_posts(spark, data_dir))


def rewritten_post_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair posts with recent posts that have a word Jaccard similarity of at least 0.6 but no fingerprint match."""
    return rewrites.rewritten_pairs(read_posts(spark, data_dir))


def post_pair_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check near-duplicate post pairs by comparing their text."""
    posts_df = read_posts(spark, data_dir)
    return posts.compare_texts(posts.match_posts(posts_df), posts_df)


def article_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repost with its earliest near-duplicate in the lookback window."""
    return provenance.first_sources(inputs.articles(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each repost through its chain of copies to the root article."""
    return provenance.repost_chains(inputs.articles(spark, data_dir))


def repost_free_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a deduplicated feed, mapping each suppressed article to the one shown in its place."""
    output_path = inputs.resolve_output_folder(spark, output_dir)
    return publish_feed(read_table(spark, data_dir, "fingerprints"), output_path)


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into stories, each identified by its earliest article."""
    return provenance.stories(inputs.articles(spark, data_dir))


def exact_repost_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize articles with identical fingerprints into repost waves."""
    return provenance.exact_repost_waves(inputs.articles(spark, data_dir))


def band_buckets(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Return the band buckets in a run's window, with total and run-day article counts."""
    return diagnostics.band_buckets(
        inputs.window_articles(spark, data_dir, run_day), run_day
    ).drop("active")


def active_buckets(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Return the buckets that contain at least one candidate pair for the run."""
    buckets = diagnostics.band_buckets(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )
    return buckets.filter("active").drop("active")


def buckets_by_size(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Rank all buckets in a run's window by size."""
    return diagnostics.buckets_by_size(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )


def band_candidates(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Count the same-day and earlier candidates that banding generates for each run-day article."""
    return diagnostics.candidate_counts(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )


def band_candidate_profile(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Return the Hamming distance distribution of a run's candidate pairs, for tuning the threshold."""
    return diagnostics.candidate_profile(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )


def hot_bucket_yield(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Count comparisons and actual matches in a run's 50 most expensive buckets."""
    return diagnostics.hot_bucket_yield(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )


def band_setting_sweep(
    spark: SparkSession, data_dir: str, run_day: date | str = RUN_DAY
) -> DataFrame:
    """Report a run's comparison count and expected recall for three to six bands."""
    return diagnostics.band_setting_sweep(
        inputs.window_articles(spark, data_dir, run_day), run_day
    )


def delivery_faults_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by load day and validation status."""
    return diagnostics.delivery_status_counts(
        read_table(spark, data_dir, "fingerprints")
    )


def banding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of four-band matching at each Hamming distance."""
    return diagnostics.banding_recall(inputs.articles(spark, data_dir))


def lookback_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-to-repost lag distribution and the reposts detected by each lookback up to 30 days."""
    return diagnostics.lag_profile(inputs.articles(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the articles that arrived after the nightly run and the pairs that a rerun would add."""
    return diagnostics.late_arrivals(
        fingerprints.articles_with_arrival(read_table(spark, data_dir, "fingerprints"))
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders and hashes per day and per week."""
    return estimates.estimate_daily_distinct_counts(
        fingerprints.valid_deliveries(read_table(spark, data_dir, "fingerprints"))
    )


def approx_group_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size quantiles for name blocks and daily band buckets."""
    return estimates.group_size_quantiles(
        inputs.members(spark, data_dir), inputs.articles(spark, data_dir)
    )


def approx_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pairs a backfill would produce with lookbacks of 0, 6, 13 and 29 days."""
    return estimates.estimate_pair_volume(
        fingerprints.valid_deliveries(read_table(spark, data_dir, "fingerprints"))
    )
