"""Reports for tuning the LSH bands, the distance threshold and the lookback.

A *bucket* holds the articles with one ``(band, band_value)``. Pair counts are derived from the sizes of
duplicate groups, without enumerating the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from nearkin.functions.days import utc_day
from nearkin.functions.hashes import (
    HASH_BITS,
    band_masks,
    band_recall,
    band_values,
    count_shared_bands,
)
from nearkin.operators.articles.fingerprints import (
    ARTICLE_KEY,
    BUCKET_KEY,
    explode_bands,
    with_status,
)
from nearkin.operators.articles.matching import (
    GROUP,
    link_fresh_groups,
    link_groups,
    symmetrize_links,
    mark_run_day,
    with_summaries,
)
from nearkin.operators.joins.hamming import HASH_LIMITS
from nearkin.plans.frames import union_all, fill_missing_counts
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates, count_duplicates, pairs_per_link
from nearkin.rules import ARTICLE_RULES, ArticleRules


def _run_duplicate_groups(
    articles: DataFrame, run_day: date | str, rules: ArticleRules
) -> DataFrame:
    return count_duplicates(mark_run_day(articles, run_day, rules), [*GROUP, "fresh"])


def _bucket_sizes(groups: DataFrame, rules: ArticleRules) -> DataFrame:
    sizes = (
        explode_bands(groups, rules)
        .groupBy(*BUCKET_KEY)
        .agg(
            F.sum("n_copies").alias("bucket_size"),
            expr("sum(if(fresh, n_copies, 0)) AS n_run_day"),
        )
    )
    return sizes.withColumn("active", expr("bucket_size > 1 AND n_run_day > 0"))


def _run_comparison_count() -> Column:
    """Return the number of pairs in a bucket that include at least one run-day article."""
    return expr(
        "n_run_day * (bucket_size - n_run_day) + n_run_day * (n_run_day - 1) div 2"
    )


def band_buckets(
    articles: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Return the bucket sizes for a run's window; ``active`` buckets contain a pair the run must compare."""
    return _bucket_sizes(
        mark_run_day(articles, run_day, rules).withColumn("n_copies", lit(1)), rules
    )


def buckets_by_size(
    articles: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Return the buckets of a run's window with their ``size_rank``, largest first."""
    ranked = with_row_number(
        band_buckets(articles, run_day, rules),
        [],
        [desc("bucket_size"), *BUCKET_KEY],
        "size_rank",
    )
    return ranked.withColumn("size_rank", col("size_rank").cast("int"))


def candidate_counts(
    articles: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """For each run-day article, count the other run-day and lookback articles that share a band with it.

    An article that shares several bands must be counted once. Inclusion-exclusion over the subsets
    of bands achieves this from bucket sizes alone, at a cost that doubles with each additional band.
    """
    window_articles = materialize(
        mark_run_day(articles.select(*ARTICLE_KEY), run_day, rules)
    )
    terms = ", ".join(
        f"({reduce(or_, subset)}L, {1 if size % 2 else -1})"
        for size in range(1, rules.bands + 1)
        for subset in combinations(band_masks(rules.bands), size)
    )
    signed = window_articles.selectExpr("*", f"inline(array({terms})) AS (mask, sign)")
    entries = signed.withColumn("bits", expr("simhash & mask"))
    sizes = entries.groupBy("mask", "bits").agg(
        count_if("fresh").alias("n_fresh"), count("*").alias("n_all")
    )
    return (
        join_aggregates(
            entries.filter("fresh"), sizes.filter("n_fresh > 0"), ["mask", "bits"]
        )
        .groupBy(*ARTICLE_KEY)
        .agg(
            expr("sum(sign * (n_fresh - 1)) AS n_run_day"),
            expr("sum(sign * (n_all - n_fresh)) AS n_history"),
        )
    )


def candidate_profile(
    articles: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Count a run's candidate pairs, at any distance, by ``shared_bands`` and ``distance``.

    All distances are reported, so no comparison of two distinct hashes can be pruned. Large
    buckets are tiled, and each comparison is aggregated directly into a count.
    """
    links = link_fresh_groups(
        _run_duplicate_groups(articles, run_day, rules),
        replace(rules, max_distance=HASH_BITS - 1),
        any_lag=True,
        limits=replace(HASH_LIMITS, max_splits=0),
    )
    n_bands = count_shared_bands("simhash_1", "simhash_2", rules.bands).alias(
        "shared_bands"
    )
    weighted = links.select(n_bands, "distance", pairs_per_link().alias("n_pairs"))
    return weighted.groupBy("shared_bands", "distance").agg(
        F.sum("n_pairs").alias("n_pairs")
    )


def hot_bucket_yield(
    articles: DataFrame,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
    top_n: int = 50,
) -> DataFrame:
    """Return the ``top_n`` buckets with the most comparisons in a run, and the number of matches in each."""
    groups = _run_duplicate_groups(articles, run_day, rules)
    hot_buckets = materialize(
        _bucket_sizes(groups, rules)
        .withColumn("n_compared", _run_comparison_count())
        .selectExpr(
            *BUCKET_KEY,
            "n_run_day",
            "bucket_size - n_run_day AS n_history",
            "n_compared",
        )
        .filter("n_compared > 0")
        .orderBy(desc("n_compared"), *BUCKET_KEY)
        .limit(top_n)
    )
    # A pair that collides in a hot bucket has both of its groups in that bucket, so other groups can be skipped.
    hot_groups = (
        explode_bands(groups, rules)
        .join(hot_buckets, BUCKET_KEY, "left_semi")
        .select(*groups.columns)
        .distinct()
    )
    shared_buckets = array_intersect(
        band_values("simhash_1", rules.bands), band_values("simhash_2", rules.bands)
    )
    matches = (
        link_fresh_groups(materialize(hot_groups), rules, any_lag=True)
        .select(inline(shared_buckets), pairs_per_link().alias("n_pairs"))
        .groupBy(*BUCKET_KEY)
        .agg(F.sum("n_pairs").alias("n_matches"))
    )
    return hot_buckets.join(matches, BUCKET_KEY, "left").fillna(0)


def band_setting_sweep(
    articles: DataFrame,
    run_day: date | str,
    rules: ArticleRules = ARTICLE_RULES,
    band_counts: Sequence[int] = (3, 4, 5, 6),
) -> DataFrame:
    """For each number of bands, report the comparisons that a run's buckets imply and the ``expected_recall``.

    Recall is computed for pairs at exactly ``max_distance``, assuming the differing bits are randomly distributed.
    """
    layouts = create_map(
        *(
            part
            for bands in band_counts
            for part in (lit(bands), band_values("simhash", bands))
        )
    )
    buckets = (
        mark_run_day(articles, run_day, rules)
        .select("fresh", explode(layouts).alias("bands", "entries"))
        .select("fresh", "bands", inline("entries"))
        .groupBy("bands", *BUCKET_KEY)
        .agg(count("*").alias("bucket_size"), count_if("fresh").alias("n_run_day"))
    )
    totals = buckets.groupBy("bands").agg(
        count("*").alias("n_buckets"),
        F.max("bucket_size").alias("largest_bucket"),
        F.sum(_run_comparison_count()).alias("n_compared"),
    )
    recalls = lit([band_recall(bands, rules.max_distance) for bands in band_counts])
    expected_recall = map_from_arrays(lit(list(band_counts)), recalls)[col("bands")]
    return fill_missing_counts(totals, bands=band_counts).withColumn(
        "expected_recall", expected_recall
    )


def banding_recall(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """For each distance, report the number of pairs within the lookback and the share that banding finds."""
    links = link_groups(count_duplicates(articles, GROUP), rules.with_full_recall())
    shares_band = count_shared_bands("simhash_1", "simhash_2", rules.bands) > 0
    counts = links.groupBy("distance").agg(
        F.sum(pairs_per_link()).alias("n_true"),
        F.sum(when(shares_band, pairs_per_link())).alias("n_found"),
    )
    report = fill_missing_counts(counts, distance=range(rules.max_distance + 1))
    return report.withColumn("recall", try_divide("n_found", "n_true"))


def lag_profile(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES, max_lag_days: int = 30
) -> DataFrame:
    """For each lag, count the pairs at that lag and the repeats that a lookback of that length would detect.

    Only the final running sum is unpartitioned, over one row per lag.
    """
    links = link_groups(
        count_duplicates(articles, GROUP), rules.with_lookback(max_lag_days)
    )
    links = materialize(links.withColumn("lag_days", datediff("dt_1", "dt_2")))
    pairs = links.select("lag_days", pairs_per_link().alias("n_pairs"))
    min_lags = (
        symmetrize_links(links)
        .filter("dt_1 >= dt_2")
        .groupBy("simhash_1", "dt_1")
        .agg(F.min("lag_days").alias("lag_days"), F.max("n_copies_1").alias("n_caught"))
    )
    counts = (
        union_all([pairs, min_lags])
        .groupBy("lag_days")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("n_caught").alias("n_caught"))
    )
    report = fill_missing_counts(counts, lag_days=range(max_lag_days + 1))
    return report.select(
        "lag_days",
        "n_pairs",
        F.sum("n_caught").over(Window.orderBy("lag_days")).alias("n_repeats"),
    )


def late_arrivals(
    articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """For each day, count the articles that arrived after its nightly run and the pairs that the run missed.

    ``articles`` must include ``first_loaded_at``. A day's run processes what arrived before that day ended.
    """
    with_delay = articles.withColumn(
        "delay", datediff(utc_day("first_loaded_at"), "dt")
    )
    cumulative_arrivals = array(
        *(count_if(col("delay") <= days) for days in range(rules.lookback_days + 1))
    )
    groups = count_duplicates(with_delay, GROUP, {"seen": cumulative_arrivals})
    links = with_summaries(
        with_summaries(link_groups(groups, rules), groups, 1), groups, 2
    )
    on_time_pairs = expr(
        "if(within, seen_1[0] * (seen_1[0] - 1) div 2, seen_1[0] * seen_2[datediff(dt_1, dt_2)])"
    )
    per_link = links.select(
        col("dt_1").alias("dt"),
        pairs_per_link().alias("n_pairs"),
        (pairs_per_link() - on_time_pairs).alias("n_missed_pairs"),
    )
    per_group = groups.selectExpr(
        "dt", "n_copies AS n_articles", "n_copies - seen[0] AS n_late"
    )
    totals = [
        F.sum(column).alias(column)
        for column in ("n_articles", "n_late", "n_pairs", "n_missed_pairs")
    ]
    return union_all([per_group, per_link]).groupBy("dt").agg(*totals).fillna(0)


def delivery_status_counts(deliveries: DataFrame) -> DataFrame:
    """Report the row count, distinct accounts and share of the day's rows per UTC load day and ``status``.

    A spike in an error status suggests a broken export if it affects many accounts, and a single sender otherwise.
    """
    counts = (
        with_status(deliveries)
        .groupBy(utc_day("loaded_at").alias("load_day"), "status")
        .agg(
            count("*").alias("n_rows"), count_distinct("account_id").alias("n_accounts")
        )
    )
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("load_day"))
    )
