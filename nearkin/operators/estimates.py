"""Low-cost cardinality, skew and output volume estimates for sizing a run in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    lit,
)

from nearkin.functions.hashes import hashed_fraction
from nearkin.operators.articles.fingerprints import ARTICLE_KEY, explode_bands
from nearkin.operators.articles.matching import GROUP, link_groups, symmetrize_links
from nearkin.operators.names.members import block_sizes, clean_accounts
from nearkin.plans.frames import fill_missing_counts
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import count_duplicates
from nearkin.rules import ARTICLE_RULES, NAME_RULES, ArticleRules, NameRules

# 2^14 HyperLogLog registers: a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The error of a frequent-items sketch is at most this factor times (total rows / tracked items).
TOP_K_ERROR_FACTOR = 3.5
PILOT_ARTICLES = 400_000
# The sample rate must be high enough to draw this many articles from any near-duplicate cluster whose
# pair count exceeds the allowed error. This makes the sample's variance estimate reliable.
HITS_PER_CLUSTER = 5


def estimate_daily_distinct_counts(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct account and hash counts in typed deliveries, per day and per trailing week.

    Rows are scanned once to build daily HyperLogLog sketches. Each weekly estimate merges seven of them.
    """
    sketch_columns = {"accounts": "account_id", "hashes": "simhash"}
    daily_sketches = deliveries.groupBy("dt").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("dt", "age").alias("dt"))
        .agg(
            expr("sum(n_rows) FILTER (WHERE age = 0) AS n_rows"),
            *(
                expr(
                    f"hll_sketch_estimate(hll_union_agg({name}) FILTER (WHERE age = 0)) AS est_{name}"
                )
                for name in sketch_columns
            ),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS est_{name}_7d")
                for name in sketch_columns
            ),
        )
        .filter("n_rows IS NOT NULL")
    )


def heavy_hitter_prefixes(
    accounts: DataFrame, rules: NameRules = NAME_RULES, min_share: float = 1 / 200
) -> DataFrame:
    """Find blocking keys that cover at least ``min_share`` of the valid rows, in one pass without shuffling rows.

    The count error is at most a quarter of that share, so every such key is returned and no key below
    half of that share is.
    """
    max_items_tracked = math.ceil(TOP_K_ERROR_FACTOR * 4 / min_share)
    summary = clean_accounts(accounts, rules).agg(
        expr(
            f"approx_top_k(block_key, {math.ceil(2 / min_share)}, {max_items_tracked}) AS top"
        ),
        count("*").alias("n_total"),
    )
    top_keys = summary.selectExpr("inline(top) AS (block_key, est_rows)", "n_total")
    return top_keys.filter(col("est_rows") >= 0.75 * min_share * col("n_total"))


def group_size_quantiles(
    members: DataFrame,
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    per_milles: Sequence[int] = (500, 900, 990, 999, 1000),
) -> DataFrame:
    """Compute size quantiles for name blocks and daily band buckets.

    Groups totalling n rows have fewer than sqrt(2n) distinct sizes, so a histogram of the sizes is
    as compact as a sketch and exact.
    """
    buckets = explode_bands(articles, rules).groupBy("dt", "band", "band_value").count()
    sizes = buckets.selectExpr("'day_bucket' AS kind", "count AS size").unionByName(
        block_sizes(members).selectExpr("'name_block' AS kind", "block_size AS size")
    )
    kind_window = Window.partitionBy("kind")
    return (
        sizes.groupBy("kind", "size")
        .count()
        .withColumns(
            {
                "n_groups": F.sum("count").over(kind_window),
                "n_up_to": F.sum("count").over(kind_window.orderBy("size")),
            }
        )
        .withColumn("per_mille", explode(lit(list(per_milles))))
        .filter("1000 * n_up_to >= per_mille * n_groups")
        .groupBy("kind", "per_mille", "n_groups")
        .agg(F.min("size").alias("est_size"))
    )


def estimate_pair_volume(
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
    lookbacks: Sequence[int] = (0, 6, 13, 29),
    relative_error: float = 0.015,
    pilot_articles: int = PILOT_ARTICLES,
) -> DataFrame:
    """Estimate how many pairs a backfill would write with each lookback.

    Only a sample of the articles is shuffled and self-joined; the input may contain duplicates.
    If the pilot sample's standard error exceeds ``relative_error``, the sample rate is increased,
    up to an exact count. Sampling is hash-based, so the estimates are deterministic.
    """
    sample_rate = min(1.0, pilot_articles / (articles.count() or 1))
    while True:
        estimates = materialize(
            _estimate_volume_from_sample(articles, rules, lookbacks, sample_rate)
        )
        required_rate = max(
            _required_sample_rate(row.est_pairs, row.est_forks, relative_error)
            for row in estimates.collect()
        )
        if sample_rate >= required_rate:
            return estimates.drop("est_forks")
        # Target two thirds of the allowed variance, so that the next sample is likely the last.
        sample_rate = 3 * required_rate / (2 + required_rate)


def _required_sample_rate(
    n_pairs: int, n_wedges: float, relative_error: float
) -> float:
    """Return a sample rate r that keeps the variance, ``n_pairs (1 / r^2 - 1) + n_wedges (1 / r - 1)``, in tolerance."""
    max_error = relative_error * max(n_pairs, 1)
    quadratic_coeff = max_error**2 + n_pairs + n_wedges
    rate_for_variance = (
        n_wedges + math.sqrt(n_wedges**2 + 4 * n_pairs * quadratic_coeff)
    ) / (2 * quadratic_coeff)
    return min(1.0, max(rate_for_variance, HITS_PER_CLUSTER / math.sqrt(2 * max_error)))


def _estimate_volume_from_sample(
    articles: DataFrame,
    rules: ArticleRules,
    lookbacks: Sequence[int],
    sample_rate: float,
) -> DataFrame:
    """Extrapolate the number of pairs and wedges (``est_forks``, two pairs sharing an article) from a sample."""
    groups = count_duplicates(
        articles.select(*ARTICLE_KEY)
        .filter(hashed_fraction(*ARTICLE_KEY) < sample_rate)
        .distinct(),
        GROUP,
    )
    estimates = (
        symmetrize_links(link_groups(groups, rules.with_lookback(max(lookbacks))))
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .filter("abs(datediff(dt_1, dt_2)) <= lookback_days")
        .groupBy("lookback_days", "simhash_1", "dt_1", "n_copies_1")
        .agg(expr("cast(sum(n_copies_2 - int(within)) AS decimal(13, 0)) AS partners"))
        .groupBy("lookback_days")
        .agg(
            (expr("double(sum(n_copies_1 * partners))") / (2 * sample_rate**2))
            .cast("bigint")
            .alias("est_pairs"),
            (
                expr("double(sum(n_copies_1 * partners * (partners - 1)))")
                / sample_rate**3
            ).alias("est_forks"),
        )
    )
    return fill_missing_counts(estimates, lookback_days=lookbacks)
