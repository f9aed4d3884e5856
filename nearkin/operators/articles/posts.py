"""Compute SimHash fingerprints for posts and match near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
)

from nearkin.functions.days import utc_day
from nearkin.functions.hashes import HASH_BITS
from nearkin.functions.labels import OK, first_matching_label, is_ok
from nearkin.functions.text import distinct_words, is_missing
from nearkin.operators.articles.matching import group_articles, link_groups
from nearkin.plans.frames import as_side, is_ordered_pair, swap_sides, with_columns_once
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates
from nearkin.rules import ARTICLE_RULES, ArticleRules


def fingerprint_posts(posts: DataFrame) -> DataFrame:
    """Return one row per post with its UTC date, 64-bit ``simhash`` (Charikar, STOC 2002) and ``n_features``.

    Features are the distinct words of the whole body, each hashed to the first 64 bits of its MD5.
    A bit is set if more than half of the features set it. A post without words has a null hash.

    Bodies are never shuffled, because bit counts are aggregated map-side. A post delivered twice
    has all its counts doubled, which leaves its hash unchanged.
    """
    return fingerprint_words(with_words(posts))


def with_words(posts: DataFrame) -> DataFrame:
    """Tokenize each body into distinct ``words``, keeping ``post_id``, ``account_id`` and ``sent_at``."""
    return with_columns_once(posts, {"words": distinct_words("body")}).select(
        "post_id", "account_id", "sent_at", "words"
    )


def fingerprint_words(tokenized: DataFrame) -> DataFrame:
    """Like :func:`fingerprint_posts`, for posts already tokenized into ``words``. All other columns are kept."""
    with_feature_counts = tokenized.withColumn("n_features", array_size("words"))
    post_columns = with_feature_counts.drop("words").columns
    words = with_feature_counts.select(
        *post_columns, explode_outer("words").alias("word")
    )
    features = with_columns_once(
        words, {"bits": expr("bigint(conv(left(md5(word), 16), 16, -10))")}
    )
    bit_counts = [
        expr(f"sum((bits >>> {bit}) & 1) AS bit{bit}") for bit in range(HASH_BITS)
    ]
    votes = features.groupBy(*post_columns).agg(
        count("bits").alias("n_votes"), *bit_counts
    )
    majority_bits = ", ".join(
        f"int(2 * bit{bit} > n_votes)" for bit in reversed(range(HASH_BITS))
    )
    simhash = expr(f"bigint(conv(concat({majority_bits}), 2, -10))")
    return votes.select(
        *post_columns, utc_day("sent_at").alias("dt"), simhash.alias("simhash")
    )


def with_post_status(fingerprinted: DataFrame) -> DataFrame:
    """Add a ``status`` column containing ``ok`` or the rejection reason."""
    rejection_conditions = {
        "no_hash": coalesce("simhash", lit(0)) == 0,
        "no_day": col("dt").isNull(),
        "no_account": is_missing(col("account_id")),
    }
    return with_columns_once(
        fingerprinted, {"status": first_matching_label(rejection_conditions, OK)}
    )


def match_posts(posts: DataFrame, rules: ArticleRules = ARTICLE_RULES) -> DataFrame:
    """Return all pairs of matching posts with their account ids and ``lag_days``. The later post is side 1."""
    valid_posts = with_post_status(fingerprint_posts(posts)).filter(is_ok())
    duplicates = group_articles(
        valid_posts.select("post_id", "account_id", "sent_at", "simhash", "dt")
    )
    pairs = duplicates.expand(link_groups(duplicates.groups, rules), 1, 2).filter(
        ~col("within") | is_ordered_pair("post_id")
    )
    return swap_sides(pairs, is_ordered_pair("sent_at", "post_id")).selectExpr(
        "post_id_1",
        "post_id_2",
        "account_id_1",
        "account_id_2",
        "distance",
        "datediff(dt_1, dt_2) AS lag_days",
    )


def compare_texts(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the words each pair of posts shares and those side 1 adds or removes, and flag verbatim copies.

    Bodies and word sets are identified by their SHA-256 digests. Word arrays are shuffled once per
    distinct pair of word sets, rather than once per pair of posts.
    """
    tokenized = with_columns_once(posts, {"words": sort_array(distinct_words("body"))})
    texts = materialize(
        tokenized.selectExpr(
            "post_id",
            "words",
            "sha2(body, 256) AS body",
            "sha2(array_join(words, ' '), 256) AS text",
        )
    )
    digests = materialize(texts.drop("words").distinct())
    pairs_with_digests = materialize(
        pairs.join(as_side(digests, 1), "post_id_1").join(
            as_side(digests, 2), "post_id_2"
        )
    )
    text_pairs = materialize(pairs_with_digests.select("text_1", "text_2").distinct())
    text_post_ids = pairs_with_digests.selectExpr(
        "stack(2, text_1, post_id_1, text_2, post_id_2) AS (text, post_id)"
    )
    representatives = text_post_ids.groupBy("text").agg(
        F.min("post_id").alias("post_id")
    )
    word_sets = materialize(
        join_aggregates(texts, representatives, ["post_id"], "left_semi")
        .select("text", "words")
        .distinct()
    )
    overlaps = (
        text_pairs.join(as_side(word_sets, 1), "text_1")
        .join(as_side(word_sets, 2), "text_2")
        .withColumn("n_shared", size(array_intersect("words_1", "words_2")))
        .selectExpr(
            "text_1",
            "text_2",
            "n_shared",
            "size(words_1) - n_shared AS n_added",
            "size(words_2) - n_shared AS n_removed",
        )
    )
    return pairs_with_digests.join(overlaps, ["text_1", "text_2"]).selectExpr(
        "post_id_1",
        "post_id_2",
        "distance",
        "n_shared",
        "n_added",
        "n_removed",
        "try_divide(n_shared, n_shared + n_added + n_removed) AS overlap",
        "body_1 = body_2 AS verbatim",
    )
