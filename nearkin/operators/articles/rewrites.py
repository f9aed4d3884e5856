"""Find reposts that SimHash misses: posts with high Jaccard similarity to a recent post.

Candidates come from prefix filtering: with words sorted globally, rarest first, two sufficiently similar posts must
share a word in their prefixes (Xiao et al., WWW 2008). Posts with the same word set are deduplicated into one *text*.

In a large corpus even rare words are shared by chance, so each text also has a bitmap *signature* in which every word
flips one bit. The Hamming distance between signatures is a lower bound on the number of differing words (Sandes,
Teodoro and Melo, 2020), which prunes nearly all false positives inside the join, before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
)

from nearkin.functions.hashes import hamming_distance, count_shared_bands
from nearkin.operators.articles.posts import fingerprint_words, with_words
from nearkin.plans.frames import (
    as_side,
    is_ordered_pair,
    shuffle_partitions,
    side_columns,
    swap_sides,
    with_columns_once,
)
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups, join_aggregates, fan_out
from nearkin.rules import ARTICLE_RULES, ArticleRules

# These affect only the plan, not the results. Signature widths are in longs, with one long per WORDS_PER_LONG words.
WIDTHS = (2, 4, 8, 16)
WORDS_PER_LONG = 32
WORDS_PER_EXTRA = 16
LOOKBACKS_PER_PERIOD = 4
PARTNERS_PER_TASK = 20_000

ENTRY = ["number", "dt", "size", "extra", "room", "signature"]


def rewritten_pairs(
    posts: DataFrame, min_percent: int = 60, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Return cross-account post pairs within the lookback with at least ``min_percent`` overlap but no SimHash match.

    ``overlap`` is the Jaccard similarity of the word sets, and the later post is side 1. There are no false negatives.
    """
    tokenized = with_words(posts.filter("account_id <> '' AND sent_at IS NOT NULL"))
    digest = sha2(array_join(sort_array("words"), " "), 256).alias("text")
    posts_with_digests = materialize(
        tokenized.filter("size(words) > 0").select("*", digest)
    )
    duplicates = DuplicateGroups(fingerprint_words(posts_with_digests), ["text", "dt"])
    representatives = duplicates.rows.groupBy("simhash", "text").agg(
        F.min("post_id").alias("post_id")
    )
    texts = (
        join_aggregates(posts_with_digests, representatives, ["text", "post_id"])
        .select("text", "words", "simhash")
        .distinct()
    )
    texts = materialize(texts.withColumn("number", monotonically_increasing_id()))

    # Identical texts always match by SimHash, unless their hash is 0, the sentinel for a missing fingerprint.
    zero_hash_pairs = texts.filter("simhash = 0").selectExpr(
        "number AS number_1", "number AS number_2"
    )
    candidates = _candidates(
        texts, duplicates.groups, min_percent, rules.lookback_days
    ).unionByName(zero_hash_pairs)
    distance = hamming_distance("simhash_1", "simhash_2")
    is_simhash_match = (distance <= rules.max_distance) & (
        count_shared_bands("simhash_1", "simhash_2", rules.bands) > 0
    )
    links = (
        candidates.join(as_side(texts, 1), "number_1")
        .join(as_side(texts, 2), "number_2")
        .filter(~is_simhash_match | expr("0 IN (simhash_1, simhash_2)"))
        .withColumns(
            {
                "distance": distance,
                "n_shared": size(array_intersect("words_1", "words_2")),
            }
        )
        .selectExpr(
            "text_1",
            "text_2",
            "distance",
            "n_shared",
            "size(words_1) + size(words_2) - n_shared AS n_words",
        )
        .filter(f"100L * n_shared >= {min_percent}L * n_words")
    )
    window_dates = expr(
        f"explode(sequence(dt_1 - {rules.lookback_days}, dt_1 + {rules.lookback_days}))"
    )
    dated_links = links.join(
        as_side(duplicates.groups.drop("n_copies"), 1), "text_1"
    ).withColumn("dt_2", window_dates)
    pairs = duplicates.expand(dated_links, 2, 1).filter("account_id_1 <> account_id_2")
    pairs = swap_sides(
        pairs.filter("text_1 <> text_2 OR post_id_1 < post_id_2"),
        is_ordered_pair("sent_at", "post_id"),
    )
    id_columns = ["post_id_1", "post_id_2", "account_id_1", "account_id_2"]
    return pairs.selectExpr(
        *id_columns, "n_shared", "n_shared / n_words AS overlap", "distance"
    )


def _candidates(
    texts: DataFrame, sendings: DataFrame, percent: int, lookback_days: int
) -> DataFrame:
    """Return id (``number``) pairs of texts sent within the lookback of each other that may meet the threshold.

    Pairs must pass a positional filter on their rarest shared word and a signature distance filter. Side 2 is
    the smaller text, which must share a larger fraction of its words and so needs a shorter indexed prefix.
    Signatures are compared at the larger text's ``width``.
    """
    text_dates = (
        texts.select("text", "number").join(sendings, "text").select("number", "dt")
    )
    text_features = materialize(
        _build_signatures_and_prefixes(texts, percent).join(text_dates, "number")
    )
    size_bounds = [width * WORDS_PER_LONG for width in WIDTHS[:-1]]
    size_classes = ", ".join(
        map(str, zip(WIDTHS, [0, *size_bounds], [*size_bounds, 2**31 - 1], strict=True))
    )
    by_size_class = text_features.selectExpr(
        "*", f"inline(array({size_classes})) AS (width, above, up_to)"
    ).filter("size <= up_to")

    def build_prefix_index(
        df: DataFrame, padding_days: int, position_filter: str
    ) -> DataFrame:
        period_days = LOOKBACKS_PER_PERIOD * lookback_days + 1
        first_period, last_period = (
            f"floor((unix_date(dt) + {offset}) / {period_days})"
            for offset in (-padding_days, padding_days)
        )
        entries = (
            with_columns_once(df, {"signature": _folded_signature()})
            .withColumn(
                "period", expr(f"explode(sequence({first_period}, {last_period}))")
            )
            .selectExpr("*", "posexplode(prefix) AS (place, word)")
            .withColumn("room", expr("size - place + extra"))
            .filter(f"word IS NOT NULL AND {position_filter}")
        )
        return entries.selectExpr("xxhash64(word, period, width) AS key", *ENTRY)

    larger_entries = build_prefix_index(by_size_class.filter("size > above"), 0, "true")
    smaller_entries = build_prefix_index(
        by_size_class,
        lookback_days,
        f"{100 + percent} * room >= {percent} * (size + greatest(size, above))",
    )
    signature_distance = " + ".join(
        f"coalesce(bit_count(get(signature_1, {i}) ^ get(signature_2, {i})), 0)"
        for i in range(WIDTHS[-1])
    )
    return (
        fan_out(
            _keyed_side(larger_entries, 1),
            _keyed_side(smaller_entries, 2).hint("merge"),
            ["key"],
            PARTNERS_PER_TASK,
        )
        .filter(f"abs(datediff(dt_1, dt_2)) <= {lookback_days}")
        .filter("size_2 < size_1 OR (size_2 = size_1 AND number_2 < number_1)")
        .filter(
            f"{100 + percent} * least(room_1 - extra_1 + extra_2, room_2) >= {percent} * (size_1 + size_2)"
        )
        .filter(
            f"{100 + percent} * ({signature_distance}) <= {100 - percent} * (size_1 + size_2)"
        )
        .groupBy("number_1", "number_2", "dt_1", "dt_2", "extra_2")
        .count()
        .filter("count > extra_2")
        .select("number_1", "number_2")
        .distinct()
    )


def _keyed_side(entries: DataFrame, side: int) -> DataFrame:
    return entries.toDF("key", *side_columns(ENTRY, side))


def _build_signatures_and_prefixes(texts: DataFrame, percent: int) -> DataFrame:
    """Compute each text's ``size``, full-width ``signature`` and ``prefix`` (its rarest words, null if unique to it).

    A text too long for its signature to be selective gets ``extra`` prefix words, and must share that many more
    prefix words. Words are hashed; collisions only add candidates.
    """
    words = texts.selectExpr(
        "number", "bigint(size(words)) AS size", "explode(words) AS word"
    )
    words = words.withColumn("word", F.hash("word"))
    words_with_counts = join_aggregates(
        words, words.groupBy("word").agg(count("*").alias("n_texts")), ["word"]
    )
    parity_sql = ", ".join(
        f"bit_xor(if(pmod(shiftright(word, 6), {WIDTHS[-1]}) = {i}, shiftleft(1L, word), 0L))"
        for i in range(WIDTHS[-1])
    )
    by_text = words_with_counts.repartition(
        shuffle_partitions(texts), "number"
    ).groupBy("number", "size")
    ranked = by_text.agg(
        expr("sort_array(collect_list(struct(n_texts, word))) AS words"),
        expr(f"array({parity_sql}) AS signature"),
    )
    rarest_words = f"slice(words, 1, int(size - {percent} * size div 100 + extra + 1))"
    prefix = f"transform({rarest_words}, entry -> if(entry.n_texts > 1, entry.word, NULL)) AS prefix"
    extra_prefix_length = expr(
        f"if(size > {WIDTHS[-1] * WORDS_PER_LONG}, size div {WORDS_PER_EXTRA}, 0)"
    )
    return ranked.withColumn("extra", extra_prefix_length).selectExpr(
        "number", "size", "extra", "signature", prefix
    )


def _folded_signature() -> Column:
    """XOR-fold ``signature`` down to ``width`` longs."""

    def build_fold_sql(width: int) -> str:
        return ", ".join(
            " ^ ".join(f"signature[{i}]" for i in range(offset, WIDTHS[-1], width))
            for offset in range(width)
        )

    return expr(
        f"CASE width {' '.join(f'WHEN {width} THEN array({build_fold_sql(width)})' for width in WIDTHS)} END"
    )
