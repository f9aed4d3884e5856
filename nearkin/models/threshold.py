"""Fit the Hamming distance threshold that best separates copied posts from others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from nearkin.functions.hashes import HASH_BITS, hamming_distance
from nearkin.plans.frames import as_side, fill_missing_counts
from nearkin.plans.scratch import materialize


def fit_threshold(reviews: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return confusion counts per threshold on reviewed post pairs, marking the best ``f1`` as ``chosen``.

    Reviews are aggregated by distance first, so the unpartitioned windows process only 65 rows.
    """
    hashes = materialize(
        fingerprints.filter("simhash IS NOT NULL").select("post_id", "simhash")
    )
    label_counts = (
        reviews.join(as_side(hashes, 1), "post_id_1")
        .join(as_side(hashes, 2), "post_id_2")
        .groupBy(hamming_distance("simhash_1", "simhash_2").alias("threshold"))
        .agg(
            expr("count_if(is_copy) AS copies"), expr("count_if(NOT is_copy) AS others")
        )
    )
    cumulative_window = Window.orderBy("threshold")
    remaining_window = cumulative_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    confusion_counts = fill_missing_counts(
        label_counts, threshold=range(HASH_BITS + 1)
    ).select(
        "threshold",
        F.sum("copies").over(cumulative_window).alias("true_pos"),
        F.sum("others").over(cumulative_window).alias("false_pos"),
        (F.sum("copies").over(remaining_window) - col("copies")).alias("false_neg"),
    )
    scored = confusion_counts.withColumn(
        "f1",
        expr(
            "coalesce(try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg), 0D)"
        ),
    )
    return scored.withColumn(
        "chosen", row_number().over(Window.orderBy(desc("f1"), "threshold")) == 1
    )
