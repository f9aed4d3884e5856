"""DuckDB reference SQL for the Hamming threshold fit, the only model with an exact result."""

from nearkin.queries.inputs_sql import POST_FINGERPRINTS

HAMMING_THRESHOLD_FIT = f"""
    WITH {POST_FINGERPRINTS},
    reviewed AS (
        SELECT is_copy, bit_count(xor(a.simhash, b.simhash)) AS distance
        FROM post_pair_reviews JOIN fingerprinted a ON a.post_id = post_id_1
        JOIN fingerprinted b ON b.post_id = post_id_2),
    errors AS (
        SELECT bits::INT AS threshold, count(*) FILTER (is_copy AND distance <= bits) AS true_pos,
               count(*) FILTER (NOT is_copy AND distance <= bits) AS false_pos,
               count(*) FILTER (is_copy AND distance > bits) AS false_neg,
               coalesce(2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0), 0) AS f1
        FROM range(65) t(bits) LEFT JOIN reviewed ON true GROUP BY bits)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS chosen FROM errors"""
