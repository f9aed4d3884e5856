"""DuckDB SQL for the fingerprint and post queries."""

from nearkin.queries.inputs_sql import (
    ARTICLE_PAIR_COLUMNS,
    ARTICLES,
    BAND_ENTRIES,
    COMPONENTS,
    MATCHES,
    MEMBERS,
    IS_CANONICAL_ORDER,
    POST_FINGERPRINTS,
    RUN_DAY,
    PAIR_PROJECTION,
    count_equal_bands,
    build_match_ctes,
    parse_date,
    parse_signed_hash,
    utc_date,
)

# ``meetings`` has one row per candidate pair in the run and bucket shared by its two articles.
RUN_BUCKETS = f"""{BAND_ENTRIES},
    entries AS (FROM band_entries WHERE dt BETWEEN {RUN_DAY} - 6 AND {RUN_DAY}),
    buckets AS (
        SELECT band, band_value, count(*) AS bucket_size, count(*) FILTER (dt = {RUN_DAY}) AS n_run_day
        FROM entries GROUP BY ALL),
    meetings AS (
        FROM (SELECT band, band_value, {PAIR_PROJECTION} FROM entries a JOIN entries b USING (band, band_value))
        WHERE dt_1 = {RUN_DAY} AND {IS_CANONICAL_ORDER}),
    candidates AS (SELECT {ARTICLE_PAIR_COLUMNS}, count(*)::INT AS shared_bands FROM meetings GROUP BY ALL)"""

POST_PAIRS = f"""{POST_FINGERPRINTS},
    usable AS (SELECT * EXCLUDE (body, words) FROM fingerprinted WHERE simhash <> 0 AND account_id <> ''),
    post_pairs AS (
        SELECT a.post_id AS post_id_1, b.post_id AS post_id_2, a.account_id AS account_id_1,
               b.account_id AS account_id_2,
               bit_count(xor(a.simhash, b.simhash))::INT AS distance, (a.dt - b.dt)::INT AS lag_days
        FROM usable a, usable b
        WHERE lag_days BETWEEN 0 AND 6 AND distance <= 4 AND {count_equal_bands("a.simhash", "b.simhash")} > 0
          AND (a.sent_at, a.post_id) > (b.sent_at, b.post_id))"""

FINGERPRINT_BANDS = f"""
    WITH {ARTICLES}, {BAND_ENTRIES} SELECT account_id, simhash, dt, band, band_value FROM band_entries"""

NEAR_DUPLICATE_ARTICLES = (
    f"WITH {ARTICLES}, {MATCHES} FROM matches WHERE dt_1 = {RUN_DAY}"
)

NEAR_DUPLICATE_ARTICLES_TILED = (
    f"SELECT {ARTICLE_PAIR_COLUMNS} FROM ({NEAR_DUPLICATE_ARTICLES})"
)

NEAR_DUPLICATE_ARTICLES_FULL_RECALL = f"""
    WITH {ARTICLES}, {MATCHES} SELECT {ARTICLE_PAIR_COLUMNS}, shared_bands > 0 AS banded
    FROM true_pairs WHERE dt_1 = {RUN_DAY}"""

DISTINCT_PAIRS = f"WITH {ARTICLES}, {MATCHES} SELECT * EXCLUDE (distance) FROM matches"

PAIR_ORIENT = f"""
    WITH {ARTICLES}, {MATCHES} SELECT * EXCLUDE (distance, shared_bands), (dt_1 - dt_2)::INT AS lag_days FROM matches"""

REPORTED_HASH_MATCHES = f"""
    WITH {ARTICLES},
    reports AS MATERIALIZED (SELECT report_id, {parse_signed_hash("simhash")} AS reported FROM reported_hashes)
    SELECT report_id, account_id, simhash, dt, bit_count(xor(simhash, reported))::INT AS distance
    FROM reports, articles WHERE distance <= 4"""

SIMHASH_FINGERPRINTS = f"""
    WITH {POST_FINGERPRINTS} SELECT post_id, account_id, dt, simhash, len(words)::INT AS n_features
    FROM fingerprinted"""

NEAR_DUPLICATE_POSTS = f"WITH {POST_PAIRS} FROM post_pairs"

REWRITTEN_POST_PAIRS = f"""
    WITH {POST_PAIRS},
    compared AS (
        SELECT a.post_id AS post_id_1, b.post_id AS post_id_2, a.account_id AS account_id_1,
               b.account_id AS account_id_2, len(list_intersect(a.words, b.words))::INT AS n_shared,
               n_shared / (len(a.words) + len(b.words) - n_shared) AS overlap,
               bit_count(xor(a.simhash, b.simhash))::INT AS distance
        FROM fingerprinted a, fingerprinted b
        WHERE a.dt - b.dt BETWEEN 0 AND 6 AND (a.sent_at, a.post_id) > (b.sent_at, b.post_id)
          AND a.account_id NOT IN ('', b.account_id) AND b.account_id <> '')
    FROM compared ANTI JOIN post_pairs USING (post_id_1, post_id_2) WHERE overlap >= 3 / 5"""

POST_PAIR_TEXT_CHECK = f"""
    WITH {POST_PAIRS}
    SELECT post_id_1, post_id_2, distance, len(list_intersect(a.words, b.words))::INT AS n_shared,
           len(a.words)::INT - n_shared AS n_added, len(b.words)::INT - n_shared AS n_removed,
           n_shared / (n_shared + n_added + n_removed) AS overlap, a.body = b.body AS verbatim
    FROM post_pairs JOIN texts a ON a.post_id = post_id_1 JOIN texts b ON b.post_id = post_id_2"""

ARTICLE_FIRST_SOURCE = f"""
    WITH {ARTICLES}, {MATCHES}
    SELECT account_id, simhash, dt, other AS source_account_id, other_simhash AS source_simhash, other_dt AS source_dt,
           distance, count(*) OVER article AS n_earlier
    FROM views WHERE other_dt < dt WINDOW article AS (PARTITION BY account_id, simhash, dt)
    QUALIFY row_number() OVER (article ORDER BY other_dt, distance, other, other_simhash) = 1"""

REPOST_CHAINS = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES},
    parents AS MATERIALIZED (
        FROM views WHERE other_dt < dt
        QUALIFY row_number() OVER (
            PARTITION BY account_id, simhash, dt ORDER BY distance, other_dt, other, other_simhash) = 1),
    chains(account_id, simhash, dt, root_account_id, root_simhash, root_dt, depth) AS (
        SELECT account_id, simhash, dt, other, other_simhash, other_dt, 1 FROM parents
        UNION ALL
        SELECT c.account_id, c.simhash, c.dt, other, other_simhash, other_dt, depth + 1
        FROM chains c JOIN parents p ON p.account_id = root_account_id AND p.simhash = root_simhash AND p.dt = root_dt)
    SELECT *, bit_count(xor(simhash, root_simhash))::INT AS drift FROM chains
    QUALIFY depth = max(depth) OVER (PARTITION BY account_id, simhash, dt)"""

ARTICLE_CLUSTERS = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY dt, account_id, simhash) AS node FROM articles),
    edges AS MATERIALIZED (
        SELECT a.node AS one, b.node AS other
        FROM views JOIN numbered a USING (account_id, simhash, dt)
        JOIN numbered b ON b.account_id = views.other AND b.simhash = other_simhash AND b.dt = other_dt),
    {COMPONENTS}
    SELECT a.account_id, a.simhash, a.dt, f.account_id AS first_account_id, f.simhash AS first_simhash,
           f.dt AS first_dt,
           count(*) OVER story AS n_articles, count(DISTINCT a.account_id) OVER story AS n_accounts
    FROM components JOIN numbered a USING (node) JOIN numbered f ON f.node = component
    WINDOW story AS (PARTITION BY component)"""

EXACT_REPOST_WAVES = f"""
    WITH {ARTICLES},
    starts AS (
        SELECT DISTINCT simhash, dt AS first_dt FROM articles a
        WHERE NOT EXISTS (FROM articles b WHERE b.simhash = a.simhash AND a.dt - b.dt BETWEEN 1 AND 6)),
    placed AS (
        SELECT a.*, first_dt, count(*) OVER (PARTITION BY a.simhash, dt) AS n_that_day
        FROM articles a ASOF JOIN starts s ON a.simhash = s.simhash AND dt >= first_dt)
    SELECT simhash, first_dt, max(dt) AS last_dt, first(dt ORDER BY n_that_day DESC, dt) AS peak_dt,
           count(*) AS n_articles, count(DISTINCT account_id) AS n_accounts
    FROM placed GROUP BY ALL HAVING count(*) > 1"""

BAND_BUCKETS = f"WITH {ARTICLES}, {RUN_BUCKETS} FROM buckets"

ACTIVE_BUCKETS = f"{BAND_BUCKETS} SEMI JOIN meetings USING (band, band_value)"

BUCKETS_BY_SIZE = f"""
    SELECT *, bucket_size > 1 AND n_run_day > 0 AS active,
           row_number() OVER (ORDER BY bucket_size DESC, band, band_value)::INT AS size_rank
    FROM ({BAND_BUCKETS})"""

BAND_CANDIDATES = f"""
    WITH {ARTICLES}, {RUN_BUCKETS}
    SELECT account_id, simhash, dt,
           count(*) FILTER (other_dt = dt) AS n_run_day, count(*) FILTER (other_dt < dt) AS n_history
    FROM (SELECT account_id_1 AS account_id, simhash_1 AS simhash, dt_1 AS dt, dt_2 AS other_dt FROM candidates
          UNION ALL SELECT account_id_2, simhash_2, dt_2, dt_1 FROM candidates
          UNION ALL SELECT account_id, simhash, dt, NULL FROM articles)
    WHERE dt = {RUN_DAY} GROUP BY account_id, simhash, dt"""

BAND_CANDIDATE_PROFILE = f"""
    WITH {ARTICLES}, {RUN_BUCKETS} SELECT shared_bands, distance, count(*) AS n_pairs FROM candidates GROUP BY ALL"""

HOT_BUCKET_YIELD = f"""
    WITH {ARTICLES}, {RUN_BUCKETS}
    SELECT band, band_value, n_run_day, bucket_size - n_run_day AS n_history,
           count(*) AS n_compared, count(*) FILTER (distance <= 4) AS n_matches
    FROM buckets JOIN meetings USING (band, band_value) GROUP BY ALL
    ORDER BY n_compared DESC, band, band_value LIMIT 50"""

BAND_SETTING_SWEEP = f"""
    WITH {ARTICLES},
    layouts(bands, cuts, expected_recall) AS (
        VALUES (3, [0, 22, 43, 64], 1 - 22 * 21 * 21 * (21 + 20 + 20) / 2 / 635376),
               (4, [0, 16, 32, 48, 64], 1 - 65536 / 635376),
               (5, [0, 13, 26, 39, 52, 64], 1),
               (6, [0, 11, 22, 33, 44, 54, 64], 1)),
    buckets AS (
        SELECT bands, count(*) AS n, count(*) FILTER (dt < {RUN_DAY}) AS n_history
        FROM articles, (SELECT *, unnest(range(1, bands + 1)) AS band FROM layouts)
        WHERE dt BETWEEN {RUN_DAY} - 6 AND {RUN_DAY}
        GROUP BY bands, band, (simhash::BIT::VARCHAR)[cuts[band] + 1 : cuts[band + 1]])
    SELECT bands, count(n) AS n_buckets, coalesce(max(n), 0) AS largest_bucket,
           coalesce(sum(n * (n - 1) - n_history * (n_history - 1)) // 2, 0)::BIGINT AS n_compared, expected_recall
    FROM layouts LEFT JOIN buckets USING (bands) GROUP BY bands, expected_recall"""

DELIVERY_FAULTS_DAILY = f"""
    WITH counts AS (
        SELECT {utc_date("loaded_at")} AS load_day, CASE
                   WHEN regexp_full_match(coalesce(simhash, ''), '0*|-[0-9]+') THEN 'no_hash'
                   WHEN {parse_signed_hash("simhash")} IS NULL THEN 'bad_hash'
                   WHEN {parse_date("dt")} IS NULL THEN 'bad_day'
                   WHEN coalesce(account_id, '') = '' THEN 'no_account'
                   ELSE 'ok' END AS status,
               count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts
        FROM fingerprints GROUP BY ALL)
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY load_day) AS share FROM counts"""

BANDING_RECALL = f"""
    WITH {ARTICLES}, {MATCHES}
    SELECT distance, count(dt_1) AS n_true, count(*) FILTER (shared_bands > 0) AS n_found,
           n_found / nullif(n_true, 0) AS recall
    FROM unnest([0, 1, 2, 3, 4]) d(distance) LEFT JOIN true_pairs USING (distance) GROUP BY distance"""

LOOKBACK_LAG_PROFILE = f"""
    WITH {ARTICLES}, {build_match_ctes(30)},
    caught AS (
        SELECT account_id_1, simhash_1, dt_1, dt_1 - dt_2 AS lag FROM matches
        UNION SELECT account_id_2, simhash_2, dt_2, 0 FROM matches WHERE dt_1 = dt_2)
    SELECT lag_days::INT AS lag_days, (SELECT count(*) FROM matches WHERE dt_1 - dt_2 = lag_days) AS n_pairs,
           (SELECT count(DISTINCT (account_id_1, simhash_1, dt_1)) FROM caught WHERE lag <= lag_days) AS n_repeats
    FROM range(31) l(lag_days)"""

LATE_ARRIVAL_REPORT = f"""
    WITH {ARTICLES}, {MATCHES},
    arrived AS (SELECT *, {utc_date("first_loaded_at")} AS arrival FROM articles),
    pairs AS (
        SELECT dt_1 AS dt, count(*) AS n_pairs, count(*) FILTER (greatest(a.arrival, b.arrival) > dt_1) AS n_missed
        FROM matches
        JOIN arrived a ON a.account_id = account_id_1 AND a.simhash = simhash_1 AND a.dt = dt_1
        JOIN arrived b ON b.account_id = account_id_2 AND b.simhash = simhash_2 AND b.dt = dt_2
        GROUP BY dt_1)
    SELECT dt, count(*) AS n_articles, count(*) FILTER (arrival > dt) AS n_late,
           coalesce(max(n_pairs), 0) AS n_pairs, coalesce(max(n_missed), 0) AS n_missed_pairs
    FROM arrived LEFT JOIN pairs USING (dt) GROUP BY dt"""

APPROX_GROUP_SIZE_QUANTILES = f"""
    WITH {ARTICLES}, {BAND_ENTRIES}, {MEMBERS},
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY kind ORDER BY size) AS place,
               count(*) OVER (PARTITION BY kind) AS n_groups
        FROM (SELECT 'day_bucket' AS kind, count(*) AS size FROM band_entries GROUP BY dt, band, band_value
              UNION ALL SELECT 'name_block', block_size FROM blocks))
    SELECT kind, per_mille, n_groups, size AS est_size
    FROM ranked, unnest([500, 900, 990, 999, 1000]) p(per_mille) WHERE place = (n_groups * per_mille + 999) // 1000"""
