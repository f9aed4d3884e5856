"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from nearkin.queries.articles_sql import REPORTED_HASH_MATCHES
from nearkin.queries.files_sql import FINGERPRINT_LINES
from nearkin.queries.inputs_sql import (
    ARTICLE_PAIR_COLUMNS,
    ARTICLES,
    BAND_ENTRIES,
    CHANGES,
    DELIVERIES,
    IN_CAPPED_BLOCK,
    MATCHES,
    DISTANCE_PREFILTER,
    MEMBERS,
    POST_FINGERPRINTS,
    NAME_FEATURES,
    PASSES_GUARDS,
    article_line,
    edit_distance,
    build_member_ctes,
    utc_date,
)

STREAM_FINGERPRINT_INGEST = f"""
    WITH {FINGERPRINT_LINES} SELECT DISTINCT account_id, simhash, dt FROM parsed WHERE status = 'ok'"""

STREAM_POST_FINGERPRINTS = rf"""
    WITH {POST_FINGERPRINTS}
    SELECT post_id, dt, {article_line()} AS line FROM fingerprinted
    WHERE simhash <> 0 AND dt IS NOT NULL AND regexp_full_match(account_id, '[^\t\r\n]+')"""

STREAM_NEAR_DUPLICATE_ARTICLES = f"""
    WITH {DELIVERIES},
    articles AS MATERIALIZED (
        SELECT DISTINCT account_id, simhash, dt FROM deliveries WHERE {utc_date("loaded_at")} - dt BETWEEN -1 AND 3),
    {MATCHES}
    SELECT {ARTICLE_PAIR_COLUMNS} FROM matches"""

STREAM_REPEAT_COUNTS = f"WITH {ARTICLES}, {MATCHES} FROM activity"

STREAM_CROWDED_BUCKETS = f"""
    WITH {ARTICLES}, {BAND_ENTRIES}
    SELECT window_end, band, band_value, count(*) AS bucket_size, count(*) >= 1000 AS crowded
    FROM (SELECT *, dt + unnest(range(7))::INT AS window_end FROM band_entries) GROUP BY ALL HAVING count(*) >= 100"""

STREAM_REPOST_BURSTS = f"""
    WITH {DELIVERIES}
    SELECT {utc_date("loaded_at")} AS load_day, simhash, count(*) AS n_deliveries,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM deliveries GROUP BY ALL HAVING count(*) >= 10"""

STREAM_REPORTED_HASH_HITS = f"""
    WITH {ARTICLES}
    SELECT report_id, count(*) AS n_articles, count(DISTINCT account_id) AS n_accounts,
           min(first_loaded_at) AS first_loaded_at
    FROM ({REPORTED_HASH_MATCHES}) JOIN articles USING (account_id, simhash, dt) GROUP BY ALL"""

STREAM_NAME_ALERTS = f"""
    WITH {MEMBERS}, {build_member_ctes("nickname_changes", "feed_")},
    candidates AS MATERIALIZED (
        SELECT DISTINCT change_id, a.account_id AS other_account_id, a.name AS other_name, b.account_id, b.name
        FROM members a JOIN (SELECT *, {NAME_FEATURES} FROM feed_cleaned WHERE NOT closed) b
        ON {IN_CAPPED_BLOCK} AND a.account_id <> b.account_id AND {DISTANCE_PREFILTER} AND {PASSES_GUARDS})
    SELECT *, {edit_distance("name", "other_name")} AS distance FROM candidates WHERE distance <= 2"""

STREAM_CURRENT_NICKNAMES = f"""
    WITH {CHANGES}
    SELECT account_id, if(closed, NULL, nickname) AS nickname, closed, change_id, changed_at, n_changes
    FROM last_changes"""
