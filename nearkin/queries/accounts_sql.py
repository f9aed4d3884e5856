"""DuckDB SQL for the account queries."""

from nearkin.queries.inputs_sql import (
    ARTICLES,
    COMPONENTS,
    LOOKALIKES,
    MATCHES,
    MEMBERS,
    NAME_PAIRS,
)

ROLLUPS = """
    between_accounts AS (
        SELECT dt_1 AS dt, strftime(dt_1, '%Y-%m') AS month, dt_1 = dt_2 AS same_day,
               least(account_id_1, account_id_2) AS account_a, greatest(account_id_1, account_id_2) AS account_b
        FROM matches WHERE account_id_1 <> account_id_2),
    repeat_counts_daily AS (SELECT dt, account_id, count(*) AS n_repeats FROM repeats GROUP BY ALL),
    repeat_counts_monthly AS (
        SELECT strftime(dt, '%Y-%m') AS month, account_id, count(*) AS n_repeats FROM repeats GROUP BY ALL),
    sameday_account_pairs_daily AS (
        SELECT dt, account_a, account_b, count(*) AS n_pairs FROM between_accounts WHERE same_day GROUP BY ALL),
    sameday_account_pairs_monthly AS (
        SELECT month, account_a, account_b, count(*) AS n_pairs FROM between_accounts WHERE same_day GROUP BY ALL),
    account_pairs_daily AS (SELECT dt, account_a, account_b, count(*) AS n_pairs FROM between_accounts GROUP BY ALL),
    account_pairs_monthly AS (
        SELECT month, account_a, account_b, count(*) AS n_pairs FROM between_accounts GROUP BY ALL)"""

SAMEDAY_LINKS = """
    links AS MATERIALIZED (
        SELECT account_id AS one, other, count(DISTINCT dt) AS n_days
        FROM views WHERE dt = other_dt AND account_id <> other GROUP BY ALL)"""

REPEAT_COUNTS_DAILY = f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM repeat_counts_daily"

REPEAT_COUNTS_MONTHLY = (
    f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM repeat_counts_monthly"
)

SAMEDAY_ACCOUNT_PAIRS_DAILY = (
    f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM sameday_account_pairs_daily"
)

SAMEDAY_ACCOUNT_PAIRS_MONTHLY = (
    f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM sameday_account_pairs_monthly"
)

ACCOUNT_PAIRS_DAILY = f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM account_pairs_daily"

ACCOUNT_PAIRS_MONTHLY = (
    f"WITH {ARTICLES}, {MATCHES}, {ROLLUPS} FROM account_pairs_monthly"
)

REPEAT_SHARE_ROLLING = f"""
    WITH {ARTICLES}, {MATCHES},
    islands AS (
        SELECT *, dt - row_number() OVER (PARTITION BY account_id, n_repeats > 0 ORDER BY dt)::INT AS island
        FROM activity)
    SELECT account_id, dt, (sum(n_articles) OVER week)::BIGINT AS n_articles_7d,
           (sum(n_repeats) OVER week)::BIGINT AS n_repeats_7d, n_repeats_7d / n_articles_7d AS repeat_share,
           if(n_repeats > 0, count(*) OVER (PARTITION BY account_id, n_repeats > 0, island ORDER BY dt), 0)::INT
               AS streak_days
    FROM islands WINDOW week AS (PARTITION BY account_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING)"""

ACCOUNT_ORIGINALITY = f"""
    WITH {ARTICLES}, {MATCHES},
    flags AS (
        SELECT account_id, bool_or(other <> account_id AND other_dt < dt) AS borrowed,
               bool_or(other <> account_id AND other_dt = dt) AS sameday,
               bool_or(other <> account_id AND other_dt > dt) AS lent,
               bool_or(other = account_id AND other_dt <= dt) AS own
        FROM articles LEFT JOIN views USING (account_id, simhash, dt) GROUP BY account_id, simhash, dt)
    SELECT account_id, count(*) AS n_articles, count(*) FILTER (borrowed) AS n_borrowed,
           count(*) FILTER (sameday) AS n_sameday, count(*) FILTER (lent) AS n_lent, count(*) FILTER (own) AS n_self,
           count(*) FILTER ((borrowed OR sameday OR own) IS NOT TRUE) / count(*) AS originality
    FROM flags GROUP BY ALL"""

ACCOUNT_REVIEW_EVIDENCE = f"""
    WITH {ARTICLES}, {MATCHES},
    known AS (
        SELECT review_id, reviewed_at, account_id, simhash, dt
        FROM account_reviews JOIN articles USING (account_id) WHERE first_loaded_at < reviewed_at),
    known_matches AS (
        SELECT known.*, other, other_dt FROM known JOIN views USING (account_id, simhash, dt)
        JOIN articles b ON (b.account_id, b.simhash, b.dt) = (other, other_simhash, other_dt)
        WHERE b.first_loaded_at < reviewed_at),
    flags AS (
        SELECT review_id, dt, bool_or(other <> account_id AND other_dt < dt) AS borrowed,
               bool_or(other <> account_id AND other_dt = dt) AS sameday,
               bool_or(other <> account_id AND other_dt > dt) AS lent,
               bool_or(other = account_id AND other_dt <= dt) AS own
        FROM known LEFT JOIN known_matches USING (review_id, account_id, simhash, dt) GROUP BY review_id, simhash, dt),
    partners AS (SELECT review_id, count(DISTINCT other) AS n FROM known_matches WHERE other <> account_id GROUP BY ALL)
    SELECT review_id, account_id, reviewed_at, abusive, count(dt) AS n_articles,
           count(*) FILTER (borrowed) AS n_borrowed, count(*) FILTER (sameday) AS n_sameday,
           count(*) FILTER (lent) AS n_lent, count(*) FILTER (own) AS n_self,
           count(dt) FILTER ((borrowed OR sameday OR own) IS NOT TRUE) / nullif(count(dt), 0) AS originality,
           coalesce(n, 0) AS n_partners
    FROM account_reviews LEFT JOIN flags USING (review_id) LEFT JOIN partners USING (review_id) GROUP BY ALL"""

COPY_FLOWS = f"""
    WITH {ARTICLES}, {MATCHES}
    SELECT account_id AS copier_id, other AS source_id, count(DISTINCT (simhash, dt)) AS n_copies,
           n_copies / any_value(n_sent) AS output_share, min(dt) AS first_dt, max(dt) AS last_dt
    FROM views JOIN (SELECT account_id, count(*) AS n_sent FROM articles GROUP BY ALL) USING (account_id)
    WHERE other <> account_id AND other_dt < dt GROUP BY account_id, other"""

TOP_COPIED_ACCOUNTS = f"""
    WITH {ARTICLES}, {MATCHES},
    sources AS (
        SELECT strftime(other_dt, '%Y-%m') AS month, account_id,
               count(DISTINCT other) AS n_copiers, count(DISTINCT (simhash, dt)) AS n_copied
        FROM views WHERE other <> account_id AND other_dt > dt GROUP BY ALL)
    SELECT *,
           row_number() OVER (PARTITION BY month ORDER BY n_copiers DESC, n_copied DESC, account_id)::INT AS copied_rank
    FROM sources QUALIFY copied_rank <= 50"""

SOURCE_RANK = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES},
    votes AS MATERIALIZED (
        SELECT account_id AS voter, other AS account_id, 1 / count(*) OVER (PARTITION BY views.account_id) AS share
        FROM views WHERE other <> views.account_id AND other_dt < dt),
    ranks(account_id, score, step) AS (
        SELECT voter, 1 / count(*) OVER (), 0 FROM (SELECT voter FROM votes UNION SELECT account_id FROM votes)
        UNION ALL
        SELECT account_id, (0.15 + 0.85 * sum(if(voter IS NULL, score, 0)) OVER ()) / count(*) OVER ()
                           + 0.85 * coalesce(received, 0), step + 1
        FROM ranks
        LEFT JOIN (SELECT v.account_id, sum(score * share) AS received
                   FROM votes v JOIN ranks r ON r.account_id = voter GROUP BY ALL) USING (account_id)
        LEFT JOIN (SELECT DISTINCT voter FROM votes) ON voter = account_id
        WHERE step < 20)
    SELECT account_id, score FROM ranks WHERE step = 20"""

LOOKALIKE_COPY_PAIRS = f"""
    WITH {ARTICLES}, {MATCHES}, {MEMBERS}, {NAME_PAIRS}, {LOOKALIKES}
    SELECT one AS account_a, l.other AS account_b, l.distance AS name_distance, count(*) AS n_pairs,
           count(*) FILTER (dt < other_dt) AS n_a_first, count(*) FILTER (other_dt < dt) AS n_b_first
    FROM lookalikes l JOIN views v ON account_id = one AND v.other = l.other WHERE one < l.other GROUP BY ALL"""

NAME_CLUSTERS = f"""
    WITH RECURSIVE {MEMBERS}, {NAME_PAIRS}, {LOOKALIKES}, edges AS MATERIALIZED (FROM lookalikes), {COMPONENTS}
    SELECT node AS account_id, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size,
           (SELECT count(*) FROM edges WHERE one = node) AS n_links
    FROM components"""

ACCOUNT_RINGS = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES}, {SAMEDAY_LINKS}, edges AS MATERIALIZED (FROM links WHERE n_days >= 3),
    {COMPONENTS},
    ties AS (
        SELECT component, count(*) AS ring_ties FROM edges JOIN components ON node = one AND one < other GROUP BY ALL)
    SELECT node AS account_id, component AS ring_id, count(*) OVER (PARTITION BY component) AS ring_size, ring_ties
    FROM components JOIN ties USING (component)"""

LINKED_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES}, {SAMEDAY_LINKS}, {MEMBERS}, {NAME_PAIRS}, {LOOKALIKES},
    edges AS MATERIALIZED (
        SELECT one, other, 'name' AS kind FROM lookalikes
        UNION ALL SELECT one, other, 'articles' FROM links WHERE n_days >= 3),
    {COMPONENTS}
    SELECT node AS account_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
           node IN (SELECT one FROM edges WHERE kind = 'name') AS by_name,
           node IN (SELECT one FROM edges WHERE kind = 'articles') AS by_articles
    FROM components"""

RING_TRIANGLES = f"""
    WITH {ARTICLES}, {MATCHES}, {SAMEDAY_LINKS},
    closed AS (
        SELECT a.one, count(*) AS n
        FROM links a JOIN links b ON a.one = b.one AND a.other < b.other
        JOIN links c ON c.one = a.other AND c.other = b.other
        GROUP BY ALL)
    SELECT one AS account_id, count(*) AS n_links, coalesce(max(n), 0) AS n_triangles,
           n_triangles / nullif(n_links * (n_links - 1) // 2, 0) AS closure
    FROM links LEFT JOIN closed USING (one) GROUP BY one"""

ABUSE_HOPS = f"""
    WITH RECURSIVE {ARTICLES}, {MATCHES}, {SAMEDAY_LINKS},
    found(account_id, hops, nearest_id) USING KEY (account_id) AS (
        SELECT account_id, 0, account_id FROM account_reviews WHERE abusive IS NOT NULL
        GROUP BY account_id HAVING last(abusive ORDER BY reviewed_at, review_id)
        UNION ALL
        SELECT other, min(hops) + 1, min(nearest_id) FROM found JOIN links ON one = account_id
        WHERE other NOT IN (SELECT account_id FROM recurring.found) GROUP BY other)
    FROM (SELECT DISTINCT one AS account_id FROM links) LEFT JOIN found USING (account_id)"""
