"""DuckDB reference SQL that recomputes the incrementally updated tables from scratch."""

from nearkin.jobs.repost_tables import TABLES
from nearkin.queries.inputs_sql import (
    ARTICLE_PAIR_COLUMNS,
    ARTICLES,
    BAND_ENTRIES,
    CHANGES,
    COMPONENTS,
    IN_CAPPED_BLOCK,
    LOOKALIKES,
    MATCHES,
    MEMBERS,
    NAME_PAIR_COLUMNS,
    NAME_PAIRS,
    PROTECTED_HITS,
    RUN_DAY,
    build_similar_pairs_cte,
    edit_distance,
    build_member_ctes,
    trim,
    utc_date,
)

MERGED_ACCOUNTS = f"""{CHANGES},
    dump AS (FROM (SELECT DISTINCT {trim("account_id")} AS account_id, nickname FROM accounts) WHERE account_id <> ''),
    merged AS (
        SELECT account_id, nickname, if(account_id IN (SELECT account_id FROM dump), 'updated', 'inserted') AS origin,
               change_id
        FROM last_changes WHERE NOT closed
        UNION ALL SELECT account_id, nickname, 'kept', NULL FROM dump ANTI JOIN changes USING (account_id))"""

# ``known_on`` is the UTC date on which the second of a match's two articles arrived.
DATED_MATCHES = f"""
    dated_matches AS (
        SELECT matches.*, {utc_date("greatest(a.first_loaded_at, b.first_loaded_at)")} AS known_on
        FROM matches
        JOIN articles a ON a.account_id = account_id_1 AND a.simhash = simhash_1 AND a.dt = dt_1
        JOIN articles b ON b.account_id = account_id_2 AND b.simhash = simhash_2 AND b.dt = dt_2)"""

ACCOUNTS_UPSERT = f"WITH {MERGED_ACCOUNTS} FROM merged"

NAME_PAIRS_REFRESH = f"""
    WITH {MEMBERS}, {NAME_PAIRS}, {MERGED_ACCOUNTS}, {build_member_ctes("merged", "new_")},
    {build_similar_pairs_cte("new_name_pairs", IN_CAPPED_BLOCK, "new_members")},
    earlier AS (SELECT block_key, {NAME_PAIR_COLUMNS} FROM name_pairs),
    later AS (SELECT block_key, {NAME_PAIR_COLUMNS} FROM new_name_pairs)
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

NICKNAME_HISTORY = f"""
    WITH {CHANGES},
    states AS (
        SELECT account_id, changed_at, closed, nickname,
               if(closed, 'closed', coalesce('=' || nickname, 'unnamed')) AS state
        FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY account_id, changed_at)),
    starts AS (
        FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at)),
    stretches AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to FROM starts),
    held AS (
        SELECT *, lag(nickname) OVER (PARTITION BY account_id ORDER BY changed_at) AS previous
        FROM stretches WHERE NOT closed)
    SELECT account_id, changed_at AS valid_from, valid_to, nickname, {edit_distance("previous", "nickname")} AS rename_distance
    FROM held"""

PROTECTED_NAME_STRETCHES = f"""
    WITH history AS ({NICKNAME_HISTORY}), {build_member_ctes("history")}, {PROTECTED_HITS}
    SELECT account_id, valid_from, valid_to, name, name_id, protected_name, distance
    FROM cleaned JOIN protected_hits USING (account_id, name)"""

PERSONAL_NAME_STRETCHES = PROTECTED_NAME_STRETCHES.replace(
    "FROM nickname_changes", "FROM personal_nickname_changes"
)

REPEATS_BY_NICKNAME_AT_THE_TIME = f"""
    WITH {ARTICLES}, {MATCHES}, {CHANGES},
    attributed AS (
        FROM activity JOIN changes USING (account_id) WHERE {utc_date("changed_at")} <= dt
        QUALIFY row_number() OVER (PARTITION BY account_id, dt ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT change_id, account_id, nickname, closed, sum(n_articles)::BIGINT AS n_articles,
           sum(n_repeats)::BIGINT AS n_repeats
    FROM attributed GROUP BY ALL"""

ARTICLE_PAIRS_LATE_MERGE = f"""
    WITH {ARTICLES}, {MATCHES}, {DATED_MATCHES}
    SELECT {ARTICLE_PAIR_COLUMNS},
           CASE WHEN known_on < DATE '2024-03-01' THEN 'stored' WHEN dt_1 < DATE '2024-03-01' THEN 'late'
           ELSE 'new' END AS origin
    FROM dated_matches"""

MONTHLY_ROLLUP_UPSERT = f"""
    WITH {ARTICLES}, {MATCHES}, {DATED_MATCHES},
    noticed AS (
        SELECT account_id, dt, min(known_on) AS known_on
        FROM (SELECT account_id_1 AS account_id, simhash_1 AS simhash, dt_1 AS dt, known_on FROM dated_matches
              UNION ALL SELECT account_id_2, simhash_2, dt_2, known_on FROM dated_matches WHERE dt_1 = dt_2)
        GROUP BY account_id, simhash, dt)
    SELECT strftime(dt, '%Y-%m') AS month, account_id, count(*) AS n_repeats,
           max(CASE WHEN known_on < DATE '2024-02-15' THEN 1
                    WHEN known_on < DATE '2024-03-01' THEN 2 ELSE 3 END) AS last_batch
    FROM noticed GROUP BY ALL"""

BAND_INDEX_ROLL = f"""
    WITH {ARTICLES}, {BAND_ENTRIES}
    SELECT account_id, simhash, dt, band, band_value, {RUN_DAY} IN (dt, {utc_date("first_loaded_at")}) AS added
    FROM band_entries WHERE dt BETWEEN {RUN_DAY} - 6 AND {RUN_DAY} AND {utc_date("first_loaded_at")} <= {RUN_DAY}"""

NIGHTS = ("2024-02-29", "2024-03-01", "2024-03-12")


def _build_clusters_sql(change_filter: str) -> str:
    """Build SQL for each linked account's sorted ``cluster`` after applying changes that match ``change_filter``."""
    return f"""
    WITH RECURSIVE {MERGED_ACCOUNTS.replace("FROM nickname_changes", f"FROM nickname_changes WHERE {change_filter}")},
    {build_member_ctes("merged")}, {NAME_PAIRS}, {LOOKALIKES}, edges AS MATERIALIZED (FROM lookalikes), {COMPONENTS}
    SELECT node AS account_id, list_sort(list(node) OVER (PARTITION BY component)) AS cluster FROM components"""


NIGHTLY_CLUSTERS = " UNION ALL ".join(
    f"SELECT {run_index} AS run, * FROM ({_build_clusters_sql(change_filter)})"
    for run_index, change_filter in enumerate(
        [
            "false",
            *(f"{utc_date('changed_at')} <= DATE '{run_date}'" for run_date in NIGHTS),
        ]
    )
)

NAME_TABLES_NIGHTLY = f"""
    WITH clusters AS MATERIALIZED ({NIGHTLY_CLUSTERS}),
    earlier AS (SELECT run + 1 AS run, account_id, cluster AS old FROM clusters WHERE run < {len(NIGHTS)})
    SELECT ({list(NIGHTS)}[run])::DATE AS run_day, account_id, old[1] AS old_cluster_id,
           coalesce(len(old), 0) AS old_cluster_size, cluster[1] AS cluster_id,
           coalesce(len(cluster), 0) AS cluster_size, coalesce(len(list_intersect(old, cluster)), 0) AS n_stayed
    FROM clusters FULL JOIN earlier USING (run, account_id) WHERE run > 0 AND old IS DISTINCT FROM cluster"""

# ``units`` has one row per article, pair or repost that increments a table key, with the date of the increment.
REPOST_TABLES_NIGHTLY = f"""
    WITH {ARTICLES}, {MATCHES}, {DATED_MATCHES},
    runs AS (
        SELECT run_day, coalesce(lag(run_day) OVER (ORDER BY run_day), DATE '-infinity') AS last_day
        FROM (SELECT unnest({list(NIGHTS)})::DATE AS run_day)),
    figures(name, dt, accounts, known_on) AS (
        SELECT 'repeat_counts', dt, [account_id], min(known_on)
        FROM (SELECT account_id_1 AS account_id, simhash_1 AS simhash, dt_1 AS dt, known_on FROM dated_matches
              UNION ALL SELECT account_id_2, simhash_2, dt_2, known_on FROM dated_matches WHERE dt_1 = dt_2)
        GROUP BY account_id, simhash, dt
        UNION ALL
        SELECT unnest(if(dt_1 = dt_2, ['account_pairs', 'sameday_account_pairs'], ['account_pairs'])), dt_1,
               list_sort([account_id_1, account_id_2]), known_on
        FROM dated_matches WHERE account_id_1 <> account_id_2),
    units(table_name, key, known_on) AS (
        SELECT 'articles', (row_number() OVER ())::VARCHAR, {utc_date("first_loaded_at")} FROM articles
        UNION ALL SELECT 'pairs', (row_number() OVER ())::VARCHAR, known_on FROM dated_matches
        UNION ALL SELECT name || '_daily', dt || to_json(accounts), known_on FROM figures
        UNION ALL SELECT name || '_monthly', strftime(dt, '%Y-%m') || to_json(accounts), known_on FROM figures),
    amounts(run_day, table_name, before, after) AS (
        SELECT run_day, table_name, count_if(known_on <= last_day), count_if(known_on <= run_day)
        FROM units, runs GROUP BY run_day, table_name, key
        UNION ALL
        SELECT run_day, 'band_index',
               (dt BETWEEN last_day - 6 AND last_day AND {utc_date("first_loaded_at")} <= last_day)::INT,
               (dt BETWEEN run_day - 6 AND run_day AND {utc_date("first_loaded_at")} <= run_day)::INT
        FROM articles, runs, range(4)
        UNION ALL
        SELECT run_day, unnest({["band_index", *TABLES]}), 0, 0 FROM runs)
    SELECT run_day, table_name, count(*) FILTER (after > 0) AS n_rows, sum(after)::BIGINT AS total,
           count(*) FILTER (before = 0 AND after > 0) AS n_inserted,
           count(*) FILTER (before > 0 AND after > before) AS n_updated,
           count(*) FILTER (before > 0 AND after = 0) AS n_deleted
    FROM amounts GROUP BY ALL"""

CLOSED_ACCOUNTS_PURGE = f"""
    WITH {ARTICLES}, {MATCHES}, {CHANGES},
    gone AS (SELECT account_id FROM last_changes WHERE closed),
    marked AS (SELECT *, account_id NOT IN (FROM gone) AND other NOT IN (FROM gone) AS stays FROM views),
    items(account_id, kind, stays) AS (
        SELECT account_id, 'articles', account_id NOT IN (FROM gone) FROM articles
        UNION ALL SELECT account_id, 'pairs', stays FROM marked
                  WHERE account_id <> other OR (simhash, dt) < (other_simhash, other_dt)
        UNION ALL SELECT account_id, 'repeats', bool_or(stays) FROM marked
                  WHERE other_dt <= dt GROUP BY account_id, simhash, dt)
    SELECT account_id, account_id IN (FROM gone) AS closed,
           count(*) FILTER (kind = 'articles' AND stays) AS n_articles,
           count(*) FILTER (kind = 'pairs' AND stays) AS n_pairs,
           count(*) FILTER (kind = 'repeats' AND stays) AS n_repeats,
           count(*) FILTER (kind = 'articles' AND NOT stays) AS n_articles_removed,
           count(*) FILTER (kind = 'pairs' AND NOT stays) AS n_pairs_removed,
           count(*) FILTER (kind = 'repeats' AND NOT stays) AS n_repeats_removed
    FROM items GROUP BY account_id"""

PURGE_DAY = f"DATE '{NIGHTS[1]}'"

# ``units`` has one row per article, band, pair or repost that increments a table key; ``stays`` flags retained rows.
REPOST_TABLES_PURGE = f"""
    WITH {ARTICLES}, {MATCHES}, {DATED_MATCHES}, {CHANGES},
    gone AS (SELECT account_id FROM last_changes WHERE closed),
    sent AS (
        SELECT dt, account_id NOT IN (FROM gone) AS stays
        FROM articles WHERE {utc_date("first_loaded_at")} <= {PURGE_DAY}),
    paired AS (
        SELECT *, account_id_1 NOT IN (FROM gone) AND account_id_2 NOT IN (FROM gone) AS stays
        FROM dated_matches WHERE known_on <= {PURGE_DAY}),
    figures(name, dt, accounts, stays) AS (
        SELECT 'repeat_counts', dt, [account_id], bool_or(stays)
        FROM (SELECT account_id_1 AS account_id, simhash_1 AS simhash, dt_1 AS dt, stays FROM paired
              UNION ALL SELECT account_id_2, simhash_2, dt_2, stays FROM paired WHERE dt_1 = dt_2)
        GROUP BY account_id, simhash, dt
        UNION ALL
        SELECT unnest(if(dt_1 = dt_2, ['account_pairs', 'sameday_account_pairs'], ['account_pairs'])), dt_1,
               list_sort([account_id_1, account_id_2]), stays
        FROM paired WHERE account_id_1 <> account_id_2),
    units(table_name, key, stays) AS (
        SELECT 'articles', (row_number() OVER ())::VARCHAR, stays FROM sent
        UNION ALL SELECT 'band_index', (row_number() OVER ())::VARCHAR, stays
                  FROM (SELECT stays, unnest(range(4)) FROM sent WHERE dt BETWEEN {PURGE_DAY} - 6 AND {PURGE_DAY})
        UNION ALL SELECT 'pairs', (row_number() OVER ())::VARCHAR, stays FROM paired
        UNION ALL SELECT name || '_daily', dt || to_json(accounts), stays FROM figures
        UNION ALL SELECT name || '_monthly', strftime(dt, '%Y-%m') || to_json(accounts), stays FROM figures),
    amounts(table_name, before, after) AS (
        SELECT table_name, count(*), count_if(stays) FROM units GROUP BY table_name, key
        UNION ALL SELECT unnest({["band_index", *TABLES]}), 0, 0)
    SELECT table_name, count(*) FILTER (after > 0) AS n_rows, sum(after)::BIGINT AS total,
           count(*) FILTER (after > 0 AND after < before) AS n_updated,
           count(*) FILTER (before > 0 AND after = 0) AS n_deleted, sum(before - after)::BIGINT AS total_removed
    FROM amounts GROUP BY ALL"""
