"""DuckDB SQL that reproduces the output of the file-based jobs."""

from nearkin.queries.accounts_sql import ROLLUPS
from nearkin.queries.inputs_sql import (
    ARTICLE_PAIR_COLUMNS,
    ARTICLES,
    MATCHES,
    NAME_PAIR_COLUMNS,
    NAME_PAIRS,
    IS_CANONICAL_ORDER,
    POST_FINGERPRINTS,
    RUN_DAY,
    SHARED_BANDS,
    PAIR_PROJECTION,
    article_line,
    build_member_ctes,
    parse_date,
    parse_signed_hash,
    trim,
)

ACCOUNT_LINES = rf"""
    judged AS (
        SELECT line, string_split({trim("line")}, chr(9)) AS field, CASE
            WHEN regexp_matches(line, '[\r\n]') THEN 'line_break'
            WHEN field = [''] THEN 'blank'
            WHEN len(field) = 1 THEN 'one_field'
            WHEN len(field) > 2 THEN 'extra_fields'
            ELSE 'ok' END AS status
        FROM account_lines),
    exported AS (
        SELECT line, status, if(status = 'ok', {trim("field[1]")}, NULL) AS account_id,
               if(status = 'ok', {trim("field[2]")}, NULL) AS nickname
        FROM judged),
    {build_member_ctes("exported")}"""

FINGERPRINT_LINES = rf"""
    judged AS (
        SELECT *, string_split(line, chr(9)) AS field, {parse_signed_hash("field[2]")} AS bits, {parse_date("field[3]")} AS day,
               CASE
            WHEN regexp_matches(line, '[\r\n]') OR len(field) < 3 THEN 'malformed'
            WHEN regexp_full_match(field[2], '0*|-[0-9]+') THEN 'no_hash'
            WHEN bits IS NULL THEN 'bad_hash'
            WHEN day IS NULL THEN 'bad_day'
            WHEN field[1] = '' THEN 'no_account'
            ELSE 'ok' END AS status
        FROM fingerprint_lines),
    parsed AS MATERIALIZED (
        SELECT partition_dt, line, status, if(status = 'ok', field[1], NULL) AS account_id,
               if(status = 'ok', bits, NULL) AS simhash, if(status = 'ok', day, NULL) AS dt
        FROM judged)"""

DAILY_RUNS = f"""{FINGERPRINT_LINES},
    windows AS MATERIALIZED (
        SELECT DISTINCT run_day, account_id, simhash, dt
        FROM (SELECT *, {parse_date("partition_dt")} + unnest(range(7))::INT AS run_day FROM parsed WHERE status = 'ok')
        WHERE run_day BETWEEN DATE '2024-02-25' AND DATE '2024-03-05'),
    close_pairs AS MATERIALIZED (
        SELECT run_day, {PAIR_PROJECTION} FROM windows a JOIN windows b USING (run_day) WHERE a.dt = run_day AND distance <= 4
        UNION SELECT run_day, {PAIR_PROJECTION} FROM windows a JOIN windows b USING (run_day)
        WHERE b.dt = run_day AND distance <= 4),
    runs AS (FROM close_pairs WHERE {IS_CANONICAL_ORDER} AND {SHARED_BANDS} > 0)"""

SCAN_ACCOUNTS_TSV = f"WITH {ACCOUNT_LINES} FROM exported"

SCAN_FINGERPRINTS_TSV = f"WITH {FINGERPRINT_LINES} FROM parsed"

SCAN_LOOKBACK_WINDOW = f"""
    WITH {FINGERPRINT_LINES}
    SELECT folder_day, count(line) = 0 AS missing, count(line) AS n_lines, count(dt) AS n_valid,
           count(*) FILTER (dt < folder_day) AS n_late, count(*) FILTER (dt > folder_day) AS n_early,
           count(DISTINCT (account_id, simhash, dt)) FILTER (status = 'ok') AS n_articles
    FROM (SELECT {RUN_DAY} - unnest(range(7))::INT AS folder_day)
    LEFT JOIN parsed ON partition_dt = strftime(folder_day, '%Y%m%d') GROUP BY folder_day"""

FINGERPRINT_VALIDATE = f"WITH {ARTICLES} FROM articles"

SIMILAR_NAMES_JOB = f"""
    WITH {ACCOUNT_LINES}, {NAME_PAIRS}
    SELECT block_key, {NAME_PAIR_COLUMNS},
           concat_ws(chr(9), account_id_1, name_1, account_id_2, name_2) || ' ' || distance AS line
    FROM name_pairs"""

OVERSIZED_BLOCKS_JOB = f"""
    WITH {ACCOUNT_LINES} SELECT block_key, account_id, name, block_size FROM members WHERE block_size >= 400"""

NEAR_DUPLICATE_ARTICLES_JOB = f"""
    WITH {DAILY_RUNS}
    SELECT {ARTICLE_PAIR_COLUMNS}, {article_line("_1")} || chr(9) || {article_line("_2")} AS line
    FROM runs WHERE run_day = {RUN_DAY}"""

ARTICLE_JOB_CATCH_UP = f"WITH {DAILY_RUNS} FROM runs"

NEAR_DUPLICATE_ARTICLES_BACKFILL = (
    f"WITH {ARTICLES}, {MATCHES} SELECT {ARTICLE_PAIR_COLUMNS} FROM matches"
)

REPOST_TABLES_BUILD = f"""
    WITH {POST_FINGERPRINTS},
    articles AS (
        SELECT DISTINCT account_id, simhash, dt FROM fingerprinted
        WHERE account_id <> '' AND simhash <> 0 AND dt IS NOT NULL),
    {MATCHES}, {ROLLUPS},
    written(table_name, period, amount) AS (
        SELECT 'articles', dt::VARCHAR, 1 FROM articles
        UNION ALL SELECT 'pairs', dt_1::VARCHAR, 1 FROM matches
        UNION ALL SELECT 'repeat_counts_daily', dt::VARCHAR, n_repeats FROM repeat_counts_daily
        UNION ALL SELECT 'repeat_counts_monthly', month, n_repeats FROM repeat_counts_monthly
        UNION ALL SELECT 'sameday_account_pairs_daily', dt::VARCHAR, n_pairs FROM sameday_account_pairs_daily
        UNION ALL SELECT 'sameday_account_pairs_monthly', month, n_pairs FROM sameday_account_pairs_monthly
        UNION ALL SELECT 'account_pairs_daily', dt::VARCHAR, n_pairs FROM account_pairs_daily
        UNION ALL SELECT 'account_pairs_monthly', month, n_pairs FROM account_pairs_monthly)
    SELECT table_name, period, count(*) AS n_rows, sum(amount)::BIGINT AS total FROM written GROUP BY ALL"""

SINK_OVERSIZED_BLOCKS = f"""
    SELECT row_number() OVER (ORDER BY block_key) AS line_number, block_key, block_size,
           strlen('(' || block_size || ',' || block_key || ',' || string_agg(account_id || ':' || name, ' ') || ')')
               AS n_bytes
    FROM ({OVERSIZED_BLOCKS_JOB}) GROUP BY block_key, block_size"""

SINK_NAME_PAIRS = f"SELECT {NAME_PAIR_COLUMNS} FROM ({SIMILAR_NAMES_JOB})"

SINK_ARTICLE_PAIRS = (
    f"SELECT * EXCLUDE (distance, line) FROM ({NEAR_DUPLICATE_ARTICLES_JOB})"
)
