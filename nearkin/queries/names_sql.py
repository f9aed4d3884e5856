"""DuckDB reference SQL for the nickname queries."""

from nearkin.queries.inputs_sql import (
    ALL_NAME_PAIRS,
    IN_CAPPED_BLOCK,
    LOOKALIKES,
    DISTANCE_PREFILTER,
    MEMBERS,
    NAME_PAIR_COLUMNS,
    NAME_PAIRS,
    IS_NUMERIC,
    PROTECTED_HITS,
    HAS_STOP_PREFIX,
    edit_distance,
)

GUARDED_CANDIDATES = f"""
    guarded AS (
        SELECT a.block_key, a.account_id, a.name, CASE
            WHEN (a.account_id, a.name) = (b.account_id, b.name) THEN 'itself'
            WHEN abs(a.n_chars - b.n_chars) > 2 THEN 'length_gap'
            WHEN a.digits AND b.digits THEN 'both_digits'
            WHEN a.short AND b.short THEN 'both_short'
            WHEN NOT {DISTANCE_PREFILTER} THEN 'too_far'
            WHEN {edit_distance("a.name", "b.name")} > 2 THEN 'too_far'
            ELSE 'matched' END AS outcome
        FROM members a JOIN members b ON {IN_CAPPED_BLOCK})"""

NAME_MIN_LENGTH = f"WITH {MEMBERS} FROM trimmed WHERE length(nickname) >= 4"

NAME_STOP_PREFIX = f"WITH {MEMBERS} FROM trimmed WHERE NOT {HAS_STOP_PREFIX}"

NAME_NOT_NUMERIC = f"WITH {MEMBERS} FROM trimmed WHERE NOT {IS_NUMERIC}"

NAME_NORMALIZE = f"WITH {MEMBERS} SELECT account_id, nickname, name FROM cleaned"

NAME_BLOCK_KEY = f"WITH {MEMBERS} SELECT account_id, nickname, block_key FROM cleaned"

NAME_MEMBERS = f"""
    WITH {MEMBERS} SELECT block_key, account_id, name, block_size, block_size < 400 AS compared FROM members"""

NAME_BLOCKS = f"WITH {MEMBERS} FROM blocks"

OVERSIZED_BLOCKS = f"WITH {MEMBERS} SELECT block_key, account_id, name, block_size FROM members WHERE block_size >= 400"

CAPPED_MEMBERS = f"WITH {MEMBERS} SELECT block_key, account_id, name FROM members WHERE block_size < 400"

SIMILAR_NAMES = f"WITH {MEMBERS}, {NAME_PAIRS} SELECT block_key, {NAME_PAIR_COLUMNS} FROM name_pairs"

SIMILAR_NAMES_OVERSIZED = f"""
    WITH {MEMBERS}, {ALL_NAME_PAIRS}
    SELECT block_key, {NAME_PAIR_COLUMNS} FROM all_name_pairs WHERE block_key = block_key_2 AND block_size >= 400"""

SIMILAR_NAMES_UNBLOCKED = f"""
    WITH {MEMBERS}, {ALL_NAME_PAIRS}
    SELECT DISTINCT {NAME_PAIR_COLUMNS} FROM all_name_pairs WHERE (account_id_1, name_1) <> (account_id_2, name_2)"""

NEAREST_NAMES = f"""
    WITH {MEMBERS}, {NAME_PAIRS}, {LOOKALIKES}
    SELECT one AS account_id, row_number() OVER (PARTITION BY one ORDER BY distance, other)::INT AS closeness_rank,
           other AS other_account_id, distance, count(*) OVER (PARTITION BY one) AS n_lookalikes
    FROM lookalikes QUALIFY closeness_rank <= 3"""

PROTECTED_NAME_MATCHES = f"WITH {MEMBERS}, {PROTECTED_HITS} FROM protected_hits"

NAME_FILTER_AUDIT = f"""
    WITH {MEMBERS},
    judged AS (
        SELECT nickname, 1 AS one, CASE
            WHEN coalesce(account_id, '') = '' THEN 'no_id'
            WHEN coalesce(nickname, '') = '' THEN 'no_name'
            WHEN length(nickname) < 4 THEN 'too_short'
            WHEN {HAS_STOP_PREFIX} THEN 'stop_prefix'
            WHEN {IS_NUMERIC} THEN 'numeric'
            ELSE 'kept' END AS outcome
        FROM trimmed)
    SELECT outcome, count(one) AS n_rows, count(DISTINCT nickname) AS n_nicknames
    FROM unnest(['no_id', 'no_name', 'too_short', 'stop_prefix', 'numeric', 'kept']) o(outcome)
    LEFT JOIN judged USING (outcome) GROUP BY outcome"""

BLOCK_PAIR_COST = f"""
    WITH {MEMBERS}
    SELECT count(*) AS n_members, count(DISTINCT block_key) AS n_blocks,
           coalesce(sum(block_size - 1) // 2, 0)::BIGINT AS pair_cost,
           coalesce(sum(block_size - 1) FILTER (block_size < 400) // 2, 0)::BIGINT AS compared_cost
    FROM members"""

TOP_BLOCKS = f"""
    WITH {MEMBERS}
    SELECT *, row_number() OVER (ORDER BY block_size DESC, block_key DESC)::INT AS size_rank,
           block_size >= 400 AS oversized
    FROM blocks QUALIFY size_rank <= 50"""

MEMBERS_BY_LENGTH = f"""
    WITH {MEMBERS}
    SELECT block_key, account_id, name, n_chars::INT AS name_length,
           row_number() OVER (PARTITION BY block_key ORDER BY n_chars, account_id, name) AS length_rank
    FROM members"""

NAME_CANDIDATES = f"""
    WITH {MEMBERS}, {GUARDED_CANDIDATES}
    SELECT block_key, account_id, name, count(*) FILTER (outcome <> 'itself') AS n_candidates
    FROM guarded GROUP BY ALL"""

NAME_PAIR_GUARDS = f"""
    WITH {MEMBERS}, {GUARDED_CANDIDATES}
    SELECT block_key, account_id, name,
           count(*) FILTER (outcome = 'length_gap') AS n_length_gap,
           count(*) FILTER (outcome = 'both_digits') AS n_both_digits,
           count(*) FILTER (outcome = 'both_short') AS n_both_short,
           count(*) FILTER (outcome IN ('too_far', 'matched')) AS n_passed
    FROM guarded GROUP BY ALL"""

NAME_CANDIDATE_FUNNEL = f"""
    WITH {MEMBERS}, {GUARDED_CANDIDATES}
    SELECT outcome, count(name) // 2 AS n_pairs
    FROM unnest(['length_gap', 'both_digits', 'both_short', 'too_far', 'matched']) o(outcome)
    LEFT JOIN guarded USING (outcome) GROUP BY outcome"""

BLOCK_SETTING_SWEEP = f"""
    WITH {MEMBERS},
    sizes AS (
        SELECT prefix_len, count(DISTINCT (account_id, name)) AS n
        FROM cleaned, unnest([2, 3, 4]) p(prefix_len) GROUP BY prefix_len, lower(left(nickname, prefix_len)))
    SELECT prefix_len, block_cap, count(n) AS n_blocks, count(*) FILTER (n >= block_cap) AS n_oversized,
           coalesce(sum(n) FILTER (n >= block_cap), 0)::BIGINT AS n_skipped,
           coalesce(sum(n * (n - 1) // 2) FILTER (n < block_cap), 0)::BIGINT AS compared_cost
    FROM (FROM unnest([2, 3, 4]) p(prefix_len), unnest([100, 400, 1600]) c(block_cap))
    LEFT JOIN sizes USING (prefix_len) GROUP BY prefix_len, block_cap"""

STOP_PREFIX_CANDIDATES = f"""
    WITH {MEMBERS},
    majorities AS (
        SELECT block_key, block_size, prefix, count(*) AS n_covered
        FROM (SELECT *, left(name, unnest(range(n_chars + 1))) AS prefix FROM members WHERE block_size >= 400)
        GROUP BY ALL HAVING 2 * count(*) > block_size)
    FROM majorities QUALIFY length(prefix) = max(length(prefix)) OVER (PARTITION BY block_key)"""

NAME_BLOCKING_RECALL = f"""
    WITH {MEMBERS}, {ALL_NAME_PAIRS}
    SELECT distance,
           count(*) FILTER (block_key = block_key_2 AND block_size < 400) AS n_found,
           count(*) FILTER (block_key = block_key_2 AND block_size >= 400) AS n_lost_cap,
           count(*) FILTER (block_key <> block_key_2) AS n_lost_prefix,
           n_found / nullif(count(block_key), 0) AS recall
    FROM unnest([0, 1, 2]) d(distance) LEFT JOIN all_name_pairs USING (distance) GROUP BY distance"""
