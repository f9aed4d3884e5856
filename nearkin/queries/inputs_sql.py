"""Shared DuckDB SQL for the ``*_sql`` modules: brute-force versions of the cleaning and matching rules.

The constants are SQL expressions and common table expressions (CTEs). They avoid blocking, banding
and grouping as optimizations, so bugs in those optimizations show up as result mismatches.
"""

RUN_DAY = "DATE '2024-03-02'"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing characters in the range U+0000 to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def edit_distance(first: str, second: str) -> str:
    """Return SQL for the Levenshtein distance in code points.

    DuckDB counts bytes, so each character is first mapped to a single byte.
    """

    def to_single_byte_chars(text: str) -> str:
        encoded_char = f"chr(1 + (instr({first} || {second}, ch) % 127)::INT)"
        return f"left(array_to_string([{encoded_char} FOR ch IN string_split({text}, '')], ''), length({text}))"

    return f"levenshtein({to_single_byte_chars(first)}, {to_single_byte_chars(second)})::INT"


def parse_signed_hash(text: str) -> str:
    """Return SQL that parses an unsigned 64-bit decimal into a signed BIGINT, or null if zero or invalid."""
    unsigned = f"if(regexp_full_match({text}, '[0-9]+'), nullif(try_cast({text} AS UBIGINT), 0), NULL)"
    return f"(({unsigned}::HUGEINT + {2**63}) % {2**64} - {2**63})::BIGINT"


def parse_date(text: str) -> str:
    """Return SQL that parses a yyyyMMdd string into a date, or null if invalid."""
    has_valid_format = f"regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'"
    return f"if({has_valid_format}, try_strptime({text}, '%Y%m%d')::DATE, NULL)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def band_value(simhash: str, band: int | str) -> str:
    """Return SQL that extracts one of a hash's four 16-bit bands. Band 1 is the most significant."""
    return f"(({simhash} >> (64 - 16 * {band})) & 65535)::INT"


def count_equal_bands(first: str, second: str) -> str:
    """Return SQL that counts the bands in which two hashes are equal."""
    return (
        "("
        + " + ".join(
            f"({band_value(first, band)} = {band_value(second, band)})::INT"
            for band in range(1, 5)
        )
        + ")"
    )


def article_line(suffix: str = "") -> str:
    """Return SQL that serializes an article as a tab-separated line."""
    unsigned = f"(simhash{suffix}::HUGEINT + {2**64}) % {2**64}"
    return f"concat_ws(chr(9), account_id{suffix}, {unsigned}, strftime(dt{suffix}, '%Y%m%d'))"


HAS_STOP_PREFIX = (
    "(starts_with(nickname, '新注册公众号') OR starts_with(nickname, '微信公众号'))"
)
IS_NUMERIC = r"regexp_full_match(replace(replace(nickname, '@qq.com', ''), '@mail.example', ''), '\p{Nd}+')"
IS_USABLE = f"length(nickname) >= 4 AND NOT {HAS_STOP_PREFIX} AND NOT {IS_NUMERIC}"
NAME = "lower(replace(nickname, ' ', ''))"
# ``letters`` is a bitmask of hashed characters. Two edits flip at most four bits, which prunes most pairs cheaply.
NAME_FEATURES = r"""length(name) AS n_chars, regexp_full_match(name, '\p{Nd}+') AS digits,
    regexp_full_match(name, '[\p{L}\p{Nd}]{1,5}') AS short,
    list_bit_or([1::UBIGINT << (hash(ch) % 63) FOR ch IN string_split(name, '')]) AS letters"""
DISTANCE_PREFILTER = "bit_count(xor(a.letters, b.letters)) <= 4"
PASSES_GUARDS = "NOT (a.digits AND b.digits) AND NOT (a.short AND b.short)"
NAME_PAIR_COLUMNS = "account_id_1, name_1, account_id_2, name_2, distance"


def build_member_ctes(accounts_table: str, prefix: str = "") -> str:
    """Build the ``trimmed``, ``cleaned``, ``members`` and ``blocks`` CTEs for an accounts table."""
    return f"""
    {prefix}trimmed AS (
        SELECT * REPLACE ({trim("account_id")} AS account_id, {trim("nickname")} AS nickname) FROM {accounts_table}),
    {prefix}cleaned AS (
        SELECT *, lower(left(nickname, 3)) AS block_key, {NAME} AS name
        FROM {prefix}trimmed WHERE account_id <> '' AND {IS_USABLE}),
    {prefix}members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY block_key) AS block_size, {NAME_FEATURES}
        FROM (SELECT DISTINCT block_key, account_id, name FROM {prefix}cleaned)),
    {prefix}blocks AS (SELECT DISTINCT block_key, block_size FROM {prefix}members)"""


def build_similar_pairs_cte(
    name: str, join_condition: str, members_table: str = "members"
) -> str:
    """Build the CTEs for similar-name pairs of members ``a`` and ``b`` that satisfy ``join_condition``."""
    return f"""
    {name}_candidates AS MATERIALIZED (
        SELECT a.block_key, b.block_key AS block_key_2, a.block_size,
               a.account_id AS account_id_1, a.name AS name_1, b.account_id AS account_id_2, b.name AS name_2
        FROM {members_table} a, {members_table} b WHERE {DISTANCE_PREFILTER} AND {PASSES_GUARDS} AND {join_condition}),
    {name} AS MATERIALIZED (
        SELECT *, {edit_distance("name_1", "name_2")} AS distance FROM {name}_candidates
        WHERE (account_id_1, name_1, block_key) < (account_id_2, name_2, block_key_2) AND distance <= 2)"""


IN_CAPPED_BLOCK = "a.block_key = b.block_key AND a.block_size < 400"
MEMBERS = build_member_ctes("accounts")
NAME_PAIRS = build_similar_pairs_cte("name_pairs", IN_CAPPED_BLOCK)
ALL_NAME_PAIRS = build_similar_pairs_cte("all_name_pairs", "true")
LOOKALIKES = """
    lookalikes AS (
        SELECT one, other, min(distance) AS distance
        FROM (SELECT account_id_1 AS one, account_id_2 AS other, distance FROM name_pairs
              UNION ALL SELECT account_id_2, account_id_1, distance FROM name_pairs)
        WHERE one <> other GROUP BY ALL)"""
PROTECTED_HITS = f"""
    protected AS (
        SELECT name_id, {NAME} AS name
        FROM (SELECT name_id, {trim("nickname")} AS nickname FROM protected_names) WHERE {IS_USABLE}),
    screened AS MATERIALIZED (
        SELECT DISTINCT name_id, a.account_id, a.name, b.name AS protected_name
        FROM members a, (SELECT *, {NAME_FEATURES} FROM protected) b
        WHERE {DISTANCE_PREFILTER} AND (a.name = b.name OR {PASSES_GUARDS})),
    protected_hits AS (SELECT *, {edit_distance("name", "protected_name")} AS distance FROM screened WHERE distance <= 2)"""

DELIVERIES = f"""
    deliveries AS (
        FROM (SELECT account_id, {parse_signed_hash("simhash")} AS simhash, {parse_date("dt")} AS dt, loaded_at
              FROM fingerprints)
        WHERE account_id <> '' AND simhash IS NOT NULL AND dt IS NOT NULL)"""
ARTICLES = f"""{DELIVERIES},
    articles AS MATERIALIZED (
        SELECT account_id, simhash, dt, count(*) AS n_rows, min(loaded_at) AS first_loaded_at
        FROM deliveries GROUP BY ALL)"""

PAIR_PROJECTION = """a.account_id AS account_id_1, a.simhash AS simhash_1, a.dt AS dt_1,
    b.account_id AS account_id_2, b.simhash AS simhash_2, b.dt AS dt_2,
    bit_count(xor(a.simhash, b.simhash))::INT AS distance"""
IS_CANONICAL_ORDER = "(dt_2, account_id_1, simhash_1) < (dt_1, account_id_2, simhash_2)"
SHARED_BANDS = count_equal_bands("simhash_1", "simhash_2")
ARTICLE_PAIR_COLUMNS = (
    "account_id_1, simhash_1, dt_1, account_id_2, simhash_2, dt_2, distance"
)


def build_match_ctes(lookback_days: int) -> str:
    """Build CTEs for ``close_pairs`` (within four bits and ``lookback_days``) and the ``matches`` that share a band."""
    return f"""
    close_pairs AS MATERIALIZED (
        SELECT {PAIR_PROJECTION}
        FROM (SELECT *, dt - unnest(range({lookback_days + 1}))::INT AS earlier FROM articles) a
        JOIN articles b ON b.dt = a.earlier AND bit_count(xor(a.simhash, b.simhash)) <= 4),
    true_pairs AS (SELECT *, {SHARED_BANDS} AS shared_bands FROM close_pairs WHERE {IS_CANONICAL_ORDER}),
    matches AS (FROM true_pairs WHERE shared_bands > 0)"""


# ``views`` lists each match in both directions; ``activity`` counts articles and reposts by day and account.
MATCHES = f"""{build_match_ctes(6)},
    views AS (
        SELECT account_id_1 AS account_id, simhash_1 AS simhash, dt_1 AS dt,
               account_id_2 AS other, simhash_2 AS other_simhash, dt_2 AS other_dt, distance FROM matches
        UNION ALL SELECT account_id_2, simhash_2, dt_2, account_id_1, simhash_1, dt_1, distance FROM matches),
    repeats AS (SELECT DISTINCT account_id, simhash, dt, true AS repeated FROM views WHERE other_dt <= dt),
    activity AS (
        SELECT dt, account_id, count(*) AS n_articles, count(repeated) AS n_repeats
        FROM articles LEFT JOIN repeats USING (account_id, simhash, dt) GROUP BY ALL)"""
BAND_ENTRIES = f"""
    band_entries AS (
        SELECT *, {band_value("simhash", "band")} AS band_value
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS band FROM articles))"""

POST_FINGERPRINTS = rf"""
    texts AS (
        SELECT *, list_distinct(regexp_extract_all(lower(body), '[\p{{L}}\p{{Nd}}]+')) AS words
        FROM (SELECT DISTINCT * FROM posts)),
    votes AS (
        SELECT post_id, place, 2 * sum((bits >> place::UBIGINT) & 1) > count(*) AS is_set
        FROM (SELECT post_id, ('0x' || left(md5(unnest(words)), 16))::UBIGINT AS bits FROM texts), range(64) p(place)
        GROUP BY ALL),
    fingerprinted AS MATERIALIZED (
        SELECT texts.*, {utc_date("sent_at")} AS dt, simhash
        FROM texts JOIN (
            SELECT post_id, sum(is_set::INT * if(place = 63, -1, 1) * (1::HUGEINT << place))::BIGINT AS simhash
            FROM votes GROUP BY ALL) USING (post_id))"""

CHANGES = f"""
    changes AS (
        SELECT DISTINCT * FROM (SELECT * REPLACE ({trim("account_id")} AS account_id) FROM nickname_changes)
        WHERE account_id <> ''),
    last_changes AS (
        SELECT *, count(*) OVER (PARTITION BY account_id) AS n_changes FROM changes
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

# Connected components. Requires ``WITH RECURSIVE`` and an ``edges(one, other)`` CTE with edges in both directions.
COMPONENTS = """
    reached(node, origin) AS (
        SELECT one, one FROM edges GROUP BY one HAVING one < min(other)
        UNION SELECT other, origin FROM reached JOIN edges ON one = node AND other > origin),
    components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""
