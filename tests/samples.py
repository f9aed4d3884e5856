"""Small input tables covering edge cases. All IDs, names, texts and verdicts are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from nearkin.sources.catalog import SCHEMAS
from tests.brute import to_signed

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    " 007 ",
    "007",
    "7",
    "a-b",
    "a_b",
    "a#b",
    "a:b",
    "A:B",
    "\N{GRINNING FACE}",
    "～",
    "x\ty",
]
EDGE_CASE_NICKNAMES = [
    *(
        None,
        "",
        "    ",
        "abc",
        " abc\t",
        "a  b",
        "a  c",
        "a   b",
        "\\N",
        '"quoted',
        '"quoted"',
    ),
    *(
        "12345678",
        "１２３４５",
        "123@qq.com",
        "123@QQ.com",
        "@qq.com",
        "1@qq.com2@mail.example",
        "abc@qq.com",
    ),
    *(
        "123 456",
        "123 457",
        "123a5",
        "1234 5",
        "123 45x",
        "新注册公众号",
        " 微信公众号abc",
        "微信公众abc",
    ),
    *(
        "Coffee Shop",
        "coffeeshop",
        "\x01coffeeshops\x1f",
        "co ffeeshop",
        "koffeeshop",
        "Ｃｏｆｆｅｅｓｈｏｐ",
    ),
    *(
        "coffee\N{IDEOGRAPHIC SPACE}shop",
        "coffeeshop\N{GRINNING FACE}",
        "coffee\nshop",
        "coffee\rshop",
        "coffee\tshop",
    ),
    *(
        "abcde",
        "abcdx",
        "abcdef",
        "ab-c",
        "ab-d",
        "北京美食",
        "北京美味",
        "北京美食攻略",
        "Привет мир",
        "привет мор",
    ),
    *("long" * 300, "long" * 150 + "x" + "long" * 150),
]
EDGE_CASE_HASHES = [
    None,
    "",
    "0",
    "000",
    "-5",
    "-",
    "+5",
    "\\N",
    "1.5",
    "1e3",
    "0x1F",
    " 5",
    "5 ",
    "5\n",
    "５",
]
EDGE_CASE_HASHES += [
    "5",
    "0" * 70 + "5",
    str(2**63 - 1),
    str(2**63),
    str(2**64 - 1),
    str(2**64),
    "9" * 20,
    "9" * 60,
]
EDGE_CASE_DATES = [
    None,
    "",
    "20240230",
    "20230229",
    "2024-03-02",
    "240302",
    "20240302 ",
    "２０２４０３０２",
    "00000101",
]
EDGE_CASE_DATES += [
    "00010102",
    "15821010",
    "19691231",
    "19700101",
    "29991231",
    "20240229",
    "20240302",
]


def flip_bits(rng, bits, count):
    """Return the 64-bit hash with ``count`` randomly chosen bits flipped."""
    for position in rng.sample(range(64), count):
        bits ^= 1 << position
    return bits


def mutate_name(rng, name, alphabet, max_edits):
    """Return ``name`` with up to ``max_edits`` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randrange(2) :]
        )
    return name


def generate_story_articles(
    seed, n_stories=25, n_accounts=30, n_days=20, first_day=date(2024, 2, 16)
):
    """Generate distinct ``(account_id, simhash, dt)`` rows for stories and reposts with perturbed hashes and dates."""
    rng = random.Random(seed)
    articles = set()
    for _ in range(n_stories):
        versions = [
            (rng.getrandbits(64), first_day + timedelta(days=rng.randrange(n_days)))
        ]
        for _ in range(rng.randrange(14)):
            bits, day = rng.choice(versions)
            versions.append(
                (
                    flip_bits(rng, bits, rng.choice([0, 0, 0, 1, 3, 4, 5])),
                    day + timedelta(rng.choice([0, 0, 0, 1, 6, 7])),
                )
            )
        articles |= {
            (f"u{rng.randrange(n_accounts):03}", to_signed(bits), day)
            for bits, day in versions
        }
    return sorted(articles)


def utc_timestamp(day, hours=0):
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(hours=hours)


def delivery(article, hours_later=12):
    """Convert an article to a row of the ``fingerprints`` table."""
    account_id, simhash, day = article
    return (
        account_id,
        str(simhash % 2**64),
        f"{day:%Y%m%d}",
        utc_timestamp(day, hours_later),
    )


def _generate_accounts(rng):
    rows = [(f"u{i:03}", nickname) for i, nickname in enumerate(EDGE_CASE_NICKNAMES)]
    rows += [
        (account_id, rng.choice(["coffeeshop", "co ffeeshop", "Tea Room"]))
        for account_id in EDGE_CASE_IDS * 2
    ]
    rows += [
        (f"u{rng.randrange(130):03}", "new" + mutate_name(rng, "spaper", "aeé ", 2))
        for _ in range(40)
    ]
    for prefix, block_size in (("full", 399), ("edge", 400), ("over", 401)):
        rows += [
            (f"{prefix}{i}", prefix + "".join(rng.choices("abcdefghijklmnop", k=5)))
            for i in range(block_size)
        ]
    return rows + rows[::7]


def _generate_changes(rng):
    ids = ["u025", "u026", " u026 ", "u027", "u001", "u002", "stranger", "", "007"]
    changes = [
        (rng.choice(ids), rng.choice(EDGE_CASE_NICKNAMES[:36]), rng.random() < 0.2)
        for _ in range(120)
    ]
    changes += [("newcomer", "fullhouse", False), ("edge0", "ignored", True)]
    rows = [
        (i, *change, utc_timestamp(date(2024, 2, 10), 12 * rng.randrange(45)))
        for i, change in enumerate(changes)
    ]
    return rows + rows[::5]


def _generate_fingerprints(rng):
    articles = generate_story_articles(1) + generate_story_articles(
        2, first_day=date(2024, 1, 28)
    )
    hot_hash = rng.getrandbits(64)
    for offset, senders in ((0, range(110)), (1, range(5, 120)), (3, range(10, 125))):
        articles += [
            (
                f"u{sender:03}",
                to_signed(hot_hash),
                date(2024, 2, 28) + timedelta(offset),
            )
            for sender in senders
        ]
    articles += [
        (
            f"u{rng.randrange(140):03}",
            to_signed(flip_bits(rng, hot_hash, 2)),
            date(2024, 3, rng.randint(1, 5)),
        )
        for _ in range(12)
    ]
    rows = [
        delivery(article, rng.choice([-25, -24, 0, 12, 12, 12, 23, 24, 95, 96, 400]))
        for article in articles + articles[::4]
    ]
    noon = utc_timestamp(date(2024, 3, 2), 12)
    rows += [("u001", simhash, "20240302", noon) for simhash in EDGE_CASE_HASHES]
    rows += [
        (account_id, "7", day, noon)
        for day in EDGE_CASE_DATES
        for account_id in ("u002", "u003")
    ]
    rows += [(account_id, "6", "20240302", noon) for account_id in EDGE_CASE_IDS]
    return rows + rows[::9]


def _generate_posts(rng):
    vocabulary = [f"word{i}" for i in range(400)] + [
        "北京",
        "美食",
        "Éclair",
        "привет",
        "１２",
    ]
    bodies = [None, "", " ... ", "one", "One, one; ONE!", "one two"]
    for _ in range(8):
        words = rng.sample(vocabulary, 90)
        bodies += [
            " ".join(words),
            " ".join(words),
            ",\n".join(reversed(words)).upper(),
            " ".join([*words, "extra"]),
        ]
    timestamps = [
        None,
        *(utc_timestamp(date(2024, 2, 26), 12 * step) for step in range(18)),
    ]
    rows = [
        (i, rng.choice(EDGE_CASE_IDS), rng.choice(timestamps), body)
        for i, body in enumerate(bodies * 2)
    ]
    return rows + rows[::6]


def generate_edge_case_tables():
    """Generate rows for every input table, with nulls, duplicates, boundary values, an oversized block and a hot key."""
    rng = random.Random(0)
    accounts = _generate_accounts(rng)
    fingerprints = _generate_fingerprints(rng)

    def to_tsv_line(fields):
        return "\t".join("\\N" if field is None else field for field in fields)

    def random_verdict():
        return rng.choice([True, False, False, None])

    def random_review_time():
        return utc_timestamp(date(2024, 2, 18), 12 * rng.randrange(8))

    edge_case_lines = [
        "",
        " ",
        "\t",
        "lonely",
        "\tlonely",
        "a\tb\tc\td",
        "a,coffeeshop",
        "crlf\tcoffeeshop\r",
    ]
    edge_case_lines += [
        f"{BYTE_ORDER_MARK}b\tcoffeeshop",
        f"{BYTE_ORDER_MARK}b\t6\t20240302",
        "wide\t6\t20240302\t\tmore",
    ]
    partitioned_lines = [
        (to_tsv_line(row[:3]), f"{row[3]:%Y%m%d}".replace("20240227", "20240228"))
        for row in fingerprints
    ]
    return {
        "accounts": accounts,
        "account_lines": [
            (text,) for text in [*map(to_tsv_line, accounts), *edge_case_lines]
        ],
        "nickname_changes": _generate_changes(rng),
        "protected_names": list(
            enumerate(
                [
                    *EDGE_CASE_NICKNAMES[::3],
                    "COFFEE SHOP",
                    "coffeeshop",
                    "abcde",
                    "123 456",
                ]
            )
        ),
        "fingerprints": fingerprints,
        "fingerprint_lines": partitioned_lines
        + [
            (text, partition)
            for text in edge_case_lines
            for partition in ("20240302", "", "0 7/x")
        ],
        "posts": _generate_posts(rng),
        "reported_hashes": list(
            enumerate(EDGE_CASE_HASHES + [row[1] for row in fingerprints[::40]])
        ),
        "name_pair_reviews": [
            (
                n,
                *rng.sample(EDGE_CASE_NICKNAMES, 2),
                random_review_time(),
                random_verdict(),
            )
            for n in range(60)
        ],
        "account_reviews": [
            (n, f"u{rng.randrange(12):03}", random_review_time(), random_verdict())
            for n in range(25)
        ],
        "post_pair_reviews": [
            (n, rng.randrange(80), rng.randrange(80), random_verdict())
            for n in range(90)
        ],
        "personal_nickname_changes": _generate_changes(rng),
    }


def write_table(path, name, rows):
    """Write rows as a Parquet file with the named input table's schema."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    columns = {
        field: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
        for i, (field, data_type) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
