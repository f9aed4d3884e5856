"""Small synthetic corpora for tests."""

import random

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "Sa", "é", "ön", "字", "pe", "dri", "vo"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree",
    "one two three",
    "nul\x00byte and\u00a0no-break\u2003spaces 😀 İ ß ΑΣ",
    "e\u0301 \u0301 it's <|endoftext|> x<|ENDOFTEXT|>y 12,5",
    "line\r\nline\r\nline\n\n\n \n \nline",
    "a" * 700,
    "ab " * 300,
]


def generate_text(rng, n_words):
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice([" "] * 9 + [", ", ".\n"]) for word in words)


def mutate_text(rng, text, n_edits):
    """Return the text with random words replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_corpus(seed=0, n_originals=30):
    """Generate ``(doc_id, text)`` rows with unique random IDs.

    Includes originals, exact and near duplicates, a shared passage, edge cases and one long document.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 55)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], generate_text(rng, 30_000)]
    for _ in range(n_originals):
        text = generate_text(rng, rng.choice([6, 25, 80, 200]))
        texts += [
            text,
            *(
                mutate_text(rng, text, rng.randint(0, 6))
                for _ in range(rng.choice([0, 0, 1, 4]))
            ),
        ]
        if rng.random() < 0.4:
            texts.append(
                generate_text(rng, rng.randint(0, 30))
                + passage * rng.randint(1, 2)
                + generate_text(rng, 5)
            )
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def create_documents_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def collect_by_id(df, *columns):
    """Collect the given columns as tuples keyed by ``doc_id``, or as bare values if only one column is given."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
