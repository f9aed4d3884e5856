import random

from nearkin.llm.repetition import NGRAM_LIMITS, RepetitionRules, judge_repetition
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    create_documents_from_texts,
    generate_text,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
]


def make_distinct_words(count, prefix="word"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    rows = generate_corpus() + [
        (9000 + n, " ".join(rng.choices(["é#", "<b>", "c\n"], k=n)))
        for n in range(0, 400, 7)
    ]
    actual = collect_by_id(
        judge_repetition(documents(spark, rows)), *COUNT_COLUMNS, "dup_ngram_chars"
    )
    for doc_id, text in rows:
        assert actual[doc_id] == (
            *brute.repetition_stats(text),
            {n: brute.count_duplicated_chars(text, n) for n in NGRAM_LIMITS},
        )


def test_filter_flags_at_threshold_boundaries(spark):
    repeated_phrase = make_distinct_words(15, "x")
    cases = {
        None: (True, False),
        make_distinct_words(19): (True, False),
        make_distinct_words(20): (False, True),
        f"{repeated_phrase} {make_distinct_words(70)} {repeated_phrase}": (False, True),
        f"{repeated_phrase} {make_distinct_words(69)} {repeated_phrase}": (True, False),
        "".join(
            f"{make_distinct_words(4, f'w{n}_')}\nread our newsletter\n"
            for n in range(20)
        ): (False, False),
        "".join(
            f"{make_distinct_words(9, f'w{n}_')} buy it now while stocks last "
            for n in range(20)
        ): (False, False),
        f"A short heading\n{make_distinct_words(20, '')}\nA short heading": (
            False,
            True,
        ),
        generate_text(random.Random(0), 500): (False, True),
    }
    assert collect_by_id(
        judge_repetition(create_documents_from_texts(spark, cases)),
        "base_failed",
        "kept",
    ) == dict(enumerate(cases.values()))


def test_applies_custom_rules(spark):
    rules = RepetitionRules(
        min_words=2, window_words=2, max_repeat_percent=50, max_ngram_shares={}
    )
    result_df = judge_repetition(
        create_documents_from_texts(spark, ["a b c d e f a b", "a b c a b"]), rules
    )
    assert collect_by_id(result_df, "n_repeat_words", "kept") == {
        0: (4, True),
        1: (4, False),
    }
