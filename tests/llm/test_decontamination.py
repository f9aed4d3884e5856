import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import decontamination
from nearkin.llm.arrays import sizes_to_bounds
from nearkin.llm.decontamination import find_contamination
from nearkin.llm.word_automaton import SEPARATOR_ID, WindowAutomaton
from tests.helpers import get_final_plan, create_df
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    create_documents_from_texts,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "spans"]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(5)
    long_items = [generate_text(rng, size) for size in (10, 11, 25, 40)]
    items = [
        *enumerate(long_items, 8),
        (2, long_items[2]),
        (2, long_items[2]),
        (3, "One, two!"),
        (4, None),
    ]
    items += [(5, " ?! "), (None, "ab ab ab")]
    rows = generate_corpus()
    for doc_id in range(9000, 9040):
        item = rng.choice(long_items)
        leaked_text = (
            item[rng.choice([0, 0, 9]) :]
            .replace(" ", rng.choice([" ", " - ", "\n"]))
            .replace("k", "K")
        )
        rows.append(
            (
                doc_id,
                generate_text(rng, rng.randint(0, 9))
                + leaked_text
                + rng.choice(["", "one two ", leaked_text]),
            )
        )
    result_df = find_contamination(
        documents(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    windows = brute.benchmark_windows(items)
    expected = {doc_id: brute.contamination(text, windows) for doc_id, text in rows}
    assert collect_by_id(result_df, *RESULT_COLUMNS) == expected
    assert 30 < sum(n_hit > 0 for _, n_hit, _, _ in expected.values()) < len(rows) / 2


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.integers(1, 7),
    st.randoms(),
)
def test_automaton_finds_all_windows_and_their_source_texts(texts, window_size, rng):
    word_ids = [word for text in texts for word in text]
    automaton = WindowAutomaton(
        np.array(word_ids, int),
        sizes_to_bounds(np.array(list(map(len, texts)), int)),
        window_size,
    )
    input_ids = random.Random(rng.random()).choices(
        [*word_ids * 5, SEPARATOR_ID], k=300
    )
    expected = {
        (start, size, text_id)
        for text_id, text in enumerate(texts)
        if (size := min(window_size, len(text)))
        for start, ngram in enumerate(brute.ngrams(input_ids, size))
        if ngram in brute.ngrams(text, size)
    }
    matches = zip(*automaton.matches(np.array(input_ids)), strict=True)
    assert {
        (*span, text_id)
        for *span, pattern in matches
        for text_id in automaton.texts_with(pattern)
    } == expected


def test_20mb_benchmark_uses_single_scan_without_materializing(spark, monkeypatch):
    monkeypatch.delattr(decontamination, "materialize")
    rng = np.random.default_rng(6)
    vocabulary = np.array([f"word{i}" for i in range(50_000)], object)
    items = [
        (item_id, " ".join(vocabulary[rng.zipf(1.2, 140) % 50_000]))
        for item_id in range(21_000)
    ]
    assert sum(len(text) for _, text in items) > 20 << 20
    leaked_items = items[::700]
    texts = [f"{text[:200]}! {text[-90:]}" for _, text in leaked_items] + [
        "word1 word2 word3"
    ]
    result_df = find_contamination(
        create_documents_from_texts(spark, texts), create_df(spark, items, ITEM_SCHEMA)
    )
    assert get_final_plan(result_df).count("ArrowEvalPython") == 1

    corpus_ngrams = {
        ngram
        for text in texts
        for ngram in brute.ngrams(brute.PLAIN_WORD_PATTERN.findall(text), 10)
    }
    windows = brute.benchmark_windows(
        item
        for item in items
        if not corpus_ngrams.isdisjoint(brute.ngrams(item[1].split(), 10))
    )
    expected = {
        doc_id: brute.contamination(text, windows) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(result_df, *RESULT_COLUMNS) == expected


def test_windows_match_whole_words_within_one_document(spark):
    docs_df = create_df(
        spark,
        list(
            enumerate(
                ["the red", "fox", "bred fox", "red foxes", "é RED…", "é RED—— fox"]
            )
        ),
        ITEM_SCHEMA,
    )
    docs_df = (
        docs_df.toDF("doc_id", "text")
        .union(
            create_documents_from_texts(spark, ["字 Red, fox."]).selectExpr("6", "text")
        )
        .coalesce(1)
    )
    actual = collect_by_id(
        find_contamination(docs_df, create_df(spark, [(1, "red fox")], ITEM_SCHEMA)),
        "contaminated",
        "spans",
    )
    assert actual == {**dict.fromkeys(range(6), (False, [])), 6: (True, [(2, 10)])}


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark_df = create_df(
        spark,
        [("q1", "What is left?", "Just crumbs")],
        "item_id string, question string, answer string",
    )
    docs_df = create_documents_from_texts(
        spark, ["so, what is left", "just crumbs here", "left just"]
    )
    assert collect_by_id(
        find_contamination(docs_df, benchmark_df, ["question", "answer"]), "n_hit"
    ) == {0: 3, 1: 2, 2: 0}


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_documents_from_texts(spark, ["some words", None]),
        create_df(spark, [], ITEM_SCHEMA),
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == {
        0: (2, 0, [], []),
        1: (0, 0, [], []),
    }
