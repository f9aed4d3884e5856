"""Check the array algorithms used in executor tasks against their definitions. No Spark session is required."""

import itertools
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm.addressable_codes import CodeReader, find_optimal_widths, encode_values
from nearkin.llm.arrays import sizes_to_bounds
from nearkin.llm.block_max import BlockMaxIndex, SparseRows
from nearkin.llm.collection_bwt import build_index
from nearkin.llm.crf import OFFSETS, Crf, Sequences
from nearkin.llm.fitting import minimize
from nearkin.llm.personal_patterns import find_pattern_spans
from nearkin.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm import brute

hypothesis_settings = settings(deadline=None, max_examples=200, database=None)


def make_code_reader(words, read_sizes=None):
    def read_words(start, count):
        if read_sizes is not None:
            read_sizes.append(count)
        assert start + count <= len(words)
        return words[start : start + count]

    return CodeReader(read_words)


@hypothesis_settings
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1))),
    st.sampled_from([None, [32], [1, 7, 3, 21]]),
)
def test_codes_round_trip(values, widths):
    reader = make_code_reader(encode_values(np.array(values, np.uint32), widths))
    assert (
        reader.read(0, len(reader)).tolist()
        == values
        == [reader[i] for i in range(len(values))]
    )


def test_random_access_does_not_decode_adjacent_codes():
    values = np.minimum(np.random.default_rng(0).zipf(1.2, 50_000), 49_000).astype(
        np.uint32
    )
    words, read_sizes = encode_values(values), []
    assert len(find_optimal_widths(values)) > 1 and words.nbytes < 1.3 * len(values)
    reader = make_code_reader(words, read_sizes)
    for i in [*range(0, len(values), 97), 511, 512, len(values) - 1]:
        read_sizes.clear()
        assert reader[i] == values[i]
        assert sum(read_sizes) <= 31
    assert reader.read(777, 30_001).tolist() == values[777:30_001].tolist()
    with pytest.raises(IndexError):
        reader[len(values)]
    with pytest.raises(ValueError, match="more than 8 bits"):
        encode_values(values, [4, 4])


def check_index(strings, scratch_dir, block_records):
    lengths = np.array([len(string) for string in strings], np.int64)
    index = build_index(
        np.frombuffer(b"".join(strings), np.uint8),
        sizes_to_bounds(lengths),
        scratch_dir.as_uri(),
        block_records,
    )
    suffixes = sorted(
        string[start:] for string in strings for start in range(len(string) + 1)
    )
    assert index.lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *suffixes])
    ]
    rows = index.suffix_rows(lengths + 1)
    assert sorted(rows) == list(range(len(suffixes)))
    assert [suffixes[row] for row in rows] == [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert index.bwt[rows].tobytes() == b"".join(b"\x00" + string for string in strings)
    assert not list(scratch_dir.iterdir())


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), max_size=12).map(bytes), max_size=8
    ),
    st.integers(1, 40),
)
def test_collection_index_matches_sorted_suffixes(
    tmp_path_factory, strings, block_records
):
    check_index(strings, tmp_path_factory.mktemp("rounds"), block_records)


@pytest.mark.parametrize("length", [255, 256, 300])
def test_lcp_values_can_exceed_uint8_range(tmp_path, length):
    check_index([b"a" * length, b"a" * length, b"ab" * 20], tmp_path, 100)


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


@pytest.mark.parametrize(
    ("n_vectors", "block_size"), [(0, 4), (3, 8), (300, 7), (300, 128)]
)
def test_block_max_search_is_exact_with_ties(n_vectors, block_size):
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(1, 4, (n, 12)) * (rng.random((n, 12)) < 0.2) / 4
        for n in (n_vectors, 80)
    )
    top_ids, top_scores = BlockMaxIndex.of(
        to_sparse_rows(vectors), 12, block_size
    ).search(to_sparse_rows(queries), 5)
    for query, ids, scores in zip(queries, top_ids, top_scores, strict=True):
        expected = sorted(
            (-score, vector_id)
            for vector_id, score in enumerate(vectors @ query)
            if score > 0
        )
        assert list(zip(-scores, ids, strict=True)) == (expected + [(0, -1)] * 5)[:5]


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    vectors = np.linspace(1, 0.1, 640)[:, None]
    index = BlockMaxIndex.of(to_sparse_rows(vectors), 1, 64)
    scored_blocks = []
    read_long = index._read_long
    monkeypatch.setattr(
        index,
        "_read_long",
        lambda weights, block: scored_blocks.append(block) or read_long(weights, block),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [[0, 1, 2]]
    assert scored_blocks == [0]


def test_block_max_search_is_exact_over_many_rare_and_common_terms():
    rng = np.random.default_rng(3)
    term_probs = np.where(np.arange(12_000) % 200, 0.01, 0.6)
    vectors, queries = (
        rng.integers(1, 4, (n, 12_000)) * (rng.random((n, 12_000)) < term_probs)
        for n in (300, 200)
    )
    top_ids, top_scores = BlockMaxIndex.of(to_sparse_rows(vectors / 4), 12_000).search(
        to_sparse_rows(queries / 4), 5
    )
    expected = (queries / 4) @ (vectors / 4).T
    assert (top_ids == np.argsort(-expected, axis=1, kind="stable")[:, :5]).all()
    assert (top_scores == np.take_along_axis(expected, top_ids, 1)).all()


def test_viterbi_and_forward_match_brute_force():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 5, 5, 2, 0])
    features = rng.normal(size=(5, 6))
    types = rng.integers(0, 4, lengths.sum())
    crf = Crf(rng.normal(size=(len(OFFSETS), 6, 3)) / 3, 2 * rng.normal(size=(3, 3)))

    def score_labels(sequence, labels):
        def get_features(pos):
            return features[sequence[pos] if 0 <= pos < len(sequence) else 4]

        windows = itertools.product(enumerate(labels), enumerate(OFFSETS))
        emission_score = sum(
            get_features(pos + offset) @ crf.emissions[o, :, label]
            for (pos, label), (o, offset) in windows
        )
        return emission_score + sum(
            crf.transitions[pair] for pair in itertools.pairwise(labels)
        )

    best_labels, expected_log_partition = [], 0.0
    for sequence in np.split(types, np.cumsum(lengths)[:-1]):
        scores = {
            labels: score_labels(sequence, labels)
            for labels in itertools.product(range(3), repeat=len(sequence))
        }
        best_labels += max(scores, key=scores.get)
        expected_log_partition += np.logaddexp.reduce(
            np.array(list(scores.values()), float)
        )
    sequences = Sequences(types, lengths, 4)
    assert crf.decode(sequences, features).tolist() == best_labels
    log_partition, marginals, transition_counts = crf.expectations(
        sequences, crf.token_scores(sequences, features)
    )
    assert log_partition == pytest.approx(expected_log_partition)
    assert marginals.sum(axis=1) == pytest.approx(
        1
    ) and transition_counts.sum() == pytest.approx(11)


def test_minimize_solves_ill_conditioned_problem():
    scales = np.logspace(0, 3, 20)
    target = np.arange(20.0)
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        20,
        steps=500,
        tolerance=1e-14,
    )
    assert solution == pytest.approx(target, abs=1e-4)


@settings(deadline=None, max_examples=2000, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@@..- +(10\n", "25", "256", "a.b", "4111", "1111 1111 1111", "1.2.3"]
        )
    )
)
def test_linear_time_pii_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert list(find_pattern_spans(text.encode())) == brute.pii_spans(text)


def test_pii_patterns_handle_long_repetitive_input():
    data = (
        b"a" * 10**6
        + b"@ "
        + b"7" * 10**6
        + b".1.1.1 "
        + b"@x.y" * 10**4
        + b" "
        + b"0" * 10**4
        + b".0.0.1"
    )
    assert [kind for kind, _, _ in find_pattern_spans(data)] == ["email"] * 5000 + [
        "ip"
    ]


def test_builds_trigram_queries_for_known_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert build_trigram_query("(?i)(abcd|wx_?y).*end") == {
        frozenset(trigrams.split())
        for trigrams in ("abc bcd end", "wxy end", "wx_ x_y end")
    }
    for pattern in [
        "[0-9a-f]{32,}",
        "abc|.",
        "(abc)?d",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cd",
        r"\vab",
        "(?iu)ask",
        "éab",
    ]:
        assert build_trigram_query(pattern) == MATCH_ALL, pattern


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "ab", "abc", "bca", "[ab]", "[a-c]", "[^a]", ".", "^", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
            lambda pair: "({}){}".format(*pair)
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=500, database=None)
@given(PATTERNS, st.lists(st.text("abcC", max_size=9), min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    for text in filter(re.compile(pattern).search, texts):
        assert any(
            all(trigram in text.lower() for trigram in trigrams) for trigrams in query
        )
