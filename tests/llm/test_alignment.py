import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import queries, shared_cuts
from nearkin.llm.alignment import align_tokens, link_corpus
from nearkin.llm.tokenizer_pair import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    TokenizerPair,
)
from tests.helpers import assert_rows, create_df
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    create_documents_from_texts,
)

EDGE_CASE_CHARS = [
    *"a.,;' \n\r\t\x00\x1c\x85\xa0×é字😀…1ß",
    *map(chr, (0x180E, 0x2003, 0x2028, 0x3000)),
]
EDGE_CASE_CHARS += ["  ", "'s", "word", "<s>", "<0x41>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabularies():
    byte_level_path, piece_path = (
        f"{os.environ['TOKENIZER_DIR']}/{n}"
        for n in (queries.BYTE_LEVEL_FILE, queries.PIECE_FILE)
    )
    return ByteLevelVocabulary(byte_level_path), SentencePieceVocabulary(piece_path)


@pytest.fixture(scope="module")
def tokenizers(spark, vocabularies):
    assert all(vocabulary.by_segments for vocabulary in vocabularies)
    return TokenizerPair(spark, *vocabularies)


def assert_token_ids_match(tokenizers, texts):
    encodings = tokenizers.encode(pa.array(texts, pa.string()))
    actual = [
        [ids.tolist() for ids in np.split(encoding.ids, encoding.bounds[1:-1])]
        for encoding in encodings
    ]
    assert list(zip(*actual, strict=True)) == [
        brute.alignment(text)[:2] for text in texts
    ]


@settings(deadline=None, max_examples=1500, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_CHARS, "▁"]), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_encoding_matches_whole_text_encoding(tokenizers, texts):
    assert_token_ids_match(tokenizers, texts)


def test_encodes_whole_texts_when_vocabulary_may_merge_segments(
    spark, vocabularies, monkeypatch
):
    monkeypatch.setattr(vocabularies[1], "by_segments", False)
    assert_token_ids_match(
        TokenizerPair(spark, *vocabularies), ["One, two.\n three", None, "", "a▁b", " "]
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=40), max_size=4)
)
def test_divide_and_conquer_finds_all_shared_boundaries(texts):
    end_markers = [marker for text in texts for marker in [*text, "ab!"]]
    ends_a, ends_b, text_ends = (
        np.flatnonzero([side in marker for marker in end_markers]) for side in "ab!"
    )
    text_bounds = np.append([0, 0], ends_a.searchsorted(text_ends, "right"))
    boundaries_a, boundaries_b = shared_cuts.find_shared_boundaries(
        ends_a, ends_b, text_bounds
    )
    assert (
        ends_a[boundaries_a - 1].tolist()
        == ends_b[boundaries_b - 1].tolist()
        == sorted(set(ends_a) & set(ends_b))
    )


def test_boundary_search_depth_is_logarithmic_on_long_intervals(monkeypatch):
    levels = []
    original_search = shared_cuts._cut_near_middle
    monkeypatch.setattr(
        shared_cuts,
        "_cut_near_middle",
        lambda *args: levels.append(1) or original_search(*args),
    )
    even_offsets = np.arange(2, 2**18 + 1, 2)
    text_bounds = np.array([0, 2**17])
    assert (
        len(
            shared_cuts.find_shared_boundaries(even_offsets, even_offsets, text_bounds)[
                0
            ]
        )
        == 2**17
        and len(levels) == 18
    )
    assert shared_cuts.find_shared_boundaries(
        even_offsets, np.append(even_offsets - 1, 2**18), text_bounds
    ) == ([2**17], [2**17 + 1])


def test_alignments_match_brute_force(spark, tokenizers):
    rng = random.Random(0)
    rows = (
        generate_corpus()
        + [(9000 + n, "".join(rng.choices(EDGE_CASE_CHARS, k=30))) for n in range(50)]
        + [(-99, "a▁b")]
    )
    actual = collect_by_id(
        align_tokens(documents(spark, rows), tokenizers),
        "ids_a",
        "ids_b",
        "cuts_a",
        "cuts_b",
        "groups",
    )
    assert actual == {doc_id: brute.alignment(text)[:5] for doc_id, text in rows}
    assert actual[-99] == ([], [], [], [], "") and not any(
        50256 in ids for ids, *_ in actual.values()
    )


def test_link_counts_span_batches_with_duplicates_null_ids_and_column_collisions(
    spark, tokenizers, configure
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = generate_corpus() + generate_corpus()[-5:] + [(None, "no id"), (None, None)]
    schema = "doc_id long, text string, n_best string, groups string, row string, `a.b` string"
    linked = link_corpus(
        create_df(spark, [(*row, *"wxyz") for row in rows], schema).repartition(3),
        tokenizers,
    )
    alignments = [brute.alignment(text) for _, text in rows]
    pairs, scores = brute.link_scores([alignment[5] for alignment in alignments])
    assert_rows(linked.pairs, pairs)
    assert (
        len({id_b for _, id_b, _, is_best in pairs if is_best})
        < sum(is_best for *_, is_best in pairs)
        < len(pairs)
    )
    expected = [
        (row[0], "y", "z", alignment[4], *score)
        for row, alignment, score in zip(rows, alignments, scores, strict=True)
    ]
    assert_rows(
        linked.documents.select(
            "doc_id", "row", "`a.b`", "groups", "n_links", "n_best", "count_sum"
        ),
        expected,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_has_no_links(spark, tokenizers, texts):
    linked = link_corpus(
        create_documents_from_texts(spark, texts), tokenizers, ["groups"]
    )
    assert_rows(linked.documents, [("", 0, 0, 0)] * len(texts))
    assert linked.pairs.isEmpty()


def test_alignment_query_matches_brute_force_on_generated_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    alignments = list(map(brute.alignment, table["text"]))
    expected = [
        (
            doc_id,
            *map(len, alignment[:3]),
            *score,
            alignment[4] and hashlib.sha256(alignment[4].encode()).hexdigest(),
        )
        for doc_id, alignment, score in zip(
            table["doc_id"],
            alignments,
            brute.link_scores([alignment[5] for alignment in alignments])[1],
        )
    ]
    assert_rows(queries.token_alignment(spark, data_dir), expected)
