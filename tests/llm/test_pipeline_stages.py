"""Test each pipeline stage in isolation, on rows that upstream stages would normally filter out."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from nearkin.llm.queries import TOKENIZER_FILE
from tests.helpers import assert_rows, collect_row_counts, create_df
from tests.llm import brute
from tests.llm.samples import generate_text

CONFLICTING_COLUMNS = [
    "document",
    "row",
    "key",
    "kept",
    "spans",
    "size",
    "rate",
    "n_copies",
    "maybe_listed",
    "start",
    "a.b",
]
LONG, PLAIN, OTHER, LEAKED = (
    generate_text(random.Random(size), size) for size in (150_000, 60, 50, 40)
)
TEXT_AT_LIMIT = " ".join(f"w{i}" for i in range(20))
ROWS = [
    (1, LONG, "a"),
    (2, PLAIN, None),
    (2, PLAIN, None),
    (2, OTHER, None),
    (None, PLAIN + " more", "b"),
    (None, LEAKED, "b"),
    (3, TEXT_AT_LIMIT, "b"),
    (4, None, "b"),
    (5, "", "b"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a stage runner that adds extra input columns and asserts that filtering stages preserve them."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_rows = [(1, LEAKED), (1, LEAKED), (None, None), (2, "")]
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )

    def run_stage(stage, rows=ROWS):
        docs_df = create_df(spark, rows, "doc_id long, text string, source string")
        docs_df = docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        result_df = stage(spark, docs_df, corpus_dir)
        if stage is corpus_pipeline.tokenize:
            return result_df
        row_counts = collect_row_counts(result_df)
        assert result_df.columns == docs_df.columns and all(
            list(row[3:]) == CONFLICTING_COLUMNS for row in row_counts
        )
        return Counter(row[:3] for row in row_counts.elements())

    return run_stage


def test_quality_filter_drops_only_texts_below_min_words(run):
    assert run(corpus_pipeline.keep_quality) == Counter(ROWS[:7])


def test_deduplication_drops_only_duplicate_row_and_null_id_near_duplicate(run):
    assert run(corpus_pipeline.keep_originals) == Counter(set(ROWS) - {ROWS[4]})


def test_decontamination_drops_only_contaminated_rows(run):
    contaminated_suffix_row = (6, LONG + LEAKED, "a")
    assert run(
        corpus_pipeline.keep_uncontaminated, [*ROWS, contaminated_suffix_row]
    ) == Counter(ROWS) - Counter([ROWS[5]])


def test_mix_samples_each_row_at_its_source_rate(run):
    rows = [*ROWS, (6, LONG, "b"), (7, LONG, None)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute.WORD_PATTERN.findall(text or ""))
    targets = brute.mix_targets(sizes, {"a": 5, "b": 2, None: 1}, 1.5, 2)
    row_counts = run(corpus_pipeline.mix, rows)
    copies_per_row = {
        row: row_counts[row] / n_rows for row, n_rows in Counter(rows).items()
    }
    assert set(row_counts) <= set(rows) and all(
        abs(n - targets[row[2]] / sizes[row[2]]) < 1
        for row, n in copies_per_row.items()
    )
    assert (
        copies_per_row[ROWS[1]] == copies_per_row[ROWS[3]]
        and copies_per_row[ROWS[4]] == copies_per_row[ROWS[5]]
    )


def test_tokenize_assigns_sequential_offsets_to_all_rows(run):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    expected = []
    offset = 0
    for doc_id, text, _ in sorted(ROWS, key=lambda row: (row[0] or 0, row[1] or "")):
        expected.append(
            (
                doc_id,
                offset,
                len(tokenizer.encode(text or "", add_special_tokens=False)) + 1,
            )
        )
        offset += expected[-1][2]
    assert_rows(run(corpus_pipeline.tokenize).drop("ids_crc32"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(run, name, stage):
    result = run(stage, [])
    assert result.isEmpty() if name == "token_files" else not result
