import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearkin.llm import collection_bwt, passages
from nearkin.llm.passages import remove_repeated_passages
from tests.helpers import assert_rows, create_df
from tests.llm import brute
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_corpus,
    documents,
    generate_text,
)


def check_passage_removal(spark, rows, length, **options):
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, rows), length, **options),
        "removed",
        "kept",
    )
    assert actual == brute.remove_duplicate_passages(rows, length)
    return actual


@pytest.mark.parametrize("length", [100, 300])
def test_removal_matches_brute_force(spark, length):
    assert (
        sum(
            bool(removed)
            for removed, _ in check_passage_removal(
                spark, generate_corpus(), length
            ).values()
        )
        > 10
    )


@pytest.mark.parametrize("length", [8, 13])
def test_handles_overlapping_matches_in_two_letter_alphabet(spark, configure, length):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    check_passage_removal(spark, rows, length, batch_pieces=5, collection_bytes=200)


def test_min_length_is_inclusive_and_matches_do_not_cross_documents(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=400))
    actual = check_passage_removal(
        spark,
        [
            (1, text[:200]),
            (2, text[200:]),
            (3, text[:99]),
            (4, text[:100]),
            (5, text[120:280]),
        ],
        100,
    )
    assert [actual[doc_id][0] for doc_id in (3, 4, 5)] == [[], [(0, 100)], []]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    rng = random.Random(4)
    max_bucket_sizes = []
    original_first_occurrences = passages._first_occurrences

    def first_occurrences_spy(pieces_df, *args):
        max_bucket_sizes.append(
            pieces_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_first_occurrences(pieces_df, *args)

    monkeypatch.setattr(passages, "_first_occurrences", first_occurrences_spy)
    line = generate_text(rng, 14)
    passage = generate_text(rng, 60)
    rows = [
        (
            n,
            generate_text(rng, 20)
            + passage
            + generate_text(rng, n % 9)
            + line
            + generate_text(rng, 20),
        )
        for n in range(150)
    ]
    check_passage_removal(spark, rows, 100, batch_pieces=12)
    assert max_bucket_sizes[0] <= 12


@pytest.mark.parametrize("length", [13, 100])
def test_short_period_runs_match_brute_force(spark, length):
    rng = random.Random(5)
    units = [
        "-",
        "=-",
        "é ",
        "0, ",
        "<br>\n",
        *(generate_text(rng, n_words) for n_words in (2, 5, 8, 12)),
    ]
    texts = [
        "".join(unit * rng.randint(1, 130) for unit in rng.choices(units, k=4))
        for _ in range(60)
    ]
    check_passage_removal(
        spark,
        list(
            enumerate([*texts, "+" * length, "*" * (length + 1), "*" * 500, "*" * 501])
        ),
        length,
    )


@pytest.mark.parametrize("unit", ["a", "ab ", "<td></td>"])
def test_long_run_with_short_period_splits_into_few_pieces(unit):
    text = (unit * 300_000).encode()
    (pieces,) = passages._split_at_anchors(pa.array([text]), 100)["pieces"].to_pylist()
    assert len(pieces) <= 3
    assert sum(piece["n_windows"] for piece in pieces) == len(text) - 99


@pytest.mark.parametrize(
    ("collection_bytes", "n_collections"), [(1, 12), (160, 3), (1 << 20, 1)]
)
def test_batches_within_task_share_scratch_files(
    tmp_path, monkeypatch, collection_bytes, n_collections
):
    writes = []
    original_replace = collection_bwt._RecordFile.replace
    monkeypatch.setattr(
        collection_bwt._RecordFile,
        "replace",
        lambda *args: writes.append(original_replace(*args)),
    )
    monkeypatch.setattr(collection_bwt, "BLOCK_RECORDS", 7)

    def make_duplicate_batch(bucket):
        shared_fields = {
            "bucket": bucket,
            "lead": 0,
            "piece": random.Random(bucket).randbytes(20),
            "_variant": 0,
            "start": 5,
        }
        return pa.RecordBatch.from_pylist(
            [shared_fields | {"_rank": rank} for rank in (100 + bucket, bucket)]
        )

    runs = passages._find_first_occurrence_runs(
        map(make_duplicate_batch, range(12)), 20, collection_bytes, tmp_path.as_uri()
    )
    assert [tuple(run.values()) for batch in runs for run in batch.to_pylist()] == [
        (n, 0, 5, 6) for n in range(12)
    ]
    assert len(writes) == 21 * n_collections


def test_shared_substrings_around_min_length(spark):
    rng = random.Random(6)

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnop", k=count))

    substrings = [
        generate_letters(rng.choice([40, 66, 98, 99, 100, 101, 135]))
        for _ in range(600)
    ]
    texts = [
        generate_letters(rng.randint(0, 80))
        + substring
        + generate_letters(rng.randint(0, 80))
        for substring in substrings * 2
    ]
    actual = check_passage_removal(spark, list(enumerate(texts)), 100)
    assert 200 < sum(bool(removed) for removed, _ in actual.values()) < 400


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=120))
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text + "tail"),
        (4, "other"),
        (5, None),
    ]
    df = create_df(
        spark,
        [(*row, 0, 0, 0) for row in rows],
        f"{DOCUMENT_SCHEMA}, removed int, kept int, start int",
    )
    result_df = remove_repeated_passages(df).selectExpr(
        "doc_id", "cast(kept AS string)", "start"
    )
    assert_rows(
        result_df,
        [
            (None, "", 0),
            (3, text, 0),
            (3, text, 0),
            (4, "tail", 0),
            (4, "other", 0),
            (5, "", 0),
        ],
    )
    assert remove_repeated_passages(df.limit(0)).count() == 0
