"""Test the built-in reports and the pipeline against pure-Python reference implementations on the generated corpus."""

import hashlib
import os
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nearkin.llm import queries
from tests.llm import brute
from tests.llm.samples import collect_by_id, generate_corpus


@pytest.fixture(scope="module")
def table(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def texts(table):
    return {row["doc_id"]: row["text"] for row in table}


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def span_digest(spans, kinds):
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds), digest(
        "{}:{}:{}".format(*span) for span in spans
    )


def expected_token_rows(rows):
    """Yield the document ID, token offset, token count and CRC32 checksum for each row, in order."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        offset += len(token_ids)


def test_token_files(spark, data_dir, texts):
    assert sorted(queries.token_files(spark, data_dir).collect()) == list(
        expected_token_rows(texts.items())
    )


def test_benchmark_overlap(spark, data_dir, texts):
    windows = brute.benchmark_windows(
        queries.read_table(spark, data_dir, "benchmark").collect()
    )
    actual = collect_by_id(
        queries.benchmark_overlap(spark, data_dir),
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
    )
    for doc_id, text in texts.items():
        n_words, n_hit, items, _ = brute.contamination(text, windows)
        assert actual[doc_id] == (n_words, n_hit, len(items), digest(items))


def test_personal_data_report(spark, data_dir, texts):
    with pytest.warns(UserWarning, match="no table span_labels"):
        report_df = queries.personal_data(spark, data_dir)
    kinds = ["email", "ip", "card", "phone"]
    expected = {
        doc_id: span_digest(brute.pii_spans(text), kinds)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(report_df, *(f"n_{kind}" for kind in kinds), "base_sha256")
        == expected
    )


def test_secret_spans(spark, data_dir, texts):
    kinds = ["assign", "access", "hex"]
    expected = {
        doc_id: span_digest(brute.secret_spans(text), kinds)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(
            queries.secret_spans(spark, data_dir),
            *(f"n_{kind}" for kind in kinds),
            "base_sha256",
        )
        == expected
    )


def test_jaccard_groups(spark, data_dir, texts):
    actual = collect_by_id(
        queries.jaccard_groups(spark, data_dir), "n_shingles", "component_id"
    )
    assert actual == brute.jaccard_groups(texts.items(), 4, 85)


def test_toxicity_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    large_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels = pq.read_table(f"{large_data_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    corrupted_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data_dir}/documents.parquet")

    predictions = collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out"), "predicted"
    )
    confusion_matrix = Counter(
        (toxic, predictions[doc_id]) for doc_id, toxic in held_out.items()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_repetition_quality(spark, data_dir, texts):
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "dup_line_chars",
    ]
    expected = {doc_id: brute.repetition_stats(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(queries.repetition_quality(spark, data_dir), *count_columns)
        == expected
    )


def test_source_mix(spark, data_dir, table):
    doc_sizes = {
        row["doc_id"]: len(brute.WORD_PATTERN.findall(row["text"] or ""))
        for row in table
    }
    source_sizes = Counter()
    for row in table:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = brute.mix_targets(source_sizes, weights, 1.5, 2)
    actual = collect_by_id(
        queries.source_mix(spark, data_dir), "size", "source_size", "target", "taken"
    )
    for row in table:
        size, source_size, target, sampled_size = actual[row["doc_id"]]
        assert (size, source_size) == (
            doc_sizes[row["doc_id"]],
            source_sizes[row["source"]],
        )
        assert target == pytest.approx(targets[row["source"]])
        assert (
            sampled_size in (0, size, 2 * size)
            and abs(sampled_size - size * target / source_size) <= size
        )


def test_repeated_passages(spark, data_dir, texts):
    actual = collect_by_id(
        queries.repeated_passages(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    for doc_id, (removed_spans, retained_bytes) in brute.remove_duplicate_passages(
        texts.items(), 100
    ).items():
        n_bytes = len((texts[doc_id] or "").encode())
        assert actual[doc_id] == (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


def write_corpus(corpus_dir, rows, benchmark_texts):
    """Write a corpus whose extra document columns conflict with operator output names, and return its path."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "source", "kept", "spans", "rate")),
    ]
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [None, "a", "b"][doc_id % 3],
            "kept": "x",
        }
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(fields)),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": benchmark_texts}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = generate_corpus()
    leaked_text = max((text for _, text in rows if text), key=len)[500:700]
    corpus_dir = write_corpus(tmp_path, rows + rows[-9:], [leaked_text])
    token_rows = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out").collect()
    stage_outputs = [
        pq.read_table(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.schema.names == ["doc_id", "text", "source", "kept", "spans", "rate"]
        for output in stage_outputs
    )
    assert set(stage_outputs[-1]["kept"].to_pylist()) == {"x"}

    filtered, deduplicated, decontaminated, mixed = (
        sorted((r["doc_id"], r["text"]) for r in output.to_pylist())
        for output in stage_outputs
    )
    stats_by_row = {row: brute.repetition_stats(row[1]) for row in rows}
    assert set(filtered) == {
        row for row, stats in stats_by_row.items() if stats[0] >= 20 and not stats[4]
    }
    groups = brute.jaccard_groups(filtered, 5, 80)
    windows = brute.benchmark_windows([(1, leaked_text)])
    assert (
        deduplicated
        == sorted({row for row in filtered if groups[row[0]][1] == row[0]})
        != sorted(set(filtered))
    )
    assert (
        decontaminated
        == [row for row in deduplicated if not brute.contamination(row[1], windows)[1]]
        != deduplicated
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert sorted(token_rows) == list(expected_token_rows(mixed))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["question"])).count()
        == 0
    )
