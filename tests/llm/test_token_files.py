import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nearkin.llm.token_files import open_shard, read_tokens, write_tokens
from nearkin.llm.tokenizing import LATIN_LETTERS, Encoder
from tests.llm.samples import generate_corpus, documents


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_stored_tokens(spark, corpus_dir):
    rows = read_tokens(spark, str(corpus_dir)).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4", row.n_tokens).tolist())
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_stored_tokens_match_full_text_tokenization(spark, tmp_path, name, by_words):
    rows = generate_corpus() + [
        (7000, "twice"),
        (7000, "twice"),
        (7000, "same id"),
        (None, "no id"),
        (2**62, "far"),
    ]
    corpus_dir = tmp_path / "a corpus"
    df = documents(spark, rows).selectExpr("*", "'clash' AS start", "1 AS file")
    manifest = write_tokens(
        df,
        str(corpus_dir),
        Encoder(spark, vocabulary_path(name), 2, by_words),
        shard_tokens=500,
    )

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    expected = []
    tokens = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(tokens), ids))
        tokens += ids
    assert read_stored_tokens(spark, corpus_dir) == expected
    for entry in manifest.collect():
        assert Path(corpus_dir, "shards", entry.file).stat().st_size == entry.n_bytes
        with open_shard((corpus_dir / "shards" / entry.file).as_uri()) as shard:
            for offset in range(0, entry.n_tokens, 211):
                assert shard.tokens[offset] == tokens[entry.start + offset]


def test_per_word_encoding_matches_full_text_encoding_for_unicode_text(spark, data_dir):
    rng = random.Random(0)
    name = vocabulary_path("word_bpe_49k.json")
    fragments = [
        *LATIN_LETTERS,
        *" " * 30,
        *"İΣœ×7.,\u0301\u00a0",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(300)]
    texts += (
        pq.read_table(f"{data_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    ids, _ = Encoder(spark, name, 2, by_words=True).encode(pa.array(texts))
    expected_encodings = Tokenizer.from_file(name).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.tolist() == [
        token for encoding in expected_encodings for token in [*encoding.ids, 2]
    ]


def test_preserves_order_across_shards_and_ignores_orphaned_files(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    encoder = Encoder(spark, vocabulary_path("word_bpe_49k.json"), 2, by_words=True)
    df = documents(spark, [(doc_id, "a " * (doc_id % 3)) for doc_id in range(300)])
    assert write_tokens(df, str(tmp_path), encoder, shard_tokens=20).count() > 20
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "shards" / "000000000-000000-lost.dac").write_bytes(b"NKD")
    start_offsets = np.cumsum([0, *(doc_id % 3 + 1 for doc_id in range(299))]).tolist()
    assert [row[:2] for row in read_stored_tokens(spark, tmp_path)] == list(
        enumerate(start_offsets)
    )
    with pytest.raises(FileExistsError):
        write_tokens(df, str(tmp_path), encoder)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        Encoder(spark, vocabulary_path("word_bpe_49k.json"), 2, True),
    )
    assert read_stored_tokens(spark, tmp_path) == []
