"""Predefined reports that run each operator with production settings on the tables in a corpus directory.

Each report returns one flat row per document, page or vector. Texts and lists are replaced with digests so that
runs are easy to compare.
"""

from __future__ import annotations

import hashlib
import os
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    map_values,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from nearkin import filesystem
from nearkin.llm.alignment import link_corpus
from nearkin.llm.decontamination import find_contamination
from nearkin.llm.jaccard import JaccardRules, find_near_duplicate_groups
from nearkin.llm.mixing import cycling_weights, sample_copy_counts, plan_mix, word_count
from nearkin.llm.passages import remove_repeated_passages
from nearkin.llm.personal_data import SPAN_LABELS_SCHEMA, find_personal_data, fit_tagger
from nearkin.llm.personal_patterns import PATTERN_KINDS
from nearkin.llm.repetition import judge_repetition
from nearkin.llm.secret_scan import BASE_RULES, find_secrets
from nearkin.llm.simhash import find_simhash_groups
from nearkin.llm.token_files import read_tokens, write_tokens
from nearkin.llm.tokenizer_pair import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    TokenizerPair,
)
from nearkin.llm.tokenizing import Encoder
from nearkin.llm.toxicity import fit_toxicity, score_toxicity
from nearkin.llm.url_filter import (
    URL_LABELS_SCHEMA,
    UrlRule,
    filter_urls,
    fit_url_model,
)
from nearkin.llm.vector_codes import encode_vectors, fit_codebooks
from nearkin.plans.scratch import materialize, new_scratch_folder
from nearkin.plans.skew import join_aggregates

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
NEAR_DUPLICATE_RULES = JaccardRules(shingle_words=4, percent=85)
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# A single file in this size range is repartitioned across all cores, since it may have only one row group.
PARTITION_BYTES_RANGE = (4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to use all cores."""
    documents = read_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    below_min, below_max = (
        filesystem.is_small_file(spark, path, size) for size in PARTITION_BYTES_RANGE
    )
    return (
        documents.repartition(spark.sparkContext.defaultParallelism)
        if below_max and not below_min
        else documents
    )


def tokenize_corpus(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, then read them back to report each document's offset, length and checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    Without an ``output_dir``, the files are temporary and last only as long as the application.
    """
    spark = documents.sparkSession
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokens_dir = output_dir or new_scratch_folder(spark, "tokens")
    write_tokens(
        documents, tokens_dir, Encoder(spark, vocabulary_path, END_ID, by_words=True)
    )
    return read_tokens(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's offset, length and checksum in the tokenized corpus."""
    return tokenize_corpus(read_table(spark, data_dir, "documents"), output_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def personal_data(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Report each document's pattern match counts by kind, and the spans from both the patterns and the tagger.

    The tagger is trained on ``labelled``, which defaults to the ``span_labels`` table in ``data_dir``.
    """
    tagger = fit_tagger(
        labelled or _read_labels(spark, data_dir, "span_labels", SPAN_LABELS_SCHEMA)
    )
    tagged = find_personal_data(read_documents(spark, data_dir), tagger)
    pattern_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return tagged.select(
        "doc_id", *_span_columns(col("personal_data"), pattern_spans, PATTERN_KINDS)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base rule match counts by kind, and the spans from all rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *_span_columns(col("secrets"), base_spans, kinds)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using four-word shingles and an 85% Jaccard threshold."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_RULES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and nearest examples. Labels for 20% of the ids are held out."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.slice("evidence", 1, 3), "doc_id").alias("nearest_examples"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    metrics = judge_repetition(read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    max_ngram_chars = array_max(map_values("dup_ngram_chars")).alias("dup_ngram_chars")
    return metrics.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "dup_line_chars",
        max_ngram_chars,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    doc_sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled = sample_copy_counts(
        doc_sizes,
        plan_mix(doc_sizes, cycling_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS),
    )
    sampled_words = (col("n_copies") * col("size")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "n_copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and a digest of the remaining text."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        aggregate(
            "removed",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Report each page's verdict from ``URL_RULES``, falling back to a model when no rule matches.

    The model is trained on ``labelled``, which defaults to the ``url_labels`` table in ``data_dir``.
    """
    model = fit_url_model(
        labelled or _read_labels(spark, data_dir, "url_labels", URL_LABELS_SCHEMA)
    )
    classified = filter_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the alignment of each document's byte-level and SentencePiece tokens, with link frequency statistics.

    The vocabularies are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_level_path, sentencepiece_path = (
        os.path.join(vocabulary_dir, name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)
    )
    tokenizers = TokenizerPair(
        spark,
        ByteLevelVocabulary(byte_level_path),
        SentencePieceVocabulary(sentencepiece_path),
    )
    arrays_by_alias = {"n_a": "ids_a", "n_b": "ids_b", "n_groups": "cuts_a"}
    sizes = [
        F.size(column).cast("long").alias(name)
        for name, column in arrays_by_alias.items()
    ]
    digest = (
        when(F.size("cuts_a") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    texts = read_documents(spark, data_dir).select(col("doc_id").cast("long"), "text")
    aligned = link_corpus(texts, tokenizers, ["doc_id", *sizes, digest])
    return aligned.documents.select(
        "doc_id", *arrays_by_alias, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its group, linked by Hamming distance up to 3."""
    groups = find_simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's 8-byte code and quantization error, its label's total error, and a codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    label_key = struct("label").alias("label")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    with_label_error = join_aggregates(
        encoded,
        encoded.groupBy("label").agg(F.sum("error").alias("label_error")),
        ["label"],
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    code = lower(F.hex("code")).alias("code")
    return with_label_error.select(
        "vec_id", code, "error", "label_error", lit(digest).alias("codebooks_sha256")
    )


def _read_labels(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    if filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    warnings.warn(
        f"{data_dir} has no table {name}, so nothing is learned and fixed rules alone decide",
        stacklevel=3,
    )
    return spark.createDataFrame([], schema)


def _span_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the base span count per kind, a digest of the base spans, and all spans as one string."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
        "base_sha256"
    )
    return [
        *map(count_kind, kinds),
        digest,
        _format_spans(spans, "kind", "start", "end").alias("spans"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
