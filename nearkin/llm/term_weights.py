"""Term features and weights for comparing texts by toxicity.

Abuse is often just a few words in a long text, so with uniform weights the nearest neighbor merely shares a topic.
Every *form* (a word or word prefix from the examples) therefore gets a weighted dimension: full weight for a *marker*,
a form that the labels associate with toxicity, and a lower weight otherwise. An extra dimension holds the total word
count, which captures marker density.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    log,
    try_divide,
    try_element_at,
    when,
)

from nearkin.llm.arrays import list_array
from nearkin.llm.batches import (
    LETTER_OR_DIGIT_BYTES,
    Columns,
    Lexicon,
    TextBatch,
    WordSpans,
    with_batch_columns,
    batch_slices,
)
from nearkin.llm.block_max import SparseRows

# Word prefixes of these byte lengths are also counted, which groups inflected forms together.
STEM_BYTES = (5, 7)
# Minimum likelihood-ratio statistic (Dunning, 1993) for a marker, corresponding to p = 1e-5.
MIN_EVIDENCE = 19.5
# Weight of a word that the labels do not associate with toxicity. Markers have weight 1.
MIN_WEIGHT = 0.02
# Smoothing added to a text's word count when computing term density, so that very short texts do not dominate.
PADDING_WORDS = 100
# Tolerance for rounding error when comparing sums of sample weights.
NEGLIGIBLE_WEIGHT = 1e-7
# Vector entries are quantized to multiples of this. They fit in 32 bits, and their products sum exactly in any order.
QUANTIZATION_STEP = 2.0**-24
BATCH_BYTES = 4 << 20


def build_form_lexicon(examples: DataFrame) -> Lexicon:
    """Build a lexicon of all words and word prefixes in the ``text`` of a bounded sample, most frequent first."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for column in _iter_text_batches(batches):
            codes, vocabulary = WordSpans(
                TextBatch(column, lower=True), LETTER_OR_DIGIT_BYTES
            ).encode()
            for forms in _extract_forms(vocabulary):
                yield pa.record_batch(
                    {"form": forms.cast(pa.binary()), "uses": np.bincount(codes)}
                ).drop_null()

    partial_counts = examples.select("text").mapInArrow(
        count_occurrences, "form binary, uses long"
    )
    form_counts = (
        partial_counts.groupBy("form").agg(F.sum("uses").alias("uses")).toArrow()
    )
    sorted_counts = form_counts.sort_by([("uses", "descending"), ("form", "ascending")])
    return Lexicon(sorted_counts["form"].cast(pa.large_binary()).combine_chunks())


def count_forms(column: pa.Array, lexicon: Lexicon) -> SparseRows:
    """Count the occurrences of each form per text. The last dimension holds the text's total word count."""
    words = WordSpans(TextBatch(column, lower=True), LETTER_OR_DIGIT_BYTES)
    (codes, vocabulary), n_dims = words.encode(), len(lexicon) + 1
    row_offsets = (
        np.arange(
            len(column) + 1, dtype=np.min_scalar_type(-(len(column) + 1) * n_dims)
        )
        * n_dims
    )
    flat_indices = [row_offsets[np.flatnonzero(words.counts())] + len(lexicon)]
    word_row_offsets = row_offsets[:-1].repeat(words.counts())
    for forms in _extract_forms(vocabulary):
        terms = lexicon.numbers(forms).take(codes)
        flat_indices.append((word_row_offsets + terms).compress(terms >= 0))
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    bounds = flat_indices.searchsorted(row_offsets)
    terms = flat_indices - row_offsets[:-1].repeat(np.diff(bounds))
    counts[terms == len(lexicon)] = words.counts()[words.counts() > 0]
    return SparseRows(terms, counts, bounds)


def with_term_counts(texts: DataFrame, lexicon: Broadcast[Lexicon]) -> DataFrame:
    """Replace the ``text`` column with the ``terms`` and ``counts`` computed by :func:`count_forms`."""

    def compute_columns(column: pa.Array) -> Columns:
        counts = count_forms(column, lexicon.value)
        return {
            "terms": list_array(counts.terms, counts.bounds),
            "counts": list_array(counts.values, counts.bounds),
        }

    return with_batch_columns(
        texts,
        compute_columns,
        "terms array<int>, counts array<int>",
        batch_bytes=BATCH_BYTES,
    ).drop("text")


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    values = (1 + np.log(counts.values)) * idf[counts.terms]
    rows = counts.rows()
    values /= (QUANTIZATION_STEP * np.sqrt(np.bincount(rows, values**2)))[rows]
    return SparseRows(
        counts.terms,
        (np.rint(values) * QUANTIZATION_STEP).astype(np.float32),
        counts.bounds,
    )


def compute_idf(texts: DataFrame, lexicon: Broadcast[Lexicon]) -> np.ndarray:
    """Compute each dimension's smoothed inverse document frequency over all texts that contain words."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(len(lexicon.value) + 1, np.int64)
        for column in _iter_text_batches(batches):
            doc_counts += np.bincount(
                count_forms(column, lexicon.value).terms, minlength=len(doc_counts)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, texts long"
    )
    doc_frequencies = _collect_term_array(
        partial_counts.groupBy("term").sum("texts"), len(lexicon.value) + 1, 0.0
    )
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def compute_label_weights(
    examples: DataFrame, n_forms: int, min_lift: float
) -> np.ndarray:
    """Compute each dimension's weight from the examples' ``terms`` and ``counts``, with ``portion`` as sample weight.

    Forms that occur in multiple ``toxic`` examples, and far more often than in clean ones, get weight 1. Otherwise
    the weight falls quadratically with the fractions of the required lift and evidence reached, down to ``MIN_WEIGHT``.
    """
    sample_weight = col("portion")
    n_words = try_element_at("counts", lit(-1)).alias("n_words")
    totals = examples.agg(
        sum_by_class(sample_weight).alias("texts"),
        sum_by_class(sample_weight * n_words).alias("words"),
    ).first()
    exploded = examples.select(
        "toxic", "portion", n_words, inline(arrays_zip("terms", "counts"))
    )
    term_stats = exploded.filter(col("terms") < n_forms).groupBy("terms")
    term_stats = term_stats.agg(
        sum_by_class(sample_weight)[1].alias("toxic_texts"),
        sum_by_class(sample_weight * col("counts")).alias("uses"),
        sum_by_class(
            sample_weight * col("counts") / (col("n_words") + PADDING_WORDS)
        ).alias("density"),
    )

    def log_likelihood_term(label: int) -> Column:
        observed = col("uses")[label]
        expected = expr("uses[0] + uses[1]") * totals.words[label]
        return when(
            observed > 0, 2 * observed * log(observed * sum(totals.words) / expected)
        ).otherwise(0.0)

    clean_density, toxic_density = (
        col("density")[label] / max(totals.texts[label], 1) for label in (0, 1)
    )
    lift = try_divide(toxic_density, clean_density * min_lift)
    evidence = (log_likelihood_term(0) + log_likelihood_term(1)) / MIN_EVIDENCE
    weight = (least(lift, lit(1.0)) * least(evidence, lit(1.0))) ** 2
    boosted_terms = term_stats.filter(
        (col("toxic_texts") > 1 + NEGLIGIBLE_WEIGHT) & (weight > MIN_WEIGHT)
    ).select("terms", weight)
    return np.append(_collect_term_array(boosted_terms, n_forms, MIN_WEIGHT), 1.0)


def sum_by_class(value: Column) -> Column:
    """Sum ``value`` over the clean rows and over the ``toxic`` rows, returning a two-element array."""
    return array(
        *(
            coalesce(F.sum(when(col("toxic") == label, value)), lit(0.0))
            for label in (0, 1)
        )
    )


def _collect_term_array(df: DataFrame, size: int, fill_value: float) -> np.ndarray:
    """Collect (term, value) rows into a dense array indexed by term."""
    dense, (terms, values) = np.full(size, fill_value), df.toArrow().columns
    dense[terms.to_numpy()] = values.to_numpy()
    return dense


def _extract_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and, for each stem length, their prefixes with ``*`` appended (null for shorter words)."""
    length_masks = (
        pc.greater_equal(pc.binary_length(vocabulary), size) for size in STEM_BYTES
    )
    stems = (
        pc.binary_replace_slice(vocabulary, size, 2**31 - 1, "*") for size in STEM_BYTES
    )
    return [
        vocabulary,
        *(
            pc.if_else(mask, stem, None)
            for mask, stem in zip(length_masks, stems, strict=True)
        ),
    ]


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], BATCH_BYTES)
    )
