"""Quality filters that reject texts with too much repeated content."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, map_from_arrays

from nearkin.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    list_array,
    mix64,
    flag_run_starts,
)
from nearkin.llm.batches import (
    Columns,
    TextBatch,
    WordSpans,
    with_batch_columns,
    byte_class,
    dictionary_encode,
)

SYMBOL_BYTES = byte_class(r"[#*$%&|<>]")
# Maximum fraction of characters in duplicate word n-grams, keyed by n, from Rae et al. (2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, dup_ngram_chars array<long>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A text exactly at a threshold passes.

    Attributes:
        min_words: Minimum word count.
        window_words, max_repeat_percent: Window length, and the maximum percentage of words in repeated windows.
        max_line_share: Maximum fraction of word characters in lines that duplicate an earlier line.
        max_ngram_shares: Maximum fraction of word characters in n-grams that duplicate an earlier one, keyed by n.
        free_chars: Number of duplicate characters always allowed, since a short text may repeat its heading.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    free_chars: int = 100


def judge_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether to keep it. Requires no shuffle.

    Words are delimited by ASCII whitespace, and character counts are code points within words. Adds:

    * ``n_words``, ``word_chars`` and ``n_symbols``, the count of ``#*$%&|<>``.
    * ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in windows that occur more than once, including the first occurrence.
    * ``dup_ngram_chars``: characters in n-grams that also start earlier in the text, keyed by n.
    * ``base_failed``: the text has too few words, or too many in repeated windows.
    * ``kept``: the text passes the base checks, and its duplicate lines and n-grams are within their limits.

    Null and empty texts have no words and are rejected. All input rows and columns are preserved.
    """
    ngram_sizes = sorted(rules.max_ngram_shares)
    with_metrics = with_batch_columns(
        documents,
        lambda column: _compute_metrics(column, ngram_sizes, rules.window_words),
        METRICS_SCHEMA,
    )

    def is_within_limit(dup_chars: Column, max_fraction: float) -> Column:
        return (dup_chars <= rules.free_chars) | (
            dup_chars / greatest("word_chars", lit(1)) <= max_fraction
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & is_within_limit(
        col("dup_line_chars"), rules.max_line_share
    )
    for i, n in enumerate(ngram_sizes):
        passes_filter &= is_within_limit(
            col("dup_ngram_chars")[i], rules.max_ngram_shares[n]
        )
    dup_chars_by_n = map_from_arrays(
        lit(ngram_sizes).cast("array<int>"), "dup_ngram_chars"
    )
    return with_metrics.withColumns(
        {
            "dup_ngram_chars": dup_chars_by_n,
            "base_failed": base_failed,
            "kept": passes_filter,
        }
    )


def _compute_metrics(
    column: pa.Array, ngram_sizes: list[int], window_words: int
) -> Columns:
    texts = TextBatch(column)
    words = WordSpans(texts)
    codes, vocabulary = words.encode()
    rows = words.rows()
    cumulative_chars = sizes_to_bounds(
        pc.utf8_length(vocabulary.view(pa.large_string())).to_numpy()[codes]
    )

    def count_covered(starts: np.ndarray, n: int, in_chars: bool) -> np.ndarray:
        """Count the words or characters per text covered by n-grams at the sorted ``starts``. Overlaps count once."""
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        lengths = (
            cumulative_chars[ends] - cumulative_chars[starts]
            if in_chars
            else ends - starts
        )
        return np.bincount(rows[starts], lengths, len(texts)).astype(np.int64)

    ngram_chars = np.zeros((len(texts), len(ngram_sizes)), np.int64)
    for n, occurrence_starts, duplicate_starts in _find_repeated_ngrams(
        mix64(rows << 32 | codes), sorted({*ngram_sizes, window_words})
    ):
        if n == window_words:
            n_repeat_words = count_covered(occurrence_starts, n, in_chars=False)
        if n in ngram_sizes:
            ngram_chars[:, ngram_sizes.index(n)] = count_covered(
                duplicate_starts, n, in_chars=True
            )
    symbol_offsets = np.flatnonzero(texts.marks(SYMBOL_BYTES))
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(cumulative_chars[words.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, texts.bounds)),
        "n_repeat_words": n_repeat_words,
        "dup_ngram_chars": list_array(
            ngram_chars.ravel(), np.arange(len(texts) + 1) * len(ngram_sizes)
        ),
        **_count_duplicate_lines(words, cumulative_chars),
    }


def _find_repeated_ngrams(
    word_hashes: np.ndarray, ngram_sizes: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size n, the starts of all repeated n-grams, and the same starts excluding first occurrences.

    A rolling hash is extended by one word at each size. A repeated n-gram must have a repeated prefix,
    so few candidates remain after the first size. Word hashes are salted per text, so n-grams never
    match across texts, and an n-gram that crosses a text boundary never repeats.
    """
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, ngram_sizes[-1] + 1):
        n_in_bounds = np.searchsorted(starts, len(word_hashes) - n, "right")
        starts = starts[:n_in_bounds]
        hashes = hashes[:n_in_bounds] * GOLDEN_GAMMA + word_hashes[n - 1 :][starts]
        if n in ngram_sizes:
            sorted_hashes = np.sort(hashes)
            is_repeated = pc.is_in(
                pa.array(hashes),
                pa.array(sorted_hashes[~flag_run_starts(sorted_hashes)]),
            ).to_numpy(zero_copy_only=False)
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield n, starts, np.delete(starts, np.unique(hashes, return_index=True)[1])


def _count_duplicate_lines(words: WordSpans, cumulative_chars: np.ndarray) -> Columns:
    texts = words.texts
    line_bounds = np.append(0, np.flatnonzero(texts.array == ord("\n")) + 1)
    codes, _ = dictionary_encode(texts.data, line_bounds)
    rows = texts.rows_at(line_bounds[:-1])
    word_bounds = np.searchsorted(words.starts, line_bounds)
    is_duplicate = np.diff(word_bounds) > 0
    is_duplicate[np.unique(rows << 32 | codes, return_index=True)[1]] = False
    line_chars = np.diff(cumulative_chars[word_bounds])
    return {
        "n_dup_lines": np.bincount(rows[is_duplicate], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            rows[is_duplicate], line_chars[is_duplicate], len(texts)
        ).astype(np.int64),
    }
