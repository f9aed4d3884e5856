"""Detect passages from benchmark questions and answers in training text using an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from nearkin.llm.arrays import lists_by_row, merge_ranges, ranges
from nearkin.llm.batches import (
    LETTER_OR_DIGIT_BYTES,
    Columns,
    Lexicon,
    TextBatch,
    WordSpans,
    with_batch_columns,
    broadcast,
)
from nearkin.llm.word_automaton import WindowAutomaton, insert_separators
from nearkin.plans.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. Each byte of text needs about five bytes of worker memory.
AUTOMATON_BYTES = 32 << 20
BATCH_BYTES = 2 << 20
HITS = {
    "_words": "array<int>",
    "_starts": "array<int>",
    "_ends": "array<int>",
    "item_ids": "array<string>",
}


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram from a benchmark item.

    Both inputs are normalised: A to Z are lower-cased, and non-alphanumeric ASCII characters delimit words.
    Each of an item's ``fields``, such as its question and answer, is split into n-grams of ``window_words``
    words. A shorter field yields a single n-gram, and a field that is null or has no words yields none. Adds:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    * ``spans``: runs of matched words, as ``start`` and ``end`` code point offsets into the original text.
    * ``item_ids``: the distinct matched ``item_id`` values, as sorted strings. A null ID becomes ``""``.
    * ``contaminated``: whether any word matched.

    Null text counts as zero words. All input rows and columns are preserved.

    Normally all n-grams fit in one broadcast automaton, so each text is scanned once with no shuffle or
    materialisation. A benchmark larger than ``automaton_bytes`` is hash-partitioned across several automata, with
    the same result. Each extra automaton adds a pass that materialises only its hits, joined back on the text digest.
    """
    texts = explode(array(*(col(name).cast("string") for name in fields))).alias("text")
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), texts
    ).distinct()
    n_parts = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // automaton_bytes + 1
    first, *rest = (
        items.filter(pmod(xxhash64("item_id", "text"), n_parts) == part)
        for part in range(n_parts)
    )
    scanned_df = _scan_documents(documents, _broadcast_scanner(first, window_words))
    if rest:
        hit_dfs = [
            _materialize_hits(documents, _broadcast_scanner(part, window_words))
            for part in rest
        ]
        scanned_df = _merge_hits(scanned_df, reduce(DataFrame.union, hit_dfs))
    spans = expr("""zip_with(
            filter(_starts, (offset, i) -> NOT get(_words, i - 1) <=> _words[i] - 1),
            filter(_ends, (offset, i) -> NOT get(_words, i + 1) <=> _words[i] + 1),
            (first, last) -> named_struct('start', first, 'end', last))""")
    n_hit = size("_words").cast("long")
    flagged_df = scanned_df.withColumns(
        {"n_hit": n_hit, "spans": spans, "contaminated": n_hit > 0}
    )
    return flagged_df.drop("_words", "_starts", "_ends")


class BenchmarkScanner:
    """An automaton built from a table of ``item_id`` and ``text``, with its vocabulary and item ID lookups."""

    def __init__(self, items: pa.Table, window_words: int = WINDOW_WORDS) -> None:
        words = WordSpans(
            TextBatch(items["text"].combine_chunks(), lower=True), LETTER_OR_DIGIT_BYTES
        )
        (codes, vocabulary), bounds = words.encode(), words.bounds
        del words
        self._lexicon = Lexicon(vocabulary)
        self._automaton = WindowAutomaton(codes, bounds, window_words)
        self._item_ids = items["item_id"].unique().sort()
        self._owners = pc.index_in(items["item_id"], self._item_ids).to_numpy()

    def scan(self, column: pa.Array) -> Columns:
        """Return each text's word count, the indices and offsets of its matched words, and the matched item IDs."""
        texts = TextBatch(column, lower=True)
        words = WordSpans(texts, LETTER_OR_DIGIT_BYTES)
        codes, vocabulary = words.encode()
        word_ids = insert_separators(
            self._lexicon.numbers(vocabulary)[codes], words.bounds
        )
        match_starts, lengths, patterns = self._automaton.matches(word_ids)
        rows = (
            np.searchsorted(
                words.bounds + np.arange(len(texts) + 1), match_starts, "right"
            )
            - 1
        )

        starts, stops = merge_ranges(match_starts - rows, match_starts - rows + lengths)
        hits = ranges(starts, stops - starts)
        hit_rows = texts.rows_at(words.starts[hits])
        return {
            "n_words": words.counts(),
            "_words": lists_by_row(hits - words.bounds[hit_rows], hit_rows, len(texts)),
            "_starts": lists_by_row(
                texts.offsets_at(words.starts[hits]), hit_rows, len(texts)
            ),
            "_ends": lists_by_row(
                texts.offsets_at(words.ends[hits]), hit_rows, len(texts)
            ),
            "item_ids": self._items_by_row(rows, patterns, len(texts)),
        }

    def _items_by_row(
        self, rows: np.ndarray, patterns: np.ndarray, n_rows: int
    ) -> pa.Array:
        """Collect matched item IDs one row at a time, since a boilerplate n-gram can belong to thousands of items."""
        order = rows.argsort()
        hit_rows, starts = np.unique(rows[order], return_index=True)
        items = [
            np.unique(self._owners[self._automaton.texts_with(ids)])
            for ids in np.split(patterns[order], starts)
        ]
        item_rows = hit_rows.repeat([len(row_items) for row_items in items[1:]])
        return lists_by_row(
            self._item_ids.take(np.concatenate(items)), item_rows, n_rows
        )


def _broadcast_scanner(
    items: DataFrame, window_words: int
) -> Broadcast[BenchmarkScanner]:
    return broadcast(
        items.sparkSession, BenchmarkScanner(items.toArrow(), window_words)
    )


def _scan_documents(
    documents: DataFrame, scanner: Broadcast[BenchmarkScanner]
) -> DataFrame:
    schema = ", ".join(
        ["n_words long", *(f"{name} {data_type}" for name, data_type in HITS.items())]
    )
    return with_batch_columns(
        documents,
        lambda column: scanner.value.scan(column),
        schema,
        batch_bytes=BATCH_BYTES,
    )


def _materialize_hits(
    documents: DataFrame, scanner: Broadcast[BenchmarkScanner]
) -> DataFrame:
    """Materialise the hits for one extra automaton, then unpersist its broadcast to free executor memory."""
    matched_df = _scan_documents(documents.select("text"), scanner).filter(
        "size(_words) > 0"
    )
    hits_df = materialize(
        matched_df.select(sha2("text", 256).alias("_digest"), *HITS).distinct()
    )
    scanner.unpersist()
    return hits_df


def _merge_hits(scanned_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    collected_hits = struct(*(flatten(collect_list(name)).alias(name) for name in HITS))
    extra_df = materialize(
        hits_df.groupBy("_digest").agg(collected_hits.alias("_further"))
    )
    joined_df = scanned_df.drop("_digest", "_further").join(
        extra_df, sha2("text", 256) == col("_digest"), "left"
    )
    merged_columns = {
        name: coalesce(sort_array(array_union(name, f"_further.{name}")), name)
        for name in HITS
    }
    return joined_df.withColumns(merged_columns).drop("_digest", "_further")
