"""Token alignment between two tokenizers, for model distillation or vocabulary transfer.

Both tokenizers encode the text with a leading space. Their shared token boundaries split the tokens into *groups*.
A *link* is a token from A and a token from B whose byte ranges overlap, and a *pair* is a link's two token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct
from pyspark.sql.types import StructType

from nearkin.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    list_array,
    to_ragged_bytes,
    ranges,
    row_sums,
    sizes_to_row_indices,
    struct_array,
)
from nearkin.llm.batches import Columns, with_batch_columns
from nearkin.llm.shared_cuts import find_shared_boundaries
from nearkin.llm.tokenizer_pair import TokenizerPair, TokenizedBatch
from nearkin.llm.workspace import workspace
from nearkin.plans.scratch import materialize, new_scratch_folder

ALIGNMENT_SCHEMA = "ids_a array<int>, ids_b array<int>, cuts_a array<int>, cuts_b array<int>, groups string"
PAIR_COUNTS_SCHEMA = (
    "_block binary, _links binary, _pairs array<struct<pair long, count int>>"
)
SCORES_SCHEMA = "n_links long, n_best long, count_sum long"
# Separators after an id in ``groups``: within a side, between the sides, between groups, and at the end.
SEPARATORS = (",", "|", ";", "")
# In delta-encoded links, this byte means that the delta continues in the next byte.
CARRY_BYTE = 255


class LinkedCorpus(NamedTuple):
    """The materialized results of :func:`link_corpus`."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Tokenize each text with both tokenizers and align the tokens, without a shuffle. Adds:

    * ``ids_a`` and ``ids_b``: the token ids, without special tokens.
    * ``cuts_a`` and ``cuts_b``: each side's cumulative token count at the end of each group.
    * ``groups``: the alignment as a string, such as ``a1,a2|b1;a3|b2,b3``.

    The lists and ``groups`` are empty if the text is null or empty, or if either tokenizer fails to reproduce it
    byte for byte. All input rows and columns are preserved.
    """
    return with_batch_columns(
        documents,
        lambda column: _align_batch(*tokenizers.encode(column)),
        ALIGNMENT_SCHEMA,
    )


def link_corpus(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    keep: Sequence[Column | str] = ("*",),
) -> LinkedCorpus:
    """Count how often each pair is linked in the whole corpus, and score every document by those counts.

    ``pairs`` has ``id_a``, ``id_b``, ``count`` and ``best``, which flags the most frequent pairs for each ``id_b``,
    including ties. ``documents`` has one row per input row: the ``keep`` expressions, evaluated on the output of
    :func:`align_tokens`, followed by ``n_links``, ``n_best`` and ``count_sum`` aggregated over its links. Duplicate
    rows are counted separately, texts without tokens score zero, and empty input yields two empty DataFrames.

    Each text is tokenized once, in a *block* of about a megabyte that dictionary-encodes and counts its own pairs.
    The corpus counts for just those pairs are then joined back to the block. This avoids a broadcast regardless of
    the number of pairs, and shuffles about one byte per link.
    """

    def align_and_count(column: pa.Array) -> Columns:
        tokenized = tokenizers.encode(column)
        return {**_align_batch(*tokenized), **_count_batch_pairs(*tokenized)}

    spark = documents.sparkSession
    temp_cols = StructType.fromDDL(PAIR_COUNTS_SCHEMA).names
    score_schema = StructType.fromDDL(SCORES_SCHEMA)
    pairs_folder = new_scratch_folder(spark, "pairs")
    with workspace(spark) as store:
        aligned = with_batch_columns(
            documents, align_and_count, f"{ALIGNMENT_SCHEMA}, {PAIR_COUNTS_SCHEMA}"
        )
        rows = materialize(
            aligned.select(
                struct(*keep).dropFields(*temp_cols, *score_schema.names).alias("row"),
                *temp_cols,
            )
        )
        block_pairs = rows.select("_block", posexplode("_pairs")).selectExpr(
            "_block AS block", "pos AS number", "col.*"
        )
        pairs = materialize(_aggregate_pair_counts(block_pairs), pairs_folder)
        corpus_counts = (
            block_pairs.drop("count")
            .join(pairs, "pair")
            .select("block", "number", "count", "best")
        )
        blocks = (
            rows.drop("_pairs")
            .groupBy("_block")
            .cogroup(corpus_counts.groupBy("block"))
        )
        scored = blocks.applyInArrow(
            _score_block, StructType([rows.schema["row"], *score_schema])
        )
        return LinkedCorpus(
            store(scored).select("row.*", *score_schema.names), pairs.drop("pair")
        )


def _align_batch(batch_a: TokenizedBatch, batch_b: TokenizedBatch) -> Columns:
    cuts_a, cuts_b = find_shared_boundaries(batch_a.ends, batch_b.ends, batch_a.bounds)
    bounds = cuts_a.searchsorted(batch_a.bounds, "right")
    columns = {"groups": _format_groups(batch_a, batch_b, cuts_a, cuts_b)}
    for side, tokens, cuts in (("a", batch_a, cuts_a), ("b", batch_b, cuts_b)):
        columns[f"ids_{side}"] = list_array(tokens.ids, tokens.bounds)
        columns[f"cuts_{side}"] = list_array(
            cuts - np.repeat(tokens.bounds[:-1], np.diff(bounds)), bounds
        )
    return columns


def _format_groups(
    batch_a: TokenizedBatch,
    batch_b: TokenizedBatch,
    cuts_a: np.ndarray,
    cuts_b: np.ndarray,
) -> pa.Array:
    """Format each text's groups as a string of interleaved ids from both sides, each followed by its separator."""
    bounds = batch_a.bounds + batch_b.bounds
    group_ends = cuts_a + cuts_b
    separators = np.zeros(bounds[-1], np.int32)
    separators[group_ends - np.diff(cuts_b, prepend=0) - 1] = SEPARATORS.index("|")
    separators[group_ends - 1] = SEPARATORS.index(";")
    separators[bounds[bounds > 0] - 1] = SEPARATORS.index("")
    changes_side = separators > 0
    is_side_b = np.logical_xor.accumulate(changes_side) ^ changes_side
    ids = np.empty_like(separators)
    ids[np.flatnonzero(~is_side_b)], ids[np.flatnonzero(is_side_b)] = (
        batch_a.ids,
        batch_b.ids,
    )

    encoded = pa.array(ids * len(SEPARATORS) + separators).dictionary_encode()
    token_ids, sep_idx = np.divmod(encoded.dictionary.to_numpy(), len(SEPARATORS))
    formatted = pc.binary_join_element_wise(
        pa.array(token_ids).cast(pa.string()), pa.array(SEPARATORS).take(sep_idx), ""
    )
    data, offsets = to_ragged_bytes(formatted.take(encoded.indices))
    return binary_array(data, offsets[bounds])


def _count_batch_pairs(batch_a: TokenizedBatch, batch_b: TokenizedBatch) -> Columns:
    """Encode a batch as a block, with the pair counts on its first row and each text's links as pair indices."""
    byte_to_token_b = sizes_to_row_indices(np.diff(batch_b.ends, prepend=0))
    starts_b = byte_to_token_b[np.append(0, batch_a.ends)[:-1]]
    link_counts = byte_to_token_b[batch_a.ends - 1] - starts_b + 1
    links = (
        np.repeat(batch_a.ids.astype(np.int64) << 32, link_counts)
        | batch_b.ids[ranges(starts_b, link_counts)]
    )
    encoded = pa.array(links).dictionary_encode()
    n_texts = len(batch_a.bounds) - 1
    pair_idx = encoded.indices.to_numpy()
    pairs = struct_array(pair=encoded.dictionary, count=np.bincount(pair_idx))
    return {
        "_block": pa.repeat(uuid.uuid4().bytes, n_texts),
        "_links": _delta_encode(pair_idx, sizes_to_bounds(link_counts)[batch_a.bounds]),
        "_pairs": list_array(pairs, np.append(0, np.full(n_texts, len(pairs)))),
    }


def _delta_encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sort each row of a ragged integer array and delta-encode it as variable-length bytes."""
    sorted_values = np.sort(
        sizes_to_row_indices(np.diff(bounds)) << 32 | values
    ).astype(np.int32)
    deltas = np.diff(sorted_values, prepend=np.int32(0))
    row_starts = bounds[bounds < len(sorted_values)]
    deltas[row_starts] = sorted_values[row_starts]
    offsets = sizes_to_bounds(deltas // CARRY_BYTE + 1)
    data = np.full(offsets[-1], CARRY_BYTE, np.uint8)
    data[offsets[1:] - 1] = deltas % CARRY_BYTE
    return binary_array(data, offsets[bounds])


def _delta_decode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = to_ragged_bytes(column)
    prefix_sums = sizes_to_bounds(data)
    last_byte_idx = np.flatnonzero(data != CARRY_BYTE)
    bounds = last_byte_idx.searchsorted(byte_bounds)
    return (
        prefix_sums[last_byte_idx + 1]
        - np.repeat(prefix_sums[byte_bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _aggregate_pair_counts(block_pairs: DataFrame) -> DataFrame:
    """Sum pair counts across blocks. Each ``id_b`` window partition is bounded by the vocabulary size of A."""
    counts = block_pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    unpacked = counts.selectExpr(
        "pair", "int(pair >> 32) AS id_a", f"int(pair & {2**32 - 1}) AS id_b", "count"
    )
    return unpacked.withColumn(
        "best", col("count") == F.max("count").over(Window.partitionBy("id_b"))
    )


def _score_block(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    pair_idx, bounds = _delta_decode(rows["_links"].combine_chunks())
    pairs = pairs.sort_by("number")
    n_best, count_sum = (
        row_sums(pairs[name].to_numpy()[pair_idx], bounds) for name in ("best", "count")
    )
    return pa.table(
        {
            "row": rows["row"],
            "n_links": np.diff(bounds),
            "n_best": n_best,
            "count_sum": count_sum,
        }
    )
