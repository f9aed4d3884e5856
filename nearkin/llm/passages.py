"""Exact substring deduplication: remove passages that occur earlier in the corpus, using suffix sorting.

A *window* is a substring of ``length`` bytes. A single suffix array over the corpus would need one full pass over
the data per byte of the longest text. Texts are therefore first split into short, overlapping *pieces*: runs of
windows with the same *anchor*, their minimizer or lowest-hashing short substring (Roberts et al., 2004).
Equal windows have equal anchors, so the pieces for any set of anchors form an independent
collection, which a single task sorts :mod:`column by column <nearkin.llm.collection_bwt>`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from nearkin import filesystem
from nearkin.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    binary_array,
    sizes_to_bounds,
    lists_by_row,
    to_ragged_bytes,
    ranges,
    sizes_to_row_indices,
    flag_run_starts,
    struct_array,
)
from nearkin.llm.batches import Columns, with_batch_columns, dictionary_encode
from nearkin.llm.collection_bwt import build_index
from nearkin.llm.expressions import let
from nearkin.llm.workspace import workspace
from nearkin.plans.frames import shuffle_partitions
from nearkin.plans.scratch import materialize, new_scratch_folder
from nearkin.plans.skew import join_aggregates

PASSAGE_BYTES = 100
BATCH_PIECES = 20_000
# A bucket is oversized if fewer than this many of its size fit in a batch. Its pieces are then split.
BUCKETS_PER_BATCH = 5
# A collection writes one file per round regardless of its size, so it should be as large as memory allows.
COLLECTION_BYTES = 8 << 20
SPLIT_WAYS = 8
KEY = ["_rank", "_variant"]
PLACE = [*KEY, "start"]
PIECES = "pieces array<struct<bucket long, start int, n_windows int, lead int>>"
# Sentinel ``lead`` for a periodic piece, which only repeats the bytes just before it and needs no sorting.
ECHO = -1


def remove_repeated_passages(
    documents: DataFrame,
    length: int = PASSAGE_BYTES,
    batch_pieces: int = BATCH_PIECES,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Remove from each text every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Texts are compared as
    UTF-8 bytes. Matches may overlap, never span documents, and are all evaluated on the original input. Adds:

    * ``removed``: the maximal removed ranges, as ``start`` and ``end`` byte offsets.
    * ``kept``: the remaining bytes, as binary because a removal may split a multi-byte character.

    Null text is treated as empty. All input rows are returned, with their columns. Rows with the same id and text
    count as one document. Different texts with the same id are ordered by hash, and null ids sort last.

    Exact duplicates of earlier texts and repeats of short periodic patterns are removed without sorting.
    Pieces with a unique anchor are never shuffled, and identical pieces are deduplicated to the earliest before
    the shuffle. A task prefilters about ``batch_pieces`` at a time regardless of skew, since oversized
    buckets are split. The remaining candidates are buffered across batches and sorted about ``collection_bytes``
    at a time. Neither setting affects the result.
    """
    if length < 8:
        raise ValueError("passages must be at least 8 bytes long")
    content = coalesce(col("text").cast("binary"), lit(b""))
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    keyed = documents.drop("removed").withColumns(
        {"_rank": rank, "_variant": xxhash64(content)}
    )
    texts = keyed.select(*KEY, content.alias("text"))
    with workspace(documents.sparkSession) as persist:
        duplicates = _find_exact_duplicates(texts, length)
        candidates = _find_shared_anchor_pieces(
            texts.join(duplicates, KEY, "left_anti"), length
        )
        pieces = _deduplicate_pieces(_read_pieces(texts, candidates, length))
        pieces = _split_oversized_buckets(
            pieces, length, max(batch_pieces // BUCKETS_PER_BATCH, 1)
        )
        first_runs = _first_occurrences(pieces, length, batch_pieces, collection_bytes)
        removals = persist(
            _compute_removed_runs(candidates, first_runs, length).unionByName(
                duplicates
            )
        )
    with_removals = (
        keyed.join(removals, KEY, "left")
        .drop(*KEY)
        .withColumn("removed", coalesce("removed", array()))
    )
    return with_removals.withColumn(
        "kept", _remove_byte_ranges(content, col("removed"))
    )


def _anchor_bytes(length: int) -> int:
    """Return the anchor size, about a third of a window: long enough to be rare, short enough for many windows to share."""
    return 8 * max(length // 24, 1)


def _find_exact_duplicates(texts: DataFrame, length: int) -> DataFrame:
    """Materialize the keys of texts of at least ``length`` bytes that duplicate an earlier one, marked fully ``removed``."""
    digests = texts.selectExpr(
        *KEY, "length(text) AS size", "unhex(sha2(text, 256)) AS digest"
    )
    digests = materialize(digests.filter(col("size") >= length))
    with_min_rank = join_aggregates(
        digests,
        digests.groupBy("digest").agg(F.min("_rank").alias("first")),
        ["digest"],
    )
    duplicates = with_min_rank.filter("_rank > first").select(*KEY, "size").distinct()
    return materialize(
        duplicates.selectExpr(
            *KEY, "array(named_struct('start', 0, 'end', size)) AS removed"
        )
    )


def _find_shared_anchor_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Materialize each text's ``pieces`` that share an anchor with another piece, omitting texts that have none."""
    with workspace(texts.sparkSession) as persist:
        anchored = with_batch_columns(
            texts,
            lambda column: _split_at_anchors(column, length),
            PIECES,
            batch_bytes=1 << 16,
        )
        pieces = materialize(anchored.select(*KEY, inline("pieces")))
        shared_buckets = (
            pieces.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        pieces_agg = collect_set(struct("bucket", "start", "n_windows", "lead")).alias(
            "pieces"
        )
        return persist(
            join_aggregates(pieces, shared_buckets, ["bucket"], "left_semi")
            .groupBy(*KEY)
            .agg(pieces_agg)
        )


def _split_at_anchors(column: pa.Array, length: int) -> Columns:
    """Split each text into pieces. ``bucket`` is the anchor's hash and ``lead`` is its offset in the first window."""
    data, bounds = to_ragged_bytes(column)
    padded = np.pad(data, (0, length + 8))
    block_hashes = (
        np.ndarray(len(data) + length, "<u8", padded, strides=(1,)) * MIX_MULTIPLIERS[0]
    )
    block_hashes ^= block_hashes >> np.uint64(32)
    n_anchor_offsets = length - _anchor_bytes(length) + 1
    hashes = np.zeros(len(data) + n_anchor_offsets - 1, np.uint64)
    for offset in range(0, _anchor_bytes(length), 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA

    # Pack the position into the low 32 bits, so a window's minimum identifies its leftmost lowest hash.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while step := min(span, n_anchor_offsets - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    split_points = np.unique(
        np.concatenate([np.flatnonzero(flag_run_starts(minimizers)), bounds, stops])
    )
    rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < stops[rows]
    starts = split_points[:-1][in_bounds]
    rows = rows[in_bounds]
    anchors = minimizers[starts].astype(np.uint32).astype(np.int64)
    n_windows = np.diff(split_points)[in_bounds]

    # Text with a short period has an anchor in every period, so merge all its pieces after the first.
    periods = np.diff(anchors, prepend=0)
    periods[
        flag_run_starts(rows, hashes[anchors]) | (starts - periods < bounds[rows])
    ] = 0
    is_repeat = _is_periodic_repeat(
        data, starts, starts + n_windows + length - 1, periods
    )
    run_starts = np.flatnonzero(~is_repeat | flag_run_starts(is_repeat))
    pieces = struct_array(
        bucket=hashes[anchors[run_starts]].view(np.int64),
        start=(starts - bounds[rows])[run_starts],
        n_windows=np.add.reduceat(n_windows, run_starts),
        lead=np.where(is_repeat, ECHO, anchors - starts)[run_starts],
    )
    return {"pieces": lists_by_row(pieces, rows[run_starts], len(column))}


def _is_periodic_repeat(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return whether each byte range equals the range one period earlier. Always false for a period of 0."""
    is_repeat = np.zeros(len(starts), bool)
    for period in np.unique(periods[periods > 0]).tolist():
        mismatches = np.flatnonzero(data[period:] != data[:-period]) + period
        mask = periods == period
        is_repeat[mask] = mismatches.searchsorted(
            starts[mask]
        ) == mismatches.searchsorted(ends[mask])
    return is_repeat


def _read_pieces(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Return one row per candidate piece that may contain a first occurrence, with its bytes as ``piece``."""
    non_periodic = F.filter("pieces", lambda p: p["lead"] != ECHO)

    def attach_bytes(text: Column) -> Column:
        return transform(
            non_periodic,
            lambda p: p.withField(
                "piece", substring(text, p["start"] + 1, p["n_windows"] + length - 1)
            ),
        )

    return texts.join(candidates, KEY).select(
        *KEY, inline(let(col("text"), attach_bytes))
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct piece and materialize the result."""
    grouped = pieces.groupBy("bucket", "lead", "piece").agg(
        F.min(struct(*PLACE)).alias("place")
    )
    return materialize(grouped.select("bucket", "lead", "piece", "place.*"))


def _split_oversized_buckets(
    pieces: DataFrame, length: int, max_pieces: int
) -> DataFrame:
    """Redistribute the windows into buckets of at most ``max_pieces`` pieces.

    Equal windows have their anchor at the same offset. Pieces in an oversized bucket are therefore split by ranges
    of that offset, and each part is rehashed on the bytes covered by all windows in its range. That span grows as
    the ranges narrow, until it is the whole window and each bucket holds one piece.
    """
    n_anchor_offsets = width = length - _anchor_bytes(length) + 1
    within_limit = pieces.limit(0)
    while width > 1:
        oversized = materialize(
            pieces.groupBy("bucket")
            .count()
            .filter(col("count") > max_pieces)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        within_limit = within_limit.unionByName(
            pieces.join(oversized, "bucket", "left_anti")
        )
        width = max(width // SPLIT_WAYS, 1)
        parts = (
            pieces.join(oversized, "bucket", "left_semi")
            .withColumn("last", expr(f"lead - length(piece) + {length}"))
            .withColumn(
                "low", expr(f"explode(sequence(last - last % {width}, lead, {width}))")
            )
            .withColumn("high", expr(f"least(low + {width}, {n_anchor_offsets}) - 1"))
            .withColumn("skipped", expr("greatest(lead - high, 0)"))
            .withColumn(
                "core", expr(f"substring(piece, lead - low + 1, {length} - high + low)")
            )
        )
        pieces = _deduplicate_pieces(
            parts.selectExpr(
                *KEY,
                "start + skipped AS start",
                "lead - skipped AS lead",
                "xxhash64(bucket, low, core) AS bucket",
                f"substring(piece, skipped + 1, lead - skipped - greatest(low, last) + {length}) AS piece",
            )
        )
    return within_limit.unionByName(pieces)


def _first_occurrences(
    pieces: DataFrame, length: int, batch_pieces: int, collection_bytes: int
) -> DataFrame:
    """Return the runs of windows, from ``start`` to ``end``, that have no earlier occurrence."""
    spark = pieces.sparkSession
    folder = new_scratch_folder(spark, "rounds")
    filesystem.create_folder(spark, folder)
    folder_uri = filesystem.resolve_pyarrow_uri(spark, folder)

    def sort_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_first_occurrence_runs(
            _rebatch_by_bucket(batches, batch_pieces),
            length,
            collection_bytes,
            folder_uri,
        )

    partitioned = pieces.repartition(
        shuffle_partitions(pieces), "bucket"
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        sort_collections, "_rank long, _variant long, start int, end int"
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch bucket-sorted pieces, extending each batch of ``size`` pieces to the end of its last bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            buckets = buffer["bucket"].to_numpy()
            stop = np.searchsorted(buckets, buckets[size - 1], "right")
            if stop == len(buffer):
                break
            yield buffer[:stop]
            buffer = buffer[stop:]
    if buffer:
        yield buffer


def _find_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch],
    length: int,
    collection_bytes: int,
    folder_uri: str,
) -> Iterator[pa.RecordBatch]:
    """Yield first-occurrence runs from batches of whole buckets, sorting candidates from several batches together."""
    buffer, n_bytes = [], 0
    for pieces in batches:
        unique_runs, candidates = _prefilter_pieces(pieces, length)
        yield unique_runs
        buffer.append(candidates)
        n_bytes += len(to_ragged_bytes(candidates["piece"])[0])
        if n_bytes >= collection_bytes:
            yield _find_first_windows(buffer, length, folder_uri)
            buffer, n_bytes = [], 0
    if n_bytes:
        yield _find_first_windows(buffer, length, folder_uri)


def _prefilter_pieces(
    pieces: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the runs of windows that cannot occur in another piece, and the pieces trimmed to their other windows."""
    (data, bounds), starts = (
        to_ragged_bytes(pieces["piece"]),
        pieces["start"].to_numpy(),
    )
    n_windows, (lower, upper) = np.diff(bounds) - length + 1, _find_candidate_ranges(
        pieces, length
    )
    unique_starts = np.where(lower == 0, upper, 0)
    unique_ends = np.where(upper == n_windows, lower, n_windows)
    unique_rows = np.flatnonzero(unique_starts < unique_ends)
    candidates = np.flatnonzero(lower < upper)
    sizes = (upper - lower)[candidates] + length - 1
    contents = binary_array(
        data[ranges((bounds[:-1] + lower)[candidates], sizes)], sizes_to_bounds(sizes)
    )
    return (
        _build_run_batch(
            pieces,
            unique_rows,
            (starts + unique_starts)[unique_rows],
            (starts + unique_ends)[unique_rows],
        ),
        _build_run_batch(
            pieces,
            candidates,
            (starts + lower)[candidates],
            (starts + upper)[candidates],
        ).append_column("piece", contents),
    )


def _build_run_batch(
    pieces: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch of window runs with the document keys of the given rows."""
    runs = (
        pieces.select(KEY)
        .take(rows)
        .append_column("start", pa.array(starts, pa.int32()))
    )
    return runs.append_column("end", pa.array(ends, pa.int32()))


def _find_first_windows(
    batches: list[pa.RecordBatch], length: int, folder_uri: str
) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows in one collection of pieces."""
    pieces = pa.concat_batches(batches).sort_by([(name, "ascending") for name in PLACE])
    data, bounds = to_ragged_bytes(pieces["piece"])
    n_windows = np.diff(bounds) - length + 1
    classes = build_index(data, bounds, folder_uri).prefix_classes(n_windows, length)
    first_indices = np.sort(np.unique(classes, return_index=True)[1])

    rows = sizes_to_row_indices(n_windows)[first_indices]
    run_starts = np.flatnonzero(
        flag_run_starts(rows, first_indices - np.arange(len(first_indices)))
    )
    starts = (pieces["start"].to_numpy() - sizes_to_bounds(n_windows)[:-1])[
        rows[run_starts]
    ] + first_indices[run_starts]
    return _build_run_batch(
        pieces,
        rows[run_starts],
        starts,
        starts + np.diff(run_starts, append=len(first_indices)),
    )


def _find_candidate_ranges(
    pieces: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's range of windows that may occur in another piece. It is empty or reaches an end of the piece.

    At least half of a window's non-anchor bytes lie on one side of the anchor: before it in a piece's early windows,
    and after it in the late ones. Equal windows share that *flank*, whereas most pieces that only
    share a common phrase do not.
    """
    (data, bounds), anchor_offsets = (
        to_ragged_bytes(pieces["piece"]),
        pieces["lead"].to_numpy(),
    )
    buckets = np.unique(pieces["bucket"].to_numpy(), return_inverse=True)[1]
    n_windows = np.diff(bounds) - length + 1
    flank_bytes = (length - _anchor_bytes(length)) // 2
    n_early = np.clip(anchor_offsets - flank_bytes + 1, 0, n_windows)

    def is_flank_shared(has_flank: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sizes = has_flank * flank_bytes
        codes, _ = dictionary_encode(
            data[ranges(bounds[:-1] + offsets, sizes)], sizes_to_bounds(sizes)
        )
        _, group_ids, counts = np.unique(
            buckets << 32 | codes, return_inverse=True, return_counts=True
        )
        return has_flank & (counts[group_ids] > 1)

    starts = np.where(
        is_flank_shared(n_early > 0, anchor_offsets - flank_bytes), 0, n_early
    )
    stops = np.where(
        is_flank_shared(n_early < n_windows, anchor_offsets + _anchor_bytes(length)),
        n_windows,
        n_early,
    )
    return starts, stops


def _compute_removed_runs(
    candidates: DataFrame, first_runs: DataFrame, length: int
) -> DataFrame:
    """Return, for each affected text, the byte ranges covered by candidate windows that are not first occurrences."""
    first_runs = first_runs.groupBy(*KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    repeats = expr(f"""filter(
            zip_with(
                sort_array(concat(pieces.start, coalesce(ends, array()))),
                sort_array(concat(transform(pieces, p -> p.start + p.n_windows), coalesce(starts, array()))),
                (first, stop) -> if(first < stop, named_struct('start', first, 'end', stop + {length - 1}), NULL)),
            run -> run IS NOT NULL)""")
    merged = expr("""zip_with(
            filter(runs, (run, i) -> coalesce(get(runs, i - 1).end < run.start, true)),
            filter(runs, (run, i) -> coalesce(run.end < get(runs, i + 1).start, true)),
            (first, last) -> named_struct('start', first.start, 'end', last.end))""")
    runs = candidates.join(first_runs, KEY, "left").select(
        *KEY, explode(array(repeats)).alias("runs")
    )
    return runs.filter("size(runs) > 0").select(*KEY, merged.alias("removed"))


def _remove_byte_ranges(content: Column, removed: Column) -> Column:
    """Return the bytes of ``content`` outside the sorted ``removed`` ranges."""

    def extract_retained_segments(data: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(content, extract_retained_segments), "").cast("binary")
