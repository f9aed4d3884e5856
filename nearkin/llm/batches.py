"""Vectorized processing of a text column in batches of bounded size."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise, repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearkin.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    find_sorted_indices,
    to_ragged_bytes,
    sizes_to_row_indices,
    flag_run_starts,
    struct_array,
)

BATCH_BYTES = 1 << 20
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

Columns = Mapping[str, np.ndarray | pa.Array]
Loaded = TypeVar("Loaded")


def byte_class(pattern: str) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


WORD_BYTES = byte_class(WORD_CHARACTER)
LETTER_OR_DIGIT_BYTES = byte_class(LETTER_OR_DIGIT)
CONTINUATION_BYTES = byte_class(r"[\x80-\xBF]")
KEY_BYTES = 8
# ``KEY_MASKS[n]`` selects the first ``n`` bytes of a little-endian key.
KEY_MASKS = np.array([256**size - 1 for size in range(KEY_BYTES + 1)], np.uint64)


class TextBatch:
    """A batch of texts concatenated into one UTF-8 buffer, with a line feed after each text.

    Attributes:
        data: The buffer. ASCII letters are lowercased if ``lower`` is set.
        bounds: The start offset of each text, followed by the length of the buffer.
    """

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        data, self.bounds = to_ragged_bytes(terminated)
        self.data = data.tobytes().lower() if lower else data.tobytes()

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def array(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self.data.translate(table), bool)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def offsets_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within each text."""
        continuations = np.flatnonzero(self.marks(CONTINUATION_BYTES))
        starts = self.bounds[self.rows_at(positions)]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


class WordSpans:
    """The words in a batch of texts, defined as maximal runs of word bytes.

    Attributes:
        starts, ends: The byte range of each word.
        bounds: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: TextBatch, word_bytes: bytes = WORD_BYTES) -> None:
        self.texts = texts
        self.inside = texts.marks(word_bytes)
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return sizes_to_row_indices(self.counts())

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words as bytes."""
        return dictionary_encode(
            self.texts.array[self.inside], sizes_to_bounds(self.ends - self.starts)
        )


class Lexicon:
    """Maps distinct byte strings to sequential ids. When broadcast, it builds its lookup tables once per worker.

    Most words fit in a 64-bit key and use a vectorized lookup. Longer ones fall back to a dictionary.
    """

    def __init__(self, words: pa.Array) -> None:
        self.words = words

    def __len__(self) -> int:
        return len(self.words)

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, dict[bytes, int]]:
        keys, short_idx, long_idx = _build_word_keys(self.words)
        fallback = dict(
            zip(
                self.words.take(long_idx).to_numpy(zero_copy_only=False),
                long_idx.tolist(),
                strict=True,
            )
        )
        return keys, np.append(short_idx, -1), fallback

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word, or -1 if it is null or unknown."""
        (lexicon_keys, key_ids, fallback), (keys, short_idx, long_idx) = (
            self._tables,
            _build_word_keys(words),
        )
        word_ids = np.full(len(words), -1, np.int32)
        word_ids[short_idx] = key_ids[find_sorted_indices(lexicon_keys, keys)]
        fallback_ids = map(
            fallback.get,
            words.take(long_idx).to_numpy(zero_copy_only=False),
            repeat(-1),
        )
        word_ids[long_idx] = np.fromiter(fallback_ids, np.int32, len(long_idx))
        return word_ids


def _build_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted keys of short words, those words' indices, and the indices of the other non-null words.

    A key is a word zero-padded to 64 bits. Words that end in a zero byte get no key, which prevents collisions.
    """
    data, bounds = to_ragged_bytes(words)
    padded = np.pad(data, (0, KEY_BYTES))
    sizes = np.diff(bounds)
    fits = (sizes > 0) & (sizes <= KEY_BYTES) & (padded[bounds[1:] - 1] > 0)
    short_idx = np.flatnonzero(fits)
    long_idx = np.flatnonzero(~fits & words.is_valid().to_numpy(zero_copy_only=False))
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    keys = sliding_windows[bounds[short_idx]] & KEY_MASKS[sizes[short_idx]]
    order = keys.argsort()
    return keys[order], short_idx[order], long_idx


def dictionary_encode(
    data: np.ndarray | bytes, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ragged bytes, returning each row's dictionary index and the distinct rows."""
    encoded = binary_array(data, bounds).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def batch_slices(column: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``batch_bytes``. Individual texts are never split."""
    _, bounds = to_ragged_bytes(column)
    batch_starts = np.flatnonzero(flag_run_starts(bounds[:-1] // batch_bytes)).tolist()
    return (
        slice(start, stop) for start, stop in pairwise([*batch_starts, len(column)])
    )


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Columns],
    schema: str,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes for each batch of texts, replacing any of the same name.

    Only the text is sent to Python and only the new columns are returned. The UDF is wrapped in ``explode``,
    which prevents Spark from evaluating ``batch_fn`` a second time for a filter on the new columns.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for batch_slice in batch_slices(column, batch_bytes):
                result = batch_fn(column[batch_slice])
                yield struct_array(
                    **{field.name: result[field.name] for field in arrow_type}
                ).cast(arrow_type)

    result = df.withColumn(
        "_measured", explode(F.array(arrow_udf(process_batches, output_schema)(text)))
    )
    return (
        result.drop(*output_schema.names).select("*", "_measured.*").drop("_measured")
    )


def broadcast(spark: SparkSession, value: Loaded) -> Broadcast[Loaded]:
    """Broadcast a value using cloudpickle, so executors do not need this package's classes installed."""
    # Release Arrow memory left over from collecting the value to make room for serializing it.
    pa.default_memory_pool().release_unused()
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """Serializes a value with cloudpickle and unpickles directly to that value."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
