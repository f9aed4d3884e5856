"""Batch text encoding with two tokenizers whose tokens decode to the same bytes."""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nearkin.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    to_ragged_bytes,
    ranges,
    row_sums,
)
from nearkin.llm.batches import broadcast, byte_class, dictionary_encode
from nearkin.llm.tokenizing import LATIN_LETTERS

# Limits for each Python worker's token id cache: entry count (about 150 bytes each) and segment length.
MAX_CACHED_SEGMENTS = 690_000
MAX_CACHED_SEGMENT_BYTES = 32
SEGMENTS_PER_CALL = 256
# Sentinel that replaces the ids of a segment that does not round-trip through one of the tokenizers.
LOSSY = -1
# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
SEGMENT_START_BYTES = byte_class(r"[ \n.,;:!?]")


def _utf8_suffix_mask(characters: str) -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 suffixes that may end one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


IS_SPACE_SUFFIX = _utf8_suffix_mask(
    "".join(filter(str.isspace, map(chr, range(0x3001))))
    + "\N{MONGOLIAN VOWEL SEPARATOR}"
)
IS_LETTER_SUFFIX = _utf8_suffix_mask(LATIN_LETTERS)


def segment_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return *segment* bounds for ragged texts, split before whitespace runs and between a letter and punctuation."""
    candidates = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(SEGMENT_START_BYTES), bool)
    )
    preceding = data.take(candidates - 2, mode="clip"), data.take(
        candidates - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= ord(" "),
        ~IS_SPACE_SUFFIX[preceding],
        IS_LETTER_SUFFIX[preceding],
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class ByteLevelVocabulary:
    """A byte-level vocabulary loaded from a ``tokenizers`` file. Special token strings are encoded as plain text.

    Attributes:
        token_bytes: The bytes that each token id decodes to.
        by_segments: Whether encoding segment by segment is guaranteed to match encoding the whole text.
    """

    def __init__(self, file: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        extra_code_points = count(0x100)
        byte_decoder = {
            byte if byte in PRINTABLE_BYTES else next(extra_code_points): byte
            for byte in range(256)
        }
        tokens = (
            tokenizer.id_to_token(token_id).translate(byte_decoder)
            for token_id in range(tokenizer.get_vocab_size())
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1", "replace") for token in tokens], pa.large_binary()
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        self.by_segments = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        """Return the token ids of each string."""
        # Each task has a single core, so the library's threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


class SentencePieceVocabulary:
    """A SentencePiece model with the same attributes as :class:`ByteLevelVocabulary`.

    The model's dummy prefix is disabled, so the caller must add the leading space.
    """

    def __init__(self, file: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(file).read_bytes() + NO_DUMMY_PREFIX
        )
        pieces = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        self.token_bytes = pa.array(pieces, pa.large_binary())
        self.by_segments = (
            len(segment_bounds(*to_ragged_bytes(self.token_bytes))) == len(pieces) + 1
        )

    def encode(self, strings: list[str]) -> list[list[int]]:
        """Return the token ids of each string."""
        return self._model.encode(strings, num_threads=1)


Vocabulary = ByteLevelVocabulary | SentencePieceVocabulary


@dataclass(frozen=True)
class TokenizedBatch:
    """One tokenizer's output: ragged token ``ids``, and ``ends``, each token's end byte offset in the batch."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Two vocabularies, A and B, that are broadcast once and then encode batches inside tasks.

    If both support per-segment encoding, each distinct segment is encoded only once, which is several times faster.

    Attributes:
        sizes: The vocabulary sizes of A and B.
    """

    def __init__(
        self, spark: SparkSession, first: Vocabulary, second: Vocabulary
    ) -> None:
        self.sizes = len(first.token_bytes), len(second.token_bytes)
        self._vocabularies = broadcast(spark, (first, second))
        # Each worker reuses its own copy of a broadcast value across tasks, so this cache stays warm.
        self._memo = spark.sparkContext.broadcast({})

    def encode(self, column: pa.Array) -> tuple[TokenizedBatch, TokenizedBatch]:
        """Encode each text, prefixed with a space, with both tokenizers.

        A text yields no tokens if it is empty or if either tokenizer fails to round-trip it.
        """
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        data, bounds = to_ragged_bytes(
            pc.binary_join_element_wise(space, column.cast(pa.large_binary()), empty)
        )
        vocabularies = self._vocabularies.value
        split_points = (
            segment_bounds(data, bounds)
            if all(vocab.by_segments for vocab in vocabularies)
            else np.unique(bounds)
        )
        codes, segments = dictionary_encode(data, split_points)
        packed, packed_bounds = to_ragged_bytes(
            self._recall(segments.to_numpy(zero_copy_only=False).tolist()).take(codes)
        )
        ids = packed.view(np.int32)
        id_bounds = packed_bounds[split_points.searchsorted(bounds)] // ids.itemsize
        is_valid = np.repeat(
            (np.diff(bounds) > 1) & (row_sums(ids == LOSSY, id_bounds) == 0),
            np.diff(id_bounds),
        )

        def extract_tokens(vocabulary: Vocabulary, id_offset: int) -> TokenizedBatch:
            indices = np.flatnonzero(
                is_valid
                & (ids >= id_offset)
                & (ids < id_offset + len(vocabulary.token_bytes))
            )
            token_ids = ids[indices] - id_offset
            lengths = pc.binary_length(vocabulary.token_bytes).to_numpy()
            return TokenizedBatch(
                token_ids,
                lengths.take(token_ids).cumsum(),
                indices.searchsorted(id_bounds),
            )

        return extract_tokens(vocabularies[0], 0), extract_tokens(
            vocabularies[1], self.sizes[0]
        )

    def _recall(self, segments: list[bytes]) -> pa.Array:
        """Return the packed token ids of distinct segments, tokenizing cache misses.

        A full cache never evicts entries, since frequent segments tend to be seen early.
        """
        cache = self._memo.value
        packed = list(map(cache.get, segments))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for start in range(0, len(misses), SEGMENTS_PER_CALL):
            indices = misses[start : start + SEGMENTS_PER_CALL]
            for i, ids in zip(
                indices, self._tokenize([segments[i] for i in indices]), strict=True
            ):
                packed[i] = ids
                if (
                    len(cache) < MAX_CACHED_SEGMENTS
                    and len(segments[i]) <= MAX_CACHED_SEGMENT_BYTES
                ):
                    cache[segments[i]] = ids
        return pa.array(packed, pa.large_binary())

    def _tokenize(self, segments: list[bytes]) -> list[bytes]:
        """Encode each segment as packed 32-bit integers: A's ids, then B's ids offset by A's vocabulary size."""
        strings = [segment.decode(errors="replace") for segment in segments]
        results = []
        is_lossless = np.ones(len(segments), bool)
        for vocabulary in self._vocabularies.value:
            encoded = vocabulary.encode(strings)
            ids, sizes = (
                np.fromiter(values, np.int32)
                for values in (chain.from_iterable(encoded), map(len, encoded))
            )
            data, bounds = to_ragged_bytes(vocabulary.token_bytes.take(ids))
            decoded = binary_array(data, bounds[sizes_to_bounds(sizes)])
            is_lossless &= pc.equal(
                decoded, pa.array(segments, pa.large_binary())
            ).to_numpy(zero_copy_only=False)
            results.append((ids, sizes))
        (ids_a, sizes_a), (ids_b, sizes_b) = results
        bounds = sizes_to_bounds(sizes_a + sizes_b)
        merged = np.empty(bounds[-1], np.int32)
        merged[ranges(bounds[:-1], sizes_a)] = ids_a
        merged[ranges(bounds[:-1] + sizes_a, sizes_b)] = ids_b + self.sizes[0]
        packed = pc.if_else(
            is_lossless,
            binary_array(merged, bounds * merged.itemsize),
            array("i", [LOSSY]).tobytes(),
        )
        return packed.to_numpy(zero_copy_only=False).tolist()
