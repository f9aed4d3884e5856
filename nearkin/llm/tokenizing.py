"""Batch encoding of texts into token ids, using a vocabulary file for the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nearkin.llm.arrays import sizes_to_bounds, to_ragged_bytes
from nearkin.llm.batches import TextBatch, WordSpans, byte_class, dictionary_encode

# Maximum number of words in each Python worker's token id cache, at about 130 bytes per entry.
WORD_CACHE_SIZE = 690_000
TEXTS_PER_CALL = 16
IS_LETTER = np.frombuffer(byte_class("[A-Za-z]"), bool)
IS_STOP = np.frombuffer(byte_class("[.,;:!?]"), bool)
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class Encoder:
    """A tokenizer that is broadcast once and then encodes batches inside tasks.

    Args:
        tokenizer_file: Path to the vocabulary file. It only needs to exist on the driver.
        end_id: The end-of-text token id appended to every text.
        by_words: Set this if the tokenizer splits on and drops ASCII whitespace, and also splits between a
            letter and punctuation (``.,;:!?``), as tokenizers with end-of-word markers do. A text's ids are
            then the concatenation of its words' ids, so each distinct word is encoded once, which is
            several times faster. Must be False for byte-level tokenizers, which preserve spaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_words: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.by_words = by_words
        self._spellings = _pretokenized_letter_map(tokenizer)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Each worker reuses its own copy of a broadcast value across tasks, so this cache stays warm.
        self._memo = spark.sparkContext.broadcast({})

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, including end-of-text ids, and each text's token count."""
        if self.by_words:
            codes, vocabulary, text_bounds = _split_words_and_punctuation(column)
            data, bounds = to_ragged_bytes(
                self._recall(vocabulary.to_numpy(zero_copy_only=False).tolist()).take(
                    codes
                )
            )
            bounds = bounds[text_bounds]
        else:
            texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
            data, bounds = to_ragged_bytes(
                pa.array(self._tokenize(texts), pa.large_binary())
            )
        ids = data.view(np.uint32)
        bounds = bounds // ids.itemsize
        return np.insert(ids, bounds[1:], self.end_id), np.diff(bounds) + 1

    def _recall(self, words: list[bytes]) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing cache misses.

        A full cache never evicts entries, since frequent words tend to be seen early.
        """
        cache = self._memo.value
        packed = list(map(cache.get, words))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            misses, self._tokenize_words([words[i] for i in misses]), strict=True
        ):
            packed[i] = ids
            if len(cache) < WORD_CACHE_SIZE and len(ids) < 64:
                cache[words[i]] = ids
        return pa.array(packed, pa.large_binary())

    def _tokenize_words(self, words: list[bytes]) -> list[bytes]:
        """Like :meth:`_tokenize`, but words of only Latin letters skip pre-tokenization, as they need no splitting."""
        if not self._spellings:
            return self._tokenize(words)
        tokenize = self._tokenizer.value.model.tokenize
        packed = {}
        for word in words:
            string = word.decode(errors="replace")
            if not string.strip(LATIN_LETTERS):
                tokens = tokenize(string.translate(self._spellings))
                packed[word] = array("I", [token.id for token in tokens]).tobytes()
        remaining_words = [word for word in words if word not in packed]
        packed.update(
            zip(remaining_words, self._tokenize(remaining_words), strict=True)
        )
        return [packed[word] for word in words]

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as 32-bit integers."""
        # Each task has a single core, so the library's threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, packed = self._tokenizer.value, []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + TEXTS_PER_CALL]
            ]
            encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            packed += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return packed


def _pretokenized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its form after normalization and pre-tokenization.

    Returns an empty dict unless a word of these letters stays a single piece that matches the per-letter mapping.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    letter_map = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in LATIN_LETTERS
    }
    return (
        letter_map
        if pre_tokenize(LATIN_LETTERS) == [LATIN_LETTERS.translate(letter_map)]
        else {}
    )


def _split_words_and_punctuation(
    column: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into words and trailing punctuation. Return dictionary codes, distinct pieces and text bounds."""
    words = WordSpans(TextBatch(column))
    data = words.texts.array
    bounds = sizes_to_bounds(words.ends - words.starts)
    punctuated = np.flatnonzero(
        IS_STOP[data[words.ends - 1]] & IS_LETTER[data[words.ends - 2]]
    )
    codes, vocabulary = dictionary_encode(
        data[words.inside],
        np.insert(bounds, punctuated + 1, bounds[punctuated + 1] - 1),
    )
    return codes, vocabulary, words.bounds + np.searchsorted(punctuated, words.bounds)
