from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from nearkin.llm.arrays import to_ragged_bytes
from nearkin.llm.batches import Lexicon

# Use a small alphabet so that many words are prefixes of each other or differ only in trailing zero bytes.
WORDS = st.lists(st.sampled_from([0, 97, 255]), max_size=10).map(bytes)


@settings(deadline=None)
@given(st.lists(WORDS, unique=True), st.lists(st.none() | WORDS))
@example(
    [b"", b"a", b"a\0", b"\0a", b"a" * 8, b"a" * 9],
    [None, b"a\0\0", b"\0", b"a" * 7, b"a" * 10],
)
def test_lexicon_lookup_matches_dict_lookup(vocabulary, extra_words):
    query_words = [*extra_words, *reversed(vocabulary)]
    word_to_id = {word: i for i, word in enumerate(vocabulary)}
    actual = Lexicon(pa.array(vocabulary, pa.large_binary())).numbers(
        pa.array([b"skipped", *query_words], pa.large_binary())[1:]
    )
    assert actual.tolist() == [word_to_id.get(word, -1) for word in query_words]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=5)), st.integers(0, 2))
def test_to_ragged_bytes_preserves_row_contents(texts, offset):
    data, bounds = to_ragged_bytes(pa.array(texts, pa.string())[offset:])
    rows = [data[start:stop].tobytes().decode() for start, stop in pairwise(bounds)]
    assert rows == [text or "" for text in texts[offset:]]


def test_to_ragged_bytes_is_zero_copy_without_nulls():
    column = pa.array(["first", "", "second"])
    assert np.shares_memory(
        to_ragged_bytes(column)[0], np.frombuffer(column.buffers()[2], np.uint8)
    )
