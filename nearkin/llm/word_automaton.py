"""An Aho-Corasick automaton (1975) over word ids, whose patterns are all sliding windows of a set of texts.

Windows overlap, so a plain trie would store a full path for each. Here a state is just a *position* and a *depth*:
the first occurrence of the matched words in the texts, and their count. The transition that continues this occurrence
is read from the texts, so at most one other transition, a *branch*, is stored per word. A failure link drops
the first matched word. The automaton uses about 30 bytes per word, regardless of the window size.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from nearkin.llm.arrays import (
    find_sorted_indices,
    ranges,
    sizes_to_row_indices,
    flag_run_starts,
)

# Sentinel that separates texts and also represents out-of-vocabulary words.
SEPARATOR_ID = -1
# These limits let a position, a depth and a word id or text index be packed into 64 bits.
MAX_WINDOW = 63
MAX_WORDS = 1 << 28
# A scan splits its input into lanes of this many words and advances them in lockstep.
LANE_WORDS = 96


def insert_separators(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Insert ``SEPARATOR_ID`` after each text in a ragged array of word ids."""
    return np.insert(words, bounds[1:], SEPARATOR_ID)


class WindowAutomaton:
    """Matches every ``window``-word n-gram of a ragged array of texts. A shorter, non-empty text is one pattern."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, window: int) -> None:
        if not 1 <= window <= MAX_WINDOW or len(words) + len(bounds) >= MAX_WORDS:
            raise ValueError(
                f"a window has 1 to {MAX_WINDOW} words, and an automaton fewer than {MAX_WORDS}"
            )
        self._window = window
        self._text_starts = bounds + np.arange(len(bounds))
        self._words = np.append(
            insert_separators(words.astype(np.int32), bounds), np.int32(SEPARATOR_ID)
        )
        self._repeated, self._earlier = _repeats(self._words, window)

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and pattern key of every match. ``words`` must have separators between texts."""
        positions, depths = self._states(words)
        lengths, end_masks = self._outputs
        candidate_ends = np.flatnonzero(depths >= min(lengths, default=1))
        stops = positions[candidate_ends] + depths[candidate_ends]
        results = [np.zeros((3, 0), np.int64)]
        for length in lengths:
            hits = np.flatnonzero(
                (depths[candidate_ends] >= length)
                & (end_masks[stops - 1] >> length & 1 == 1)
            )
            patterns = _pack_keys(
                self._first_places(stops[hits] - length, length), length, 0
            )
            results.append(
                np.stack(
                    [
                        candidate_ends[hits] + 1 - length,
                        np.full(len(hits), length),
                        patterns,
                    ]
                )
            )
        return tuple(np.concatenate(results, axis=1))

    def texts_with(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the source texts of these patterns. The result may contain duplicates."""
        starts, stops = self._sources.searchsorted(
            np.unique(patterns) + np.array([[0], [MAX_WORDS]])
        )
        return self._sources[ranges(starts, stops - starts)] % MAX_WORDS

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the position and depth after each word. Lanes start a window early, a state's maximum lookback."""
        overlap = self._window - 1
        n_lanes = len(words) // LANE_WORDS + 1
        padded = np.pad(
            words,
            (overlap, n_lanes * LANE_WORDS - len(words)),
            constant_values=SEPARATOR_ID,
        )
        current = np.zeros((2, n_lanes), np.int64)
        states = np.zeros((2, n_lanes, LANE_WORDS), np.int32)
        for step in range(-overlap, LANE_WORDS):
            self._advance(*current, padded[step + overlap :: LANE_WORDS][:n_lanes])
            if step >= 0:
                states[..., step] = current
        return states.reshape(2, -1)[:, : len(words)]

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane by one word in place, following failure links until a transition is found."""
        root_targets, keys, targets = self._branches
        depths *= words != SEPARATOR_ID
        pending = np.flatnonzero(depths)
        while len(
            pending := pending[
                self._words[positions[pending] + depths[pending]] != words[pending]
            ]
        ):
            edges = find_sorted_indices(
                keys, _pack_keys(positions[pending], depths[pending], words[pending])
            )
            positions[pending[edges >= 0]] = targets[edges[edges >= 0]]
            pending = pending[edges < 0]
            depths[pending] -= 1
            pending = pending[depths[pending] > 0]
            positions[pending] = self._first_places(
                positions[pending] + 1, depths[pending]
            )
        np.copyto(positions, root_targets[words], where=depths == 0)
        depths += words != SEPARATOR_ID

    def _first_places(
        self, positions: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return the first occurrence of each n-gram, given its start position and length."""
        while (is_repeat := self._repeated[positions] >= lengths).any():
            positions = np.where(is_repeat, self._earlier[positions], positions)
        return positions

    @cached_property
    def _branches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The root transition for each word, plus the sorted keys and the targets of the other branches."""
        first_positions = np.flatnonzero(
            (self._repeated == 0) & (self._words != SEPARATOR_ID)
        )
        root_targets = np.zeros(self._words.max() + 2, np.int32)
        root_targets[self._words[first_positions]] = first_positions
        targets = np.flatnonzero(
            (self._repeated > 0) & (self._repeated < self._window)
        ).astype(np.int32)
        targets = targets[
            self._words[targets + self._repeated[targets]] != SEPARATOR_ID
        ]
        keys = _pack_keys(
            self._earlier[targets],
            self._repeated[targets],
            self._words[targets + self._repeated[targets]],
        )
        targets = targets[keys.argsort()]
        keys.sort()
        return root_targets, keys, targets

    @cached_property
    def _sources(self) -> np.ndarray:
        """The sorted, packed keys of all (pattern, source text) pairs."""
        sizes = np.diff(self._text_starts) - 1
        lengths = np.minimum(sizes, self._window).astype(np.int8)
        n_windows = np.where(sizes > 0, sizes - lengths + 1, 0)
        lengths = lengths.repeat(n_windows)
        starts = ranges(self._text_starts[:-1], n_windows).astype(np.int32)
        sources = _pack_keys(
            self._first_places(starts, lengths),
            lengths,
            sizes_to_row_indices(n_windows),
        )
        sources.sort()
        return sources

    @cached_property
    def _outputs(self) -> tuple[list[int], np.ndarray]:
        """The distinct pattern lengths, and a bitmask per position of the lengths of the patterns that end there."""
        sizes = np.diff(self._text_starts) - 1
        all_positions = np.arange(len(self._words), dtype=np.int32)
        lengths = np.unique(np.minimum(sizes[sizes > 0], self._window)).tolist()
        end_masks = np.full(
            len(self._words), 1 << self._window, np.min_scalar_type(1 << self._window)
        )
        for length in set(lengths) - {self._window}:
            short_text_positions = self._first_places(
                self._text_starts[:-1][sizes == length], length
            )
            starts = np.flatnonzero(
                np.isin(self._first_places(all_positions, length), short_text_positions)
            )
            end_masks[starts + length - 1] |= 1 << length
        return lengths, end_masks


def _repeats(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the length (at most ``window``) and first occurrence of the longest earlier match at each position."""
    match_lengths = np.zeros(len(words), np.int8)
    match_positions = np.zeros(len(words), np.int32)
    positions = np.arange(len(words), dtype=np.int32)
    first_positions = np.zeros(len(words), np.int32)
    for depth in range(window):
        can_extend = words[positions + depth] != SEPARATOR_ID
        positions = positions[can_extend]
        keys = _pack_keys(first_positions[can_extend], depth, words[positions + depth])
        positions = positions[keys.argsort(kind="stable")]
        keys.sort()
        is_first = flag_run_starts(keys)
        first_positions = positions[is_first][is_first.cumsum(dtype=np.int32) - 1]
        match_lengths[positions[~is_first]], match_positions[positions[~is_first]] = (
            depth + 1,
            first_positions[~is_first],
        )
        has_duplicate = ~is_first | np.roll(~is_first, -1)
        positions = positions[has_duplicate]
        first_positions = first_positions[has_duplicate]
    return match_lengths, match_positions


def _pack_keys(
    positions: np.ndarray, depths: np.ndarray | int, ids: np.ndarray | int
) -> np.ndarray:
    return (positions.astype(np.int64) * (MAX_WINDOW + 1) + depths) * MAX_WORDS + ids
