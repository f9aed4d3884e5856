"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token is represented by its *type*, and each type by a feature vector. A token's label score
depends on the types within ``CONTEXT_RADIUS`` positions and on the previous label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nearkin.llm.arrays import sizes_to_bounds, ranges, sizes_to_row_indices
from nearkin.llm.fitting import minimize

CONTEXT_RADIUS = 2
OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)


class Sequences:
    """A batch of token type sequences, packed in time-major order so each time step can be vectorised.

    The layout holds the first token of every sequence, then the second, and so on, with sequences sorted
    by descending length. The sequences active at each step are therefore a prefix of the previous step's.

    Attributes:
        tokens: The input token index at each packed position.
        contexts: For each offset, the type at that offset from each token, or ``n_types`` outside its sequence.
    """

    def __init__(self, types: np.ndarray, lengths: np.ndarray, n_types: int) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = longest_first[ranges(np.zeros_like(batch_sizes), batch_sizes)]
        self.tokens = sizes_to_bounds(lengths)[sequence_ids] + sizes_to_row_indices(
            batch_sizes
        )
        self._bounds = sizes_to_bounds(batch_sizes).tolist()
        padded_types = np.insert(
            types, np.repeat(sizes_to_bounds(lengths), CONTEXT_RADIUS), n_types
        )
        positions = self.tokens + CONTEXT_RADIUS * sequence_ids
        self.contexts = [
            padded_types[CONTEXT_RADIUS + offset :][positions] for offset in OFFSETS
        ]

    def steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield two slices per time step: the tokens that have a successor, and those successors."""
        time_steps = range(len(self._bounds) - 2)
        for step in reversed(time_steps) if backwards else time_steps:
            prev_start, start, stop = self._bounds[step : step + 3]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def lasts(self) -> np.ndarray:
        """Return the packed position of each sequence's last token."""
        batch_sizes = np.diff(self._bounds)
        end_counts = batch_sizes - np.append(batch_sizes[1:], 0)[: len(batch_sizes)]
        return ranges(np.array(self._bounds[1:], np.int64) - end_counts, end_counts)


@dataclass(frozen=True)
class Crf:
    """A fitted linear-chain CRF.

    Attributes:
        emissions: Emission weights, indexed by offset, feature and label.
        transitions: Transition weights, indexed by label and next label.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, sequences: Sequences, features: np.ndarray) -> np.ndarray:
        """Return emission scores by position and label. ``features`` has one row per type, plus one for padding."""
        type_scores = features @ self.emissions
        scores = type_scores[0].take(sequences.contexts[0], axis=0)
        for offset_scores, context in zip(
            type_scores[1:], sequences.contexts[1:], strict=True
        ):
            scores += offset_scores.take(context, axis=0)
        return scores

    def decode(self, sequences: Sequences, features: np.ndarray) -> np.ndarray:
        """Return the most likely labels for all sequences using Viterbi decoding, in input token order."""
        path_scores = np.ascontiguousarray(self.token_scores(sequences, features).T)
        for prev, curr in sequences.steps():
            path_scores[:, curr] += (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        labels = np.zeros(len(sequences.tokens), np.int64)
        last_positions = sequences.lasts()
        labels[last_positions] = path_scores[:, last_positions].argmax(axis=0)
        for prev, curr in sequences.steps(backwards=True):
            labels[prev] = (
                path_scores[:, prev].T + self.transitions.T[labels[curr]]
            ).argmax(axis=1)
        unpacked_labels = np.empty_like(labels)
        unpacked_labels[sequences.tokens] = labels
        return unpacked_labels

    def expectations(
        self, sequences: Sequences, scores: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward to get the log partition function, label marginals and expected transition counts."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(self.transitions)
        scales = exp_scores.sum(axis=1, keepdims=True)
        forward = exp_scores / scales
        backward = np.ones_like(exp_scores)
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in sequences.steps():
            unscaled = forward[prev] @ exp_transitions * exp_scores[curr]
            scales[curr] = unscaled.sum(axis=1, keepdims=True)
            forward[curr] = unscaled / scales[curr]
        for prev, curr in sequences.steps(backwards=True):
            weighted_backward = backward[curr] * exp_scores[curr] / scales[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            pair_sums += forward[prev].T @ weighted_backward
        return (
            np.log(scales).sum() + max_scores.sum(),
            forward * backward,
            pair_sums * exp_transitions,
        )


def fit_crf(
    sequences: Sequences,
    features: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    penalty: float,
) -> Crf:
    """Fit a CRF by maximum likelihood, with L2 regularisation of strength ``penalty``."""
    labels = labels[sequences.tokens]
    one_hot, observed_counts = np.eye(n_labels)[labels], np.zeros((n_labels, n_labels))
    for prev, curr in sequences.steps():
        observed_counts += one_hot[prev].T @ one_hot[curr]
    flat_indices = [
        (context[:, None] * n_labels + np.arange(n_labels)).ravel()
        for context in sequences.contexts
    ]

    def unpack(params: np.ndarray) -> Crf:
        emissions, transitions = np.split(params, [-(n_labels**2)])
        return Crf(
            emissions.reshape(len(OFFSETS), -1, n_labels),
            transitions.reshape(n_labels, n_labels),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack(params)
        scores = crf.token_scores(sequences, features)
        log_partition, marginals, expected_counts = crf.expectations(sequences, scores)
        loss = (
            log_partition
            - np.vdot(scores, one_hot)
            - np.vdot(crf.transitions, observed_counts)
        )
        errors = (marginals - one_hot).ravel()
        by_type = np.stack(
            [
                np.bincount(indices, errors, len(features) * n_labels)
                for indices in flat_indices
            ]
        )
        grad = np.append(
            features.T @ by_type.reshape(len(OFFSETS), -1, n_labels),
            expected_counts - observed_counts,
        )
        return loss + penalty / 2 * params @ params, grad + penalty * params

    n_params = (len(OFFSETS) * features.shape[1] + n_labels) * n_labels
    return unpack(minimize(objective, n_params, tolerance=1e-4).astype(np.float32))
