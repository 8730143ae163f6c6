"""A hidden Markov model over integer symbols, using Rabiner's scaled forward-backward algorithm on batches of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wardgate.llm.hashing import parent_indices, concat_ranges

# Added to every expected start and transition count so that no path has zero probability.
_PSEUDO_COUNT = 0.1
# Small enough for a batch of posteriors to stay in the CPU cache while they are accumulated per state.
_SYMBOL_BATCH_SIZE = 2**12


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Pack concatenated sequences into time-major order, longest sequence first.

    Returns the packed symbols, the packed index of each input symbol, and the bounds of each time step.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
    packed_indices = offsets[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
    packed = np.empty(len(symbols), np.intp)
    packed[packed_indices] = symbols
    return packed, packed_indices, list(pairwise(offsets.tolist()))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM with probabilities ``start[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, weights: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Create a model with high self-transition probabilities and randomly perturbed ``weights`` as emissions."""
        emissions = weights[:, None] * np.random.default_rng(seed).lognormal(
            0, 1, (len(weights), n_states)
        )
        transitions = 0.95 * np.eye(n_states) + 0.05 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.start.size + self.transitions.size + self.emissions.size

    def _parts(self, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(counts.reshape(-1, len(self.start)), [1, 1 + len(self.start)])

    def _forward(
        self, symbols: np.ndarray, steps: list[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state distribution after each symbol, and each symbol's probability given the preceding ones."""
        # An array that inherits its dtype from an unpickled model would trigger the slow path of np.add.at.
        alpha = np.empty((len(symbols), len(self.start)))
        scale = np.empty(len(symbols))
        predicted = self.start[None]
        ones = np.ones(self.transitions.shape)
        for low, high in steps:
            step_alpha = alpha[low:high]
            np.multiply(
                self.emissions.take(symbols[low:high], axis=0),
                predicted[: high - low],
                out=step_alpha,
            )
            row_sums = np.dot(step_alpha, ones)
            step_alpha /= row_sums
            scale[low:high] = row_sums[:, 0]
            predicted = np.dot(step_alpha, self.transitions)
        return alpha, scale

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each non-empty sequence, marginalised over all state paths."""
        symbols, packed_indices, steps = _pack_sequences(symbols, lengths)
        return np.bincount(
            parent_indices(lengths),
            np.log10(self._forward(symbols, steps)[1])[packed_indices],
        )

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Run the Baum-Welch E-step on non-empty sequences, adding their expected counts to ``counts`` in place."""
        start_counts, transition_counts, emission_counts = self._parts(counts)
        symbols, _, steps = _pack_sequences(symbols, lengths)
        posterior, scale = self._forward(symbols, steps)
        beta = np.ones((len(lengths), len(self.start)))
        transition_sums = np.zeros_like(self.transitions)
        for (low, high), (prev_low, _) in pairwise(reversed(steps)):
            step_beta = beta[: high - low]
            weighted_beta = self.emissions.take(symbols[low:high], axis=0)
            weighted_beta *= step_beta
            weighted_beta /= scale[low:high, None]
            transition_sums += np.dot(
                posterior[prev_low : prev_low + high - low].T, weighted_beta
            )
            posterior[low:high] *= step_beta
            np.dot(weighted_beta, self.transitions.T, out=step_beta)
        posterior[: len(lengths)] *= beta
        start_counts += posterior[: len(lengths)].sum(axis=0)
        transition_counts += transition_sums * self.transitions
        for low in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            batch = slice(low, low + _SYMBOL_BATCH_SIZE)
            for state in range(len(self.start)):
                np.add.at(
                    emission_counts[:, state], symbols[batch], posterior[batch, state]
                )

    def reestimated(
        self, counts: np.ndarray, smoothing: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, splitting each symbol's ``smoothing`` count across states in proportion to their occupancy."""
        starts, transitions, emissions = self._parts(counts)
        starts = starts[0] + _PSEUDO_COUNT
        transitions = transitions + _PSEUDO_COUNT
        occupancy = emissions.sum(axis=0) + _PSEUDO_COUNT
        emissions = emissions + np.outer(smoothing, occupancy / occupancy.sum())
        return HiddenMarkovModel(
            starts / starts.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )
