"""Scaled forward-backward algorithm for a hidden Markov model (HMM), vectorised over sequences.

Long sequences are split into chunks that are processed together. The product of each chunk's step
matrices propagates the exact state distribution across boundaries, so results are unaffected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from wardlake.llm.kernels.batches import Lockstep, lengths_to_offsets, chunk_by_size

PIECE_SYMBOLS = 2048
# Element limits for state-by-symbol arrays: one bounds working memory, the other fits CPU cache.
_WORKING_VALUES = 2**22
_CACHED_VALUES = 2**16


@dataclass(frozen=True)
class Hmm:
    """HMM with `transitions[state, next]` (last row: start) and `emissions[state, symbol]`."""

    transitions: np.ndarray
    emissions: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. Sequences must be non-empty."""
        totals = np.zeros(len(offsets) - 1)
        for chunks in self._pieces(symbols, offsets):
            chunk_log_probs = np.zeros(len(chunks.sequences))
            for _, _, scales in self._forward(chunks):
                chunk_log_probs[: len(scales)] += np.log(scales)
            totals += np.bincount(chunks.sequences, chunk_log_probs, len(totals))
        return totals

    def add_expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: "Hmm"
    ) -> None:
        """Accumulate expected transition and emission counts into `counts` (Baum-Welch E-step)."""
        state_transitions = self.transitions[:-1]
        for chunks in self._pieces(symbols, offsets):
            steps = list(self._forward(chunks))
            pair_sums = np.zeros(self.transitions.shape)
            backward, posteriors = chunks.after[:, :0], []
            while steps:
                evidence, forward, scales = steps.pop()
                num_continuing = backward.shape[1]
                num_active = len(scales)
                if num_continuing < num_active:
                    final_backward = chunks.after[:, num_continuing:num_active]
                    scaled_backward = (
                        final_backward
                        / np.add.accumulate(
                            final_backward * forward[:, num_continuing:]
                        )[-1]
                    )
                    backward = np.concatenate([backward, scaled_backward], axis=1)
                evidence /= scales
                evidence *= backward
                forward *= backward
                posteriors.append(forward)
                prev_forward = steps[-1][1] if steps else chunks.before
                pair_sums[: len(prev_forward)] += (
                    prev_forward[:, :num_active] @ evidence.T
                )
                backward = state_transitions @ evidence
            counts.transitions[:] += pair_sums * self.transitions
            chunks.tally(posteriors[::-1], counts.emissions)

    @cached_property
    def _by_symbol(self) -> np.ndarray:
        """Emission probabilities in symbol-major order, so each lookup reads contiguous memory."""
        return np.ascontiguousarray(self.emissions.T)

    def _emitted(self, symbols: np.ndarray) -> np.ndarray:
        return self._by_symbol.take(symbols, axis=0).T.copy()

    def _forward(self, chunks: "_Pieces") -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's emission probabilities, scaled forward values and scaling factors."""
        predicted = self.transitions.T @ chunks.before
        transitions_t = self.transitions[:-1].T.copy()
        for step in chunks.steps:
            emission_probs = self._emitted(chunks.symbols[step])
            forward = predicted[:, : emission_probs.shape[1]] * emission_probs
            scales = np.add.reduce(forward, axis=0)
            forward /= scales
            predicted = transitions_t @ forward
            yield emission_probs, forward, scales

    def _pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator["_Pieces"]:
        """Split the sequences and yield size-bounded batches of similar-length chunks."""
        num_states = len(self.emissions)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths, kind="stable")
        counts = -(-lengths[length_order] // PIECE_SYMBOLS)
        sequence_ids = np.repeat(length_order, counts)
        chunk_positions = np.arange(len(sequence_ids)) - np.repeat(
            lengths_to_offsets(counts)[:-1], counts
        )
        starts = offsets[sequence_ids] + chunk_positions * PIECE_SYMBOLS
        sizes = np.minimum(PIECE_SYMBOLS, offsets[sequence_ids + 1] - starts)

        initial_forward = np.zeros(
            (num_states + 1, len(sequence_ids)), self.emissions.dtype
        )
        initial_forward[-1], final_backward = chunk_positions == 0, np.ones_like(
            initial_forward[:-1]
        )
        split_chunks = np.flatnonzero(lengths[sequence_ids] > PIECE_SYMBOLS)
        transfer_matrices = self._spans(
            symbols,
            Lockstep.of(starts[split_chunks], sizes[split_chunks]),
            chunk_positions[split_chunks] == 0,
        )
        boundaries = np.flatnonzero(chunk_positions[split_chunks])
        for i in boundaries:
            prev_forward = (
                initial_forward[:-1, split_chunks[i - 1]]
                + initial_forward[-1, split_chunks[i - 1]]
            )
            initial_forward[:-1, split_chunks[i]] = _normalise(
                prev_forward @ transfer_matrices[i - 1]
            )
        for i in boundaries[::-1]:
            final_backward[:, split_chunks[i - 1]] = _normalise(
                transfer_matrices[i] @ final_backward[:, split_chunks[i]]
            )

        size_order = np.argsort(-sizes, kind="stable")
        for batch in chunk_by_size(sizes[size_order], _WORKING_VALUES // num_states):
            layout = Lockstep.of(starts[size_order[batch]], sizes[size_order[batch]])
            chunk_ids = size_order[batch][layout.lanes]
            packed_symbols = symbols[layout.items].astype(np.intp)
            yield _Pieces(
                sequence_ids[chunk_ids],
                layout.steps,
                packed_symbols,
                initial_forward[:, chunk_ids],
                final_backward[:, chunk_ids],
            )

    def _spans(
        self, symbols: np.ndarray, layout: Lockstep, is_first: np.ndarray
    ) -> np.ndarray:
        """Compute each chunk's transfer matrix, proportional to P(symbols, last state | previous
        state). The first chunk of a sequence uses the start distribution instead.
        """
        transitions_t = self.transitions[:-1].T.copy()
        start_probs = self.transitions[-1]
        # Axes are (last state, previous state, chunk), which keeps the longest axis innermost.
        predicted = np.where(
            is_first[layout.lanes],
            start_probs[:, None, None],
            transitions_t[:, :, None],
        )
        transfer_matrices = np.empty_like(predicted)
        packed_symbols = symbols[layout.items]
        active_counts = [*(step.stop - step.start for step in layout.steps), 0]
        for step, (num_active, num_continuing) in zip(
            layout.steps, pairwise(active_counts)
        ):
            forward = (
                predicted[..., :num_active]
                * self._emitted(packed_symbols[step])[:, None]
            )
            forward /= np.add.reduce(np.add.reduce(forward, axis=1).T.copy(), axis=1)
            transfer_matrices[..., num_continuing:num_active] = forward[
                ..., num_continuing:
            ]
            predicted = (
                transitions_t @ forward.reshape(len(transitions_t), -1)
            ).reshape(forward.shape)
        return transfer_matrices.T.copy()[np.argsort(layout.lanes)]


@dataclass(frozen=True)
class _Pieces:
    """Packed chunks, with the state distribution `before` each and backward values `after` it."""

    sequences: np.ndarray
    steps: list[slice]
    symbols: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def tally(self, values: list[np.ndarray], totals: np.ndarray) -> None:
        """Add each step's `values[state, chunk]` to `totals[state, symbol]`."""
        for block in chunk_by_size(
            [step_values.size for step_values in values], _CACHED_VALUES
        ):
            symbols = self.symbols[
                self.steps[block.start].start : self.steps[block.stop - 1].stop
            ]
            for state_totals, increments in zip(
                totals, np.concatenate(values[block], 1, dtype=totals.dtype)
            ):
                np.add.at(state_totals, symbols, increments)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum()
