"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015).

Tag 0 means outside any span. Arrays keep the windows on their last axis, so that each step of the
recurrence is a few operations on long contiguous rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillsight.llm.adam import Adam
from tillsight.llm.arrays import group_start_mask, counts_to_offsets, concat_ranges

# Symbols are ASCII codes. NUL is used for padding, and all non-ASCII characters map to DEL.
N_SYMBOLS = 128
CORE, MARGIN = 256, 32
INFERENCE_BATCH_WINDOWS = 512
TRAIN_BATCH_WINDOWS = 64
LEARNING_RATE, MAX_GRADIENT_NORM = 0.03, 5.0
MAX_TRANSITION = 1.5


def encode_symbols(text: str) -> np.ndarray:
    """Encode a text as one symbol per code point."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), N_SYMBOLS - 1
    ).astype(np.uint8)


class Tagger(NamedTuple):
    """A BiLSTM-CRF model. ``gates`` and ``outputs`` hold the forward weights and then the backward weights.

    A direction's weights map (hidden state, embedding, 1) to the input, forget and output gates and the cell candidate.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[tuple[int, int, int, int]]:
        """Return ``(text_idx, tag, start, end)`` for every run of a nonzero tag on each text's Viterbi path.

        The LSTM reads overlapping windows. Each character takes its scores from the window that has it in
        its core, with context on both sides, and a single Viterbi path is decoded across the windows.
        """
        lengths = np.array([len(text) for text in texts])
        n_windows = lengths // CORE + 1
        padded = (
            "\0" * MARGIN + text.ljust(count * CORE + MARGIN, "\0")
            for text, count in zip(texts, n_windows)
        )
        window_starts = CORE * np.arange(n_windows.sum()) + 2 * MARGIN * np.repeat(
            np.arange(len(texts)), n_windows
        )
        windows = sliding_window_view(
            encode_symbols("".join(padded)), CORE + 2 * MARGIN
        )

        batch_starts = range(0, len(window_starts), INFERENCE_BATCH_WINDOWS)
        candidates = [
            self._doubtful(windows[window_starts[i : i + INFERENCE_BATCH_WINDOWS]], i)
            for i in batch_starts
        ]
        positions, scores = (np.concatenate(column) for column in zip(*candidates))
        offsets = counts_to_offsets(n_windows) * CORE
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        positions, scores, text_idx = (
            column[positions - offsets[text_idx] < lengths[text_idx]]
            for column in (positions, scores, text_idx)
        )
        is_segment_start = group_start_mask(positions - np.arange(len(positions)))
        tags = viterbi(scores, np.flatnonzero(is_segment_start), self.transitions)

        runs = np.flatnonzero(is_segment_start | group_start_mask(tags))
        starts = positions[runs] - offsets[text_idx[runs]]
        spans = np.column_stack(
            [
                text_idx[runs],
                tags[runs],
                starts,
                starts + np.diff(runs, append=len(tags)),
            ]
        )
        return list(map(tuple, spans[tags[runs] > 0].tolist()))

    def _doubtful(
        self, windows: np.ndarray, window_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the core positions that may be inside a span, with their emission scores.

        Where tag 0 leads by more than the maximum gain from transitions, every best path takes it. Pruning
        those positions splits a text into short segments without changing its Viterbi path.
        """
        scores = self.scores(np.ascontiguousarray(windows.T))[MARGIN:-MARGIN]
        max_gain = (self.transitions - self.transitions[:, :1]).max(0) + (
            self.transitions - self.transitions[0]
        ).max(1)
        window, step = np.nonzero(
            ((scores[:, 1:] + max_gain[1:, None]).max(1) >= scores[:, 0]).T
        )
        return (window_offset + window) * CORE + step, scores[step, :, window]

    def scores(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Map (step, window) symbols to (step, tag, window) emission scores. ``cache`` saves values for backprop."""
        (n_steps, n_windows), hidden_size = symbols.shape, self.outputs.shape[2]
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so one tanh call activates all four gates.
        gates = self.gates * np.repeat([0.5, 0.5, 0.5, 1], hidden_size)[:, None].astype(
            self.gates.dtype
        )
        inputs = np.ones((2, gates.shape[2], n_windows), gates.dtype)
        hidden = inputs[:, :hidden_size]
        cell = np.zeros((2, hidden_size, n_windows), gates.dtype)
        hidden[:] = 0
        scores = np.empty((n_steps, 2, len(self.biases), n_windows), gates.dtype)
        for step in range(n_steps):
            for direction, position in enumerate([step, -1 - step]):
                self.embeddings.take(
                    symbols[position], 1, inputs[direction, hidden_size:-1], "clip"
                )
            activations = gates @ inputs
            np.tanh(activations, activations)
            activations[:, : 3 * hidden_size] *= 0.5
            activations[:, : 3 * hidden_size] += 0.5
            in_gate, forget_gate, out_gate, candidate = activations.reshape(
                2, 4, hidden_size, n_windows
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append(
                    (
                        inputs.copy(),
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
            np.multiply(out_gate, tanh_cell, hidden)
            np.matmul(self.outputs, hidden, scores[step])
        return scores[:, 0] + scores[::-1, 1] + self.biases[:, None]

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the tags' mean negative log-likelihood for each model parameter, in field order."""
        cache, hidden_size = [], self.outputs.shape[2]
        d_scores, d_transitions = _crf_gradients(
            self.scores(symbols, cache), tags, self.transitions
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], 1)
        d_gates = np.zeros_like(self.gates)
        d_outputs = np.zeros_like(self.outputs)
        d_hidden, d_cell, d_embedded = 0, 0, []
        for step in reversed(range(len(cache))):
            inputs, in_gate, forget_gate, out_gate, candidate, prev_cell, tanh_cell = (
                cache[step]
            )
            d_outputs += d_direction_scores[step] @ (out_gate * tanh_cell).mT
            d_hidden = d_hidden + self.outputs.mT @ d_direction_scores[step]
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell * tanh_cell)
            sigmoids = [
                (d_cell * candidate, in_gate),
                (d_cell * prev_cell, forget_gate),
                (d_hidden * tanh_cell, out_gate),
            ]
            d_candidate = d_cell * in_gate * (1 - candidate * candidate)
            d_preactivations = np.hstack(
                [
                    *(d_gate * gate * (1 - gate) for d_gate, gate in sigmoids),
                    d_candidate,
                ]
            )
            d_gates += d_preactivations @ inputs.mT
            d_inputs = self.gates.mT @ d_preactivations
            d_hidden = d_inputs[:, :hidden_size]
            d_cell = d_cell * forget_gate
            d_embedded.append(d_inputs[:, hidden_size:-1])
        input_symbols = np.stack([symbols[::-1], symbols], 1).ravel()
        d_embedded_by_dim = np.moveaxis(np.stack(d_embedded), 2, 0)
        d_embeddings = [
            np.bincount(input_symbols, gradient.ravel(), N_SYMBOLS)
            for gradient in d_embedded_by_dim
        ]
        return [
            np.stack(d_embeddings),
            d_gates,
            d_outputs,
            d_scores.sum((0, 2)),
            d_transitions,
        ]

    @classmethod
    def train(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        n_tags: int,
        hidden_size: int,
        embedding_dim: int,
        steps: int,
        seed: int,
    ) -> Tagger:
        """Fit a model to windows of symbols and their tags, one window per row."""
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (embedding_dim, N_SYMBOLS))
        # Digits get similar initial embeddings, as do letters, so the model generalises within each class.
        char_classes = [
            ord("0" if char.isdigit() else "a" if char.isalpha() else char)
            for char in map(chr, range(127))
        ]
        embeddings += rng.normal(0, 1, embeddings.shape)[:, [*char_classes, ord("a")]]
        gates = rng.normal(
            0, 0.3, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        )
        gates[:, hidden_size : 2 * hidden_size, -1] = 2
        params = [
            embeddings,
            gates,
            rng.normal(0, 0.3, (2, n_tags, hidden_size)),
            np.zeros(n_tags),
            np.eye(n_tags),
        ]
        model = cls(*(param.astype(np.float32) for param in params))
        optimiser = Adam(model, LEARNING_RATE, steps)
        for batch in rng.integers(len(symbols), size=(steps, TRAIN_BATCH_WINDOWS)):
            gradients = model.gradients(symbols[batch].T, tags[batch].T)
            norm = sum(np.square(gradient).sum() for gradient in gradients) ** 0.5
            optimiser.step(
                [gradient / max(1, norm / MAX_GRADIENT_NORM) for gradient in gradients]
            )
            model.transitions.clip(-MAX_TRANSITION, MAX_TRANSITION, model.transitions)
        return model


def viterbi(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for consecutive segments of scores, assuming tag 0 before and after each segment."""
    lengths = np.diff(starts, append=len(scores))
    steps = concat_ranges(np.zeros_like(starts), lengths)
    _, *positions_by_step = np.split(
        np.argsort(steps), np.cumsum(np.bincount(steps))[:-1]
    )
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    tags = np.zeros(len(scores), np.int64)
    best_scores[starts] += transitions[0]
    for positions in positions_by_step:
        path_scores = best_scores[positions - 1][:, :, None] + transitions
        backpointers[positions] = path_scores.argmax(1)
        best_scores[positions] += path_scores.max(1)
    tags[starts + lengths - 1] = (
        best_scores[starts + lengths - 1] + transitions[:, 0]
    ).argmax(1)
    for positions in reversed(positions_by_step):
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def _crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts with the scaled forward-backward algorithm."""
    n_steps, n_tags, n_windows = scores.shape
    exp_scores = np.exp(scores - scores.max(1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    for step in range(1, n_steps):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        alpha[step] /= alpha[step].sum(0)
        beta[-1 - step] = exp_transitions @ (beta[-step] * exp_scores[-step])
        beta[-1 - step] /= beta[-1 - step].sum(0)
    unary = alpha * beta
    pairwise = (
        alpha[:-1, :, None]
        * exp_transitions[:, :, None]
        * (beta * exp_scores)[1:, None]
    )
    observed = (tags[:, None] == np.arange(n_tags)[:, None]).astype(scores.dtype)
    d_transitions = (pairwise / pairwise.sum((1, 2), keepdims=True)).sum((0, 3)) - (
        observed[:-1] @ observed[1:].mT
    ).sum(0)
    return (
        unary / unary.sum(1, keepdims=True) - observed
    ) / n_windows, d_transitions / n_windows
