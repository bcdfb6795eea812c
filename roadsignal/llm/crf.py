"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Features are given as an array with one row per template and one column per token, holding the index of
the active feature. ``offsets`` split the tokens into sequences, and operations are vectorized across them.
Each sequence is treated as if padded with an outside token at both ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roadsignal.llm import arrays

OUTSIDE, BEGIN, INSIDE = range(3)

_FORBIDDEN_SCORE = -1e4


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every sequence, then the second, and so on."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:n] + step for step, n in enumerate(n_active.tolist())]


def _is_last(offsets: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(1, offsets[-1] + 1), offsets)


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` indexed by [feature, tag] and ``transitions`` indexed by [from_tag, to_tag]."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        emissions = np.zeros((features.shape[1], 3), self.weights.dtype)
        for template in features:
            emissions += self.weights.take(template, axis=0)
        return emissions

    def viterbi(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tags on the highest-scoring path for each sequence."""
        timesteps = _indices_by_timestep(offsets)
        path_scores = scores.astype(float)
        for step, indices in enumerate(timesteps):
            incoming_scores = (
                path_scores[indices - 1, :, None] + self.transitions
            ).max(axis=1)
            path_scores[indices] += (
                incoming_scores if step else self.transitions[OUTSIDE]
            )
        tags = np.full(len(scores) + 1, OUTSIDE, np.int8)
        is_last = _is_last(offsets)
        for indices in reversed(timesteps):
            next_tags = np.where(is_last[indices], OUTSIDE, tags[indices + 1])
            tags[indices] = (
                path_scores[indices] + self.transitions.T[next_tags]
            ).argmax(axis=1)
        return tags[:-1]

    def best_tags(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the same tags as ``viterbi``, with pruning that keeps long, mostly outside sequences fast.

        A span on the best path scores at least as well as tagging its tokens as outside. So a token must be
        outside if no span containing it has a positive upper bound on that gain, and sequences are split there.
        """
        relative = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        gains = (
            np.maximum(
                *(scores[:, tag] + relative[:, tag].max() for tag in (BEGIN, INSIDE))
            )
            - scores[:, OUTSIDE]
        )
        cum_gains = np.append(0, np.cumsum(gains, dtype=float))
        max_span_gain = (
            np.maximum.accumulate(cum_gains[::-1])[::-1][1:]
            - np.minimum.accumulate(cum_gains)[:-1]
        )
        candidates = np.flatnonzero(
            max_span_gain + relative[BEGIN:, OUTSIDE].max() > -0.01
        )
        segment_ids = (
            candidates
            - np.arange(len(candidates))
            + np.searchsorted(offsets, candidates, "right")
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = self.viterbi(
            scores[candidates], arrays.run_offsets(segment_ids)
        )
        return tags

    def expectations(
        self, scores: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        timesteps = _indices_by_timestep(offsets)
        is_last = _is_last(offsets)
        exp_trans = np.exp(self.transitions)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
        boundary = np.eye(3)[OUTSIDE]
        forward = np.tile(boundary, (len(scores) + 1, 1))
        backward = np.tile(boundary, (len(scores) + 1, 1))
        for indices in timesteps:
            message = forward[indices] @ exp_trans * exp_scores[indices]
            has_next = ~is_last[indices]
            forward[indices[has_next] + 1] = (
                message / message.sum(axis=1, keepdims=True)
            )[has_next]
        for indices in reversed(timesteps):
            message = (
                np.where(is_last[indices, None], boundary, backward[indices + 1])
                @ exp_trans.T
                * exp_scores[indices]
            )
            backward[indices] = message / message.sum(axis=1, keepdims=True)
        joint = forward[:-1] @ exp_trans * backward[:-1]
        normalizer = joint.sum(axis=1, keepdims=True)
        counts = exp_trans * (forward[:-1].T @ (backward[:-1] / normalizer))
        counts[:, OUTSIDE] += (joint / normalizer)[is_last].sum(axis=0)
        return joint / normalizer, counts


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    epochs: int = 6,
    batch_size: int = 256,
    learning_rate: float = 0.5,
    seed: int = 42,
) -> Crf:
    """Maximize the conditional likelihood of ``tags`` with mini-batch AdaGrad. Spans must start with ``BEGIN``."""
    model = Crf(np.zeros((n_features, 3), np.float32), np.zeros((3, 3)))
    model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    # Initializing the squared-gradient accumulators to 1 keeps the weights of rare features small.
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones((3, 3))
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for seq_ids in np.array_split(
            rng.permutation(len(lengths)), len(lengths) // batch_size + 1
        ):
            indices = arrays.concat_ranges(offsets[seq_ids], lengths[seq_ids])
            bounds = arrays.lengths_to_offsets(lengths[seq_ids])
            batch, labels, is_last = (
                features[:, indices],
                tags[indices],
                _is_last(bounds),
            )
            errors, transition_gradient = model.expectations(
                model.scores(batch), bounds
            )
            errors[np.arange(len(labels)), labels] -= 1
            np.subtract.at(
                transition_gradient,
                (np.roll(np.where(is_last, OUTSIDE, labels), 1), labels),
                1,
            )
            np.subtract.at(transition_gradient, (labels[is_last], OUTSIDE), 1)

            active = np.flatnonzero(np.bincount(batch.ravel()))
            gradient = np.stack(
                [
                    np.bincount(batch.ravel(), np.tile(e, len(batch)))[active]
                    for e in errors.T
                ],
                axis=1,
            )
            weight_accumulator[active] += gradient**2
            model.weights[active] -= (
                learning_rate * gradient / np.sqrt(weight_accumulator[active])
            )
            transition_accumulator += transition_gradient**2
            model.transitions[:] -= (
                learning_rate * transition_gradient / np.sqrt(transition_accumulator)
            )
    return model
