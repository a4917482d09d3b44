"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO span tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstream.llm.descent import optimize_with_adam
from tillstream.llm.texts import counts_to_offsets, positions_in_group

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_BATCH_SIZE = 192
_LEARNING_RATE = 0.1
_REGULARIZATION = 2e-4


@dataclass(frozen=True)
class CrfTagger:
    """A CRF with an emission weight per feature and tag, and a transition weight per pair of tags.

    Every sequence is implicitly padded with an ``OUTSIDE`` token at both ends. ``features`` holds feature ids,
    with one row per template and one column per token; ``offsets`` splits the tokens into sequences.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        tags: np.ndarray,
        feature_count: int,
        steps: int,
        seed: int,
    ) -> CrfTagger:
        """Fit a tagger by maximizing the conditional likelihood of ``tags`` with L2 regularization."""
        tagger = cls(
            np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        )
        rng = np.random.default_rng(seed)
        lengths = np.diff(offsets)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = rng.choice(np.flatnonzero(lengths), _BATCH_SIZE)
            tokens = np.repeat(offsets[batch], lengths[batch]) + positions_in_group(
                lengths[batch]
            )
            grads = tagger.gradients(
                features[:, tokens], counts_to_offsets(lengths[batch]), tags[tokens]
            )
            return [
                grad / len(batch) + _REGULARIZATION * param
                for grad, param in zip(grads, tagger.parameters())
            ]

        optimize_with_adam(
            tagger.parameters(), compute_batch_gradients, steps, _LEARNING_RATE
        )
        return tagger

    def parameters(self) -> tuple[np.ndarray, np.ndarray]:
        return self.weights, self.transitions

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = np.zeros((features.shape[1], len(TAGS)))
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed counts with batched forward-backward. Sequences must be non-empty."""
        scores = self.scores(features)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        lengths = np.diff(offsets)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        one_hot = np.eye(len(TAGS))
        forward = np.empty_like(exp_scores)
        backward = np.empty_like(exp_scores)
        forward[first_idx], backward[last_idx] = (
            one_hot[OUTSIDE],
            exp_transitions[:, OUTSIDE],
        )
        for step in range(1, lengths.max()):
            fwd_idx = first_idx[lengths > step] + step
            bwd_idx = last_idx[lengths > step] - step
            forward[fwd_idx] = _normalize_rows(
                forward[fwd_idx - 1] @ exp_transitions * exp_scores[fwd_idx - 1]
            )
            backward[bwd_idx] = _normalize_rows(
                (backward[bwd_idx + 1] * exp_scores[bwd_idx + 1]) @ exp_transitions.T
            )

        scaled_backward = (
            exp_scores
            * backward
            / (forward @ exp_transitions * exp_scores * backward).sum(
                axis=1, keepdims=True
            )
        )
        errors = forward @ exp_transitions * scaled_backward - one_hot[tags]
        prev_tags = np.roll(tags, 1)
        prev_tags[first_idx] = OUTSIDE
        transition_grads = (
            forward.T @ scaled_backward * exp_transitions
            - one_hot[prev_tags].T @ one_hot[tags]
        )
        transition_grads[:, OUTSIDE] += errors[last_idx].sum(axis=0)
        weight_grads = [
            np.bincount(
                features.ravel(), np.tile(tag_errors, len(features)), len(self.weights)
            )
            for tag_errors in errors.T
        ]
        return np.column_stack(weight_grads), transition_grads

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence using Viterbi decoding.

        If a token's ``OUTSIDE`` score leads by more than any two transitions can offset, it is ``OUTSIDE`` on every
        optimal path. These tokens split the sequences into short segments, which are decoded as one batch.
        """
        scores = self.scores(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        max_span_score = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        candidates = np.flatnonzero(max_span_score >= scores[:, OUTSIDE])
        segment_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        )
        tags = np.full(len(scores), OUTSIDE)
        tags[candidates] = _viterbi(
            scores[candidates], transitions, np.append(segment_starts, len(candidates))
        )
        return tags


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, int)
    best_scores[first_idx] += transitions[OUTSIDE]
    steps, tokens, ends = [], first_idx, last_idx
    while (is_active := tokens < ends).any():
        tokens = tokens[is_active] + 1
        ends = ends[is_active]
        path_scores = best_scores[tokens - 1, :, None] + transitions
        best_scores[tokens] += path_scores.max(axis=1)
        backpointers[tokens] = path_scores.argmax(axis=1)
        steps.append(tokens)

    tags = np.empty(len(scores), int)
    tags[last_idx] = (best_scores[last_idx] + transitions[:, OUTSIDE]).argmax(axis=1)
    for tokens in reversed(steps):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
