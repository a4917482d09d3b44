"""A convolutional neural network for classifying byte windows (based on Kim, 2014)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.descent import optimize_with_adam

_CHANNELS = 8
_WINDOWS_IN_CACHE = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    """A CNN with byte embeddings, filters of several widths, global max pooling, ReLU and a softmax layer.

    All filters share one weight matrix, with narrower ones zero-padded, so a single matrix multiplication applies them.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        filter_widths: Sequence[int],
        filters_per_width: int,
        seed: int,
    ) -> ByteCNN:
        rng = np.random.default_rng(seed)
        fan_in = _CHANNELS * np.repeat(filter_widths, filters_per_width)[:, None]
        filter_mask = np.arange(fan_in.max()) < fan_in
        initial_params = (
            rng.normal(size=(256, _CHANNELS)) / 2,
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(filter_mask)),
            rng.normal(size=(len(filter_mask), num_classes)) / len(filter_mask),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in initial_params))

    def parameters(self) -> tuple[np.ndarray, ...]:
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def fit(
        self, sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Minimize cross-entropy loss on the (windows, labels) mini-batches returned by ``sample_batch``."""
        optimize_with_adam(
            self.parameters(),
            lambda: self.gradients(*sample_batch()),
            steps,
            _LEARNING_RATE,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filters)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            rows = slice(start, start + _WINDOWS_IN_CACHE)
            pooled[rows] = (self.filters @ self._patches(windows[rows])).max(axis=0).T
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the :meth:`parameters`."""
        patches = self._patches(windows)
        feature_maps = self.filters @ patches
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, probs = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0].T
        )

        grad_logits = (probs - np.eye(probs.shape[1], dtype=probs.dtype)[labels]) / len(
            labels
        )
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_feature_maps, max_indices, grad_pooled.T[None], axis=0)
        grad_filters = (grad_feature_maps @ patches.transpose(0, 2, 1)).sum(axis=0) * (
            self.filters != 0
        )

        grad_patches = (self.filters.T @ grad_feature_maps).reshape(
            len(patches), -1, _CHANNELS, len(windows)
        )
        grad_input = np.zeros((_CHANNELS, windows.shape[1], len(windows)))
        for offset in range(grad_patches.shape[1]):
            grad_input[:, offset : offset + len(patches)] += grad_patches[
                :, offset
            ].transpose(1, 0, 2)
        grad_embedding = np.column_stack(
            [
                np.bincount(windows.T.ravel(), grad_channel.ravel(), 256)
                for grad_channel in grad_input
            ]
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedded patches with shape (position, filter input, window). Overlapping patches share memory."""
        embedded = (
            self.embedding.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        return sliding_window_view(embedded, self.filters.shape[1], axis=0)[
            ::_CHANNELS
        ].transpose(0, 2, 1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
