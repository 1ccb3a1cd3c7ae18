"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a
hidden layer. The hidden activations are averaged over all chunks to produce a single probability.
Pooling per chunk captures local diversity and makes the score independent of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 96
KERNEL_WIDTH = 3
NUM_FILTERS = 64
HIDDEN_SIZE = 24

_PAD_BYTE = 0xFF  # never occurs in valid UTF-8
_CHUNKS_PER_BATCH = 24
_TEXTS_PER_STEP = 96
_CHUNKS_PER_TEXT = 2
# A low learning rate and training noise on their activations keep the filters from overfitting.
_FILTER_RATE, _LAYER_RATE = 0.001, 0.01
_NOISE = 0.3
_WEIGHT_DECAY = 0.02


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks that cover every ``KERNEL_WIDTH``-byte window.

    The last chunk is aligned to the end of the text.
    """
    data = np.frombuffer(text.ljust(CHUNK_BYTES, bytes([_PAD_BYTE])), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - KERNEL_WIDTH + 1), last_start
    )
    return sliding_window_view(data, CHUNK_BYTES)[starts]


@dataclass
class ByteNetwork:
    """Byte-level CNN. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network that predicts 0.5 for every text, with pooled activations near 0."""
        return cls(
            filters=rng.normal(-0.37, 0.3, (KERNEL_WIDTH, 256, NUM_FILTERS)).astype(
                np.float32
            ),
            hidden=rng.normal(
                0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_SIZE)
            ).astype(np.float32),
            hidden_bias=np.zeros(HIDDEN_SIZE, np.float32),
            output=np.zeros(HIDDEN_SIZE, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def probability(self, text: bytes) -> float:
        """Predict the probability of label 1 using all chunks of the text."""
        chunks = split_into_chunks(text)
        hidden_sum = np.zeros(HIDDEN_SIZE)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            pooled = self._responses(chunks[start : start + _CHUNKS_PER_BATCH]).max(
                axis=0
            )
            hidden_sum += self._hidden(pooled).sum(axis=0)
        return float(
            _sigmoid(hidden_sum / len(chunks) @ self.output + self.output_bias[0])
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, noise: np.ndarray | float = 0.0
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each parameter.

        ``chunks`` has shape (texts, chunks per text, bytes).
        """
        batch_size, chunks_per_text, _ = chunks.shape
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self._responses(flat_chunks)
        max_indices = activations.argmax(axis=0)
        pooled = activations.max(axis=0) + noise
        hidden = self._hidden(pooled)
        mean_hidden = hidden.reshape(batch_size, chunks_per_text, HIDDEN_SIZE).mean(
            axis=1
        )
        grad_logits = (
            _sigmoid(mean_hidden @ self.output + self.output_bias) - labels
        ) / batch_size

        grad_hidden = np.outer(
            np.repeat(grad_logits / chunks_per_text, chunks_per_text), self.output
        ) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset in range(KERNEL_WIDTH):
            input_bytes = np.take_along_axis(
                flat_chunks, max_indices + offset, axis=1
            ).astype(np.intp)
            weight_indices = (
                input_bytes * NUM_FILTERS + np.arange(NUM_FILTERS)
            ).ravel()
            grad_filters[offset] = np.bincount(
                weight_indices, grad_pooled, 256 * NUM_FILTERS
            ).reshape(256, NUM_FILTERS)
        output_grads = [mean_hidden.T @ grad_logits, grad_logits.sum(keepdims=True)]
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *output_grads,
        ]

    def parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations with shape (windows, chunks, filters).

        A convolution over one-hot encoded bytes reduces to a sum of table lookups.
        """
        num_windows = CHUNK_BYTES - KERNEL_WIDTH + 1
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        activations = self.filters[0].take(bytes_by_position[:num_windows], axis=0)
        for offset in range(1, KERNEL_WIDTH):
            activations += self.filters[offset].take(
                bytes_by_position[offset : offset + num_windows], axis=0
            )
        return activations

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


class TrainingSamples(NamedTuple):
    """Example indices per step (``examples``) and their chunk positions in [0, 1) (``places``)."""

    examples: np.ndarray
    places: np.ndarray


def draw_training_samples(
    labels: Sequence[int], num_steps: int, seed: int
) -> TrainingSamples:
    """Sample a class-balanced batch for each step. Return no batches if either class is missing."""
    rng = np.random.default_rng([seed, 1])
    class_indices = [np.flatnonzero(np.asarray(labels) == label) for label in (0, 1)]
    shape = (num_steps if all(map(len, class_indices)) else 0, _TEXTS_PER_STEP // 2)
    examples = np.hstack([rng.choice(indices, shape) for indices in class_indices])
    return TrainingSamples(examples, rng.random((*examples.shape, _CHUNKS_PER_TEXT)))


def select_chunks(text: bytes, positions: np.ndarray) -> np.ndarray:
    chunks = split_into_chunks(text)
    return chunks[(positions * len(chunks)).astype(np.intp)]


def train(
    samples: TrainingSamples, chunks: np.ndarray, labels: Sequence[int], seed: int
) -> ByteNetwork:
    """Train a network with Adam on ``chunks``, which holds one chunk per sampled position."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    targets = np.asarray(labels, np.float32)
    parameters = network.parameters()
    num_steps = len(chunks)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step, (examples, batch) in enumerate(zip(samples.examples, chunks), start=1):
        noise = rng.normal(0, _NOISE, (_TEXTS_PER_STEP * _CHUNKS_PER_TEXT, NUM_FILTERS))
        gradients = network.gradients(batch, targets[examples], noise)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            learning_rate = _FILTER_RATE if param is network.filters else _LAYER_RATE
            param -= (
                learning_rate
                * (1 - step / (num_steps + 1))
                * (update + _WEIGHT_DECAY * param)
            )
    # Batches were class-balanced, so restore the class prior by adding its log-odds to the bias.
    network.output_bias += np.log(
        (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    )
    return network


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
