"""A byte-level convolutional text classifier, implemented in NumPy.

bytes -> overlapping chunks -> embeddings -> convolution -> max pooling per chunk -> hidden layer
      -> mean pooling over chunks -> probability

The filters are too narrow to detect repetition, so bytes that repeat recent content are encoded
as a special 257th symbol.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES, OVERLAP_BYTES = 128, 8
FILTER_BYTES, FILTERS = 4, 32

_REPEATED, _SYMBOLS = 256, 257
_REPEAT_DISTANCE = 24
_EMBEDDING, _HIDDEN = 6, 16
_CHUNKS_PER_BATCH = 64
_BATCH_TEXTS, _TRAINING_CHUNKS = 32, 8
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99


def split_into_chunks(text: str) -> np.ndarray:
    """Split text into overlapping byte chunks, one per row. Short text is tiled to fill a chunk."""
    symbols = _encode_symbols(text.encode() + b"\n")
    if len(symbols) < CHUNK_BYTES:
        symbols = np.resize(symbols, CHUNK_BYTES)
    last_start = len(symbols) - CHUNK_BYTES
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start
    )
    return sliding_window_view(symbols, CHUNK_BYTES)[starts]


def _encode_symbols(content: bytes) -> np.ndarray:
    """Encode bytes as symbols, using ``_REPEATED`` where a recently seen 8-gram starts again."""
    symbols = np.frombuffer(content, np.uint8).astype(np.int16)
    ngrams = np.ndarray(max(0, len(content) - 7), np.uint64, content, strides=1).copy()
    is_repeat = np.zeros(len(ngrams), bool)
    # Checking the upper half of the range is enough: every shorter period has a multiple in it.
    for distance in range(_REPEAT_DISTANCE // 2, _REPEAT_DISTANCE):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    symbols[: len(ngrams)][is_repeat] = _REPEATED
    return symbols


@dataclass
class ByteNetwork:
    """The weights of the network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Return a newly initialised network, which predicts 0.5 for every text."""

        def init_weights(input_dim: int, output_dim: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (input_dim, output_dim)).astype(np.float32)

        return cls(
            embedding=init_weights(_SYMBOLS, _EMBEDDING, 0.5),
            filters=init_weights(FILTER_BYTES * _EMBEDDING, FILTERS, 0.2),
            hidden=init_weights(FILTERS, _HIDDEN, 0.1),
            hidden_bias=np.zeros(_HIDDEN, np.float32),
            output=np.zeros(_HIDDEN, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, int]], steps: int, seed: int = 0
    ) -> "ByteNetwork":
        """Minimise cross-entropy with Adam. Each step samples texts, then random chunks of each."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if not examples:
            return network
        chunks_by_text = [split_into_chunks(text) for text, _ in examples]
        all_chunks = np.concatenate(chunks_by_text)
        chunk_counts = np.array([*map(len, chunks_by_text)])
        offsets = chunk_counts.cumsum() - chunk_counts
        labels = np.array([label for _, label in examples], np.float32)
        weights = list(vars(network).values())
        means = [*map(np.zeros_like, weights)]
        variances = [*map(np.zeros_like, weights)]
        for step in range(1, steps + 1):
            text_indices = rng.integers(len(examples), size=(_BATCH_TEXTS, 1))
            chunk_indices = rng.integers(
                chunk_counts[text_indices], size=(_BATCH_TEXTS, _TRAINING_CHUNKS)
            )
            grads = vars(
                network.gradient(
                    all_chunks[offsets[text_indices] + chunk_indices],
                    labels[text_indices[:, 0]],
                )
            )
            bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (
                1 - _MOMENTUM**step
            )
            step_size = (
                _LEARNING_RATE * bias_correction * min(1, 2 * (1 - step / (steps + 1)))
            )
            for weight, grad, mean, variance in zip(
                weights, grads.values(), means, variances
            ):
                mean += (1 - _MOMENTUM) * (grad - mean)
                variance += (1 - _VARIANCE_MOMENTUM) * (grad**2 - variance)
                weight -= step_size * mean / (np.sqrt(variance) + 1e-8)
        return network

    def probability(self, text: str) -> float:
        """Return the probability of label 1, using all chunks of the text."""
        chunks = split_into_chunks(text)
        total = sum(
            self._activate(pooled).sum(axis=0) for pooled in self._pooled(chunks)
        )
        return float(
            _sigmoid(
                total / len(chunks) @ self.output + self.output_bias[0].astype(float)
            )
        )

    def gradient(self, batch: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean loss over a batch of shape (texts, chunks, bytes)."""
        batch_size, chunks_per_text, _ = batch.shape
        chunks = batch.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        feature_maps = self._responses(windows)
        max_positions = feature_maps.argmax(axis=0)
        chunk_indices = np.arange(len(chunks))[:, None]
        pooled = feature_maps.max(axis=0)
        activations = self._activate(pooled)
        mean_activations = activations.reshape(batch_size, chunks_per_text, -1).mean(
            axis=1
        )

        grad_logits = (
            _sigmoid(mean_activations @ self.output + self.output_bias) - labels
        ) / batch_size
        grad_hidden = np.outer(
            grad_logits.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (1 - activations**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling backpropagates only through each filter's argmax window.
        argmax_symbols = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_indices, max_positions
        ].ravel()
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        return ByteNetwork(
            embedding=np.array(
                [
                    np.bincount(argmax_symbols, column, _SYMBOLS)
                    for column in grad_embedded.T
                ]
            ).T,
            filters=np.einsum(
                "rfi,rf->if", windows[max_positions, chunk_indices], grad_pooled
            ),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=mean_activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _pooled(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            yield self._responses(
                self._windows(chunks[start : start + _CHUNKS_PER_BATCH])
            ).max(axis=0)

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return filter-width sliding windows of byte embeddings, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)
        return np.ascontiguousarray(windows[:, ::_EMBEDDING].swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        flat = windows.reshape(-1, len(self.filters)) @ self.filters
        return flat.reshape(*windows.shape[:2], FILTERS)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
