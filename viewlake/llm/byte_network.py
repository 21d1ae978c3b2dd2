"""A small convolutional network for binary text classification over UTF-8 bytes.

Bytes are embedded and convolved with learned filters. The activations are max-pooled within chunks
that overlap by 50% and cover the whole text. A hidden layer scores each chunk, and the mean of the
chunk scores is the text's logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

STRIDE = 64
FILTER_BYTES = 4
CHUNK_SYMBOLS = 2 * STRIDE + FILTER_BYTES - 1

# Pad the last chunk with a byte that never occurs in UTF-8.
_PADDING = b"\xff"
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16
_STRIDES_PER_BATCH = 512


@dataclass(frozen=True)
class ByteNetwork:
    """The network's weights. Also used as a container for their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zero output layer, so every text has probability 0.5."""

        def init_weights(num_rows: int, num_cols: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (num_rows, num_cols)).astype(np.float32)

        fan_in = FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            embedding=init_weights(256, _EMBEDDING_SIZE, 0.3),
            filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
            hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
            hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
            output=np.zeros(_HIDDEN_UNITS, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Predict the probability of label 1 for each full text.

        Each byte is convolved only once, because a chunk is pooled from the maxima of its halves.
        """
        halves = [_sliding_windows(text, STRIDE + FILTER_BYTES - 1) for text in texts]
        maxima = self._maxima(np.concatenate(halves))
        text_idx = np.repeat(
            np.arange(len(texts)), [len(text_halves) for text_halves in halves]
        )
        is_chunk = text_idx[:-1] == text_idx[1:]
        scores = (
            self._hidden_layer(np.maximum(maxima[:-1], maxima[1:])[is_chunk])
            @ self.output
        )
        text_idx = text_idx[1:][is_chunk]
        return _sigmoid(
            np.bincount(text_idx, scores) / np.bincount(text_idx) + self.output_bias
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the mean cross-entropy gradient for ``chunks`` of shape (text, chunk, byte)."""
        num_texts, chunks_per_text, _ = chunks.shape
        symbols = chunks.reshape(-1, CHUNK_SYMBOLS)
        windows = sliding_window_view(
            self._embedded(symbols), len(self.filters), axis=1
        )
        windows = np.ascontiguousarray(windows[:, ::_EMBEDDING_SIZE])
        activations = self.filters.T @ windows.transpose(0, 2, 1)
        max_idx = activations.argmax(axis=2, keepdims=True)
        pooled = np.take_along_axis(activations, max_idx, axis=2)[:, :, 0]
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(num_texts, -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = (_sigmoid(logits) - labels) / num_texts
        grad_scores = np.repeat(grad_logits / chunks_per_text, chunks_per_text)
        grad_hidden = np.outer(grad_scores, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Only bytes in a filter's argmax window get a gradient. Sum by filter, tap and byte value.
        taps = np.arange(FILTER_BYTES)
        argmax_bytes = symbols[np.arange(len(symbols))[:, None, None], max_idx + taps]
        flat_idx = (
            np.arange(_FILTERS)[:, None] * FILTER_BYTES + taps
        ) * 256 + argmax_bytes
        grad_by_byte = np.bincount(
            flat_idx.ravel(),
            np.repeat(grad_pooled, FILTER_BYTES),
            _FILTERS * FILTER_BYTES * 256,
        ).reshape(_FILTERS, FILTER_BYTES, 256)
        filters = self.filters.T.reshape(_FILTERS, FILTER_BYTES, _EMBEDDING_SIZE)
        return ByteNetwork(
            embedding=np.tensordot(grad_by_byte, filters, axes=([0, 1], [0, 1])),
            filters=(grad_by_byte @ self.embedding).reshape(_FILTERS, -1).T,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_scores @ hidden,
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        return self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)

    def _maxima(self, halves: np.ndarray) -> np.ndarray:
        """Return the maximum activation of each filter in each half chunk."""
        maxima = np.full((len(halves), _FILTERS), -np.inf, self.filters.dtype)
        for batch_start in range(0, len(halves), _STRIDES_PER_BATCH):
            rows = slice(batch_start, batch_start + _STRIDES_PER_BATCH)
            embedded = self._embedded(halves[rows])
            running_max = maxima[rows]
            for start in range(0, STRIDE * _EMBEDDING_SIZE, _EMBEDDING_SIZE):
                window = embedded[:, start : start + len(self.filters)]
                np.maximum(running_max, window @ self.filters, out=running_max)
        return maxima

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def sample_evenly_spaced_chunks(text: str, count: int) -> np.ndarray:
    """Sample ``count`` evenly spaced chunks from a text, repeating chunks if it is too short."""
    chunks = _sliding_windows(text, CHUNK_SYMBOLS)
    return chunks[(2 * np.arange(count) + 1) * len(chunks) // (2 * count)]


def train(
    chunks: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    texts_per_step: int = 64,
    chunks_per_step: int = 4,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train a network with Adam on mini-batches of random chunks from randomly sampled texts."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = [
        (np.zeros_like(array), np.zeros_like(array)) for array in network.arrays()
    ]
    for step in range(1, steps + 1 if len(labels) else 0):
        text_idx = rng.integers(len(labels), size=texts_per_step)
        chunk_idx = rng.integers(
            chunks.shape[1], size=(texts_per_step, chunks_per_step)
        )
        gradient = network.gradient(
            chunks[text_idx[:, None], chunk_idx], labels[text_idx]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (mean, mean_sq) in zip(
            network.arrays(), gradient.arrays(), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            weights -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
    return network


def _sliding_windows(text: str, width: int) -> np.ndarray:
    """Pad a text to whole chunks and return a ``width``-byte window at every stride."""
    data = text.encode()
    num_strides = max(2, -(-len(data) // STRIDE))
    padded = data.ljust(num_strides * STRIDE + FILTER_BYTES - 1, _PADDING)
    num_windows = (len(padded) - width) // STRIDE + 1
    return np.ndarray((num_windows, width), np.uint8, padded, strides=(STRIDE, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
