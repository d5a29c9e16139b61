"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and ReLU.
The activations are averaged over the chunks and combined into a single probability.

Each byte carries a flag indicating whether it ends a recently seen n-gram, because filters only a
few bytes wide could not otherwise detect repetition. The input is one-hot, so the convolution is
computed as a sum of embedding lookups.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
NUM_FILTERS = 16
FILTER_WIDTH = 4
PADDING_BYTE = b"\xff"
# How far back the repeat flag searches for an earlier occurrence of the last four bytes.
REPEAT_LOOKBACK_BYTES = 20
# Sized so that the activations of one batch fit in the CPU cache.
CHUNKS_PER_BATCH = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam. Each step samples a class-balanced minibatch."""

    steps: int = 500
    texts_per_step: int = 48
    chunks_per_text: int = 5
    learning_rate: float = 0.02
    seed: int = 0


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping rows of ``CHUNK_BYTES``, the last aligned to its end. Only short texts are padded."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING_BYTE), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    windows = np.ndarray((last_start + 1, CHUNK_BYTES), np.uint8, data, strides=(1, 1))
    return np.concatenate([windows[:last_start:CHUNK_STRIDE], windows[last_start:]])


@dataclass
class ByteNetwork:
    """Model parameters: ``filters[offset, symbol, filter]``, per-filter output ``weights``, and a ``bias``."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        prior: float,
        config: TrainingConfig,
    ) -> "ByteNetwork":
        """Train on chunked texts with binary labels. ``prior`` is the prior probability of label 1.

        Training needs examples of both classes. If either is missing, the network always predicts ``prior``.
        """
        rng = np.random.default_rng(config.seed)
        filters = rng.normal(0, 0.02, (FILTER_WIDTH, 512, NUM_FILTERS)).astype(
            np.float32
        )
        network = cls(filters, np.zeros(NUM_FILTERS), np.zeros(1))
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        parameters = [network.filters, network.weights, network.bias]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]

        for step in range(1, 1 + config.steps * all(map(len, class_indices))):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, config.texts_per_step // 2)
                    for indices in class_indices
                ]
            )
            chunks = [
                texts[i][rng.integers(len(texts[i]), size=config.chunks_per_text)]
                for i in batch_indices
            ]
            learning_rate = config.learning_rate * min(
                1, 2 - 2 * (step - 1) / config.steps
            )
            gradients = network.gradients(np.stack(chunks), labels[batch_indices])
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    learning_rate
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
                )

        network.bias += np.log(prior / (1 - prior))
        return network

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each chunked text, using all of its chunks."""
        chunk_counts = np.array([len(chunks) for chunks in texts])
        pooled = np.concatenate(
            [
                activations.max(axis=0)
                for _, activations in self._convolve(np.concatenate(texts))
            ]
        )
        chunk_logits = (np.maximum(pooled, 0) * self.weights).sum(axis=1)
        return _sigmoid(
            np.add.reduceat(chunk_logits, np.cumsum(chunk_counts) - chunk_counts)
            / chunk_counts
            + self.bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for ``chunks[text, chunk, byte]``."""
        num_texts, chunks_per_text, _ = chunks.shape
        batches = list(self._convolve(chunks.reshape(-1, CHUNK_BYTES)))
        symbols, activations = (
            np.concatenate(parts, axis=1) for parts in zip(*batches)
        )
        max_positions = activations.argmax(axis=0)
        pooled = np.maximum(activations.max(axis=0), 0)
        features = pooled.reshape(num_texts, chunks_per_text, NUM_FILTERS).mean(axis=1)
        grad_logits = (
            _sigmoid(features @ self.weights + self.bias) - labels
        ) / num_texts

        # Max pooling propagates the gradient only to each filter's argmax window in a chunk.
        grad_pooled = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.weights
            * (pooled > 0)
        )
        grad_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_WIDTH):
            input_symbols = symbols[
                max_positions + offset, np.arange(len(max_positions))[:, None]
            ]
            np.add.at(
                grad_filters[offset],
                (input_symbols, np.arange(NUM_FILTERS)),
                grad_pooled.astype(np.float32),
            )
        return [grad_filters, grad_logits @ features, grad_logits.sum(keepdims=True)]

    def _convolve(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``symbols[position, chunk]`` and ``activations[position, chunk, filter]`` for each batch of chunks."""
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            symbols = _encode_chunks(chunks[start : start + CHUNKS_PER_BATCH])
            activations = self.filters[0].take(symbols[:num_positions], axis=0)
            for offset in range(1, FILTER_WIDTH):
                activations += self.filters[offset].take(
                    symbols[offset : offset + num_positions], axis=0
                )
            yield symbols, activations


def _encode_chunks(chunks: np.ndarray) -> np.ndarray:
    """Encode each byte as its value, plus 256 if the 4-gram it ends also occurs in the chunk's lookback window."""
    symbols = np.ascontiguousarray(chunks.T, np.uint32)
    ngrams = symbols[:-3] << 24 | symbols[1:-2] << 16 | symbols[2:-1] << 8 | symbols[3:]
    is_repeat = np.zeros(symbols.shape, bool)
    for lag in range(1, REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[3 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return symbols + 256 * (is_repeat & (symbols != PADDING_BYTE[0]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
