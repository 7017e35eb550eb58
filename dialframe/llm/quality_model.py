"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks that cover all of it. Every chunk passes through a convolution, max pooling
and a hidden layer, and the activations are averaged over the chunks to give one probability. Pooling per chunk lets the
network detect features that are *absent* from a passage, which is how it recognises repetitive, low-quality text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialframe.llm.tasks import with_computed_columns, text_or_empty
from dialframe.llm.words import offsets, ranges
from dialframe.operators.joins import keep_matching

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"
_CHUNKS_PER_BATCH = 32


def split_into_chunks(content: bytes) -> bytes:
    """Split the content into overlapping chunks and concatenate them. The last chunk is aligned to the end."""
    content = content.ljust(CHUNK_BYTES, _PAD_BYTE)
    last_start = len(content) - CHUNK_BYTES
    return b"".join(
        [
            content[start : start + CHUNK_BYTES]
            for start in (*range(0, last_start, CHUNK_STRIDE), last_start)
        ]
    )


def _stack_chunks(chunked: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(chunks) // CHUNK_BYTES for chunks in chunked])
    return np.frombuffer(b"".join(chunked), np.uint8).reshape(-1, CHUNK_BYTES), counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """A byte-level CNN. ``filters[offset, byte]`` holds each filter's weight for that byte at that kernel offset."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise a network that scores every text 0.5."""
        weights = (
            rng.normal(-0.05, 0.05, (FILTER_BYTES, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations, indexed by position, chunk and filter."""
        columns = chunks.T.astype(np.intp, order="C")
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = self.filters[0].take(columns[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                columns[offset : offset + n_positions], axis=0
            )
        return activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden_weights + self.hidden_bias)
        means = (
            np.add.reduceat(hidden, offsets(counts)[:-1], dtype=np.float64)
            / counts[:, None]
        )
        return hidden, means, _sigmoid(means @ self.output_weights + self.output_bias)

    def score(self, contents: Sequence[bytes]) -> np.ndarray:
        chunks, counts = _stack_chunks(
            [split_into_chunks(content) for content in contents]
        )
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in batches]
        )
        return self._combine(pooled.astype(np.float64), counts)[2]

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        activations = self._convolve(chunks)
        max_indices = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_indices[None], axis=0)[0]
        hidden, means, scores = self._combine(pooled, counts)
        grad_output = (scores - labels) / len(labels)
        grad_hidden = (
            np.repeat(grad_output / counts, counts)[:, None]
            * self.output_weights
            * (1 - hidden**2)
        )
        grad_pooled = (grad_hidden @ self.hidden_weights.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset in range(FILTER_BYTES):
            flat_indices = np.take_along_axis(
                chunks, max_indices + offset, axis=1
            ).astype(np.intp) * FILTERS + np.arange(FILTERS)
            grad_filters[offset] = np.bincount(
                flat_indices.ravel(), grad_pooled, 256 * FILTERS
            ).reshape(256, FILTERS)
        remaining_grads = (
            grad_hidden.sum(axis=0),
            grad_output @ means,
            grad_output.sum(keepdims=True),
        )
        return ByteNetwork(grad_filters, pooled.T @ grad_hidden, *remaining_grads)


def train(
    chunked: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    chunks_per_row: int = 4,
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then add the class prior's log-odds to the output bias."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    n_positives = labels.sum()
    if 0 < n_positives < len(labels):
        chunks, counts = _stack_chunks(chunked)
        sampling_probs = (
            labels / n_positives + (1 - labels) / (len(labels) - n_positives)
        ) / 2
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            rows = rng.choice(len(labels), batch_size, p=sampling_probs)
            chunk_indices = offsets(counts)[rows, None] + rng.integers(
                counts[rows, None], size=(batch_size, chunks_per_row)
            )
            gradients = network.gradient(
                chunks[chunk_indices.ravel()],
                np.full(batch_size, chunks_per_row),
                labels[rows],
            )
            step_size = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    network.output_bias[:] += np.log(
        (n_positives + 1) / (len(labels) - n_positives + 1)
    )
    return network


def _training_chunks(texts: pa.Array, max_chunks: int) -> dict:
    chunks, counts = _stack_chunks(
        [split_into_chunks(content) for content in texts.cast(pa.binary()).to_pylist()]
    )
    sample_sizes = np.minimum(counts, max_chunks)
    sample_indices = (
        ranges(np.zeros_like(sample_sizes), sample_sizes)
        * np.repeat(counts, sample_sizes)
        // np.repeat(sample_sizes, sample_sizes)
    )
    sampled = chunks[np.repeat(offsets(counts)[:-1], sample_sizes) + sample_indices]
    return {
        "chunks": [
            doc_chunks.tobytes()
            for doc_chunks in np.split(sampled, offsets(sample_sizes)[1:-1])
        ]
    }


def fit_network(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    chunks_per_row: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on ``labels`` of ``(doc_id, label)``, where 1 is good and 0 is bad.

    The sample is capped at ``sample_rows`` labelled documents, selected by a hash of the id, and ``chunks_per_row``
    evenly spaced chunks from each. Null ids, null labels and labels without a document are ignored. Documents are
    deduplicated, and conflicting labels for an id are averaged. If either class is missing, the network predicts the
    smoothed fraction of positive labels.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = (
        keep_matching(valid_labels, docs, ["doc_id"])
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    chunked = with_computed_columns(
        labelled,
        lambda texts: _training_chunks(texts, chunks_per_row),
        "chunks binary",
        text_or_empty(),
    )
    sample = (
        chunked.drop("text")
        .distinct()
        .orderBy(sample_key, "chunks")
        .limit(sample_rows)
        .toArrow()
    )
    return train(sample["chunks"].to_pylist(), sample["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that the whole text is good. Null or empty text is scored as one padding chunk."""

    def score_batch(texts: pa.Array) -> dict:
        return {"score": network.score(texts.cast(pa.binary()).to_pylist())}

    return with_computed_columns(docs, score_batch, "score double", text_or_empty())
