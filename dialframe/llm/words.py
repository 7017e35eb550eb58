"""Vectorized word splitting for batches of text, and hash functions that are deterministic across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        token_bounds = offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets(non_empty)[token_bounds],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        return hash_words(
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )[self.ids]

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within their text."""
        return np.arange(len(self.ids)) + width <= np.repeat(
            self.bounds[1:], self.counts
        )


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for shift in range(1, width):
        combined = combined * _GOLDEN_GAMMA + hashes[shift : shift + num_windows]
    return mix64(combined)
