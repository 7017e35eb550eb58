"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the method of Bauer, Cox, Rosone and Sciortino (WABI 2012). Strings are right-aligned. Each pass takes one
more symbol from every string, ranks the suffix that starts there by counting symbols in the partial BWT, and inserts
it. Each pass reads and rewrites the arrays, so they can be stored in sequential files.

A symbol is a block of bytes, which reduces the number of passes. LCP values are still measured in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np

from dialframe.llm.words import offsets, ranges

_END_MARKER = -1
# This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range. Ranges must be non-empty."""
    minima = np.zeros(len(starts), values.dtype)
    levels = np.frexp(stops - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        minima[queries] = np.minimum(
            values[starts[queries]], values[stops[queries] - (1 << level)]
        )
        values = np.minimum(values[: -(1 << level)], values[1 << level :])
    return minima


def _rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, each input row's rank, and each distinct row's LCP with its predecessor."""
    width = rows.shape[1]
    distinct, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"V{width}").ravel(), return_inverse=True
    )
    distinct = distinct.view(np.uint8).reshape(-1, width)
    return distinct, ranks, np.append(0, (distinct[1:] != distinct[:-1]).argmax(axis=1))


@dataclass(frozen=True)
class CollectionBWT:
    """Strings encoded as symbol ranks, with the partial BWT of the suffixes inserted so far."""

    # Per distinct symbol: its LCP with the previous symbol; its rank with the bytes reversed; and, indexed by that
    # rank, its common suffix length with the previous symbol. Lengths are in bytes.
    shared_start: np.ndarray
    backward_rank: np.ndarray
    shared_end: np.ndarray
    # The concatenated symbols, then each string's start offset, leading padding in bytes and unpadded length in bytes.
    symbols: np.ndarray
    bounds: np.ndarray
    indents: np.ndarray
    lengths: np.ndarray
    # Per suffix, in sorted order: its preceding symbol, its LCP with the previous suffix, and its start offset.
    bwt: np.ndarray
    lcp: np.ndarray
    suffixes: np.ndarray
    # Indices of the suffixes that the next pass extends.
    cursors: np.ndarray

    @classmethod
    def of(
        cls, strings: Sequence[bytes], aligned_at: Sequence[int], width: int
    ) -> CollectionBWT:
        """Initialize with the empty suffixes. ``aligned_at`` gives the byte offset of a symbol boundary per string."""
        left_pads = -np.array(aligned_at) % width
        lengths = np.array([len(string) for string in strings])
        bounds = offsets(-(-(left_pads + lengths) // width))
        padded = b"".join(
            (_PAD_BYTE * left_pad + string).ljust(count * width, _PAD_BYTE)
            for string, left_pad, count in zip(
                strings, left_pads.tolist(), np.diff(bounds).tolist(), strict=True
            )
        )
        alphabet, symbols, prefix_lengths = _rank_rows(
            np.frombuffer(padded, np.uint8).reshape(-1, width)
        )
        _, backward_rank, suffix_lengths = _rank_rows(alphabet[:, ::-1])
        ends = bounds[1:]
        initial_state = (
            symbols[ends - 1],
            np.zeros_like(ends),
            ends,
            np.arange(len(ends)),
        )
        return cls(
            prefix_lengths,
            backward_rank,
            suffix_lengths,
            symbols,
            bounds,
            left_pads,
            lengths,
            *initial_state,
        )

    @classmethod
    def columns(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_row(cls, row: Sequence[bytes]) -> CollectionBWT:
        return cls(*(np.frombuffer(column, "<i4") for column in row))

    def to_row(self) -> tuple[bytes, ...]:
        return tuple(
            getattr(self, name).astype("<i4").tobytes() for name in self.columns()
        )

    def insert_column(self, width: int) -> CollectionBWT:
        """Extend each unfinished string's most recently inserted suffix by its preceding symbol."""
        if not self.cursors.size:
            return self
        # LF mapping: stably sorting the BWT lists the non-empty suffixes, each as its head symbol and its tail's index.
        order = np.argsort(self.bwt, kind="stable")
        tails = order[self.bwt[order] != _END_MARKER]
        heads = self.bwt[tails]
        n_empty = len(self.lengths)
        is_cursor = np.zeros(len(self.bwt), bool)
        is_cursor[self.cursors] = True
        is_new = np.append(np.zeros(n_empty, bool), is_cursor[tails])

        starts = self.suffixes[tails[is_new[n_empty:]]] - 1
        preceding = np.where(
            np.isin(starts, self.bounds), _END_MARKER, self.symbols[starts - 1]
        )

        def merge(old: np.ndarray, new: np.ndarray | int) -> np.ndarray:
            merged = np.empty(len(is_new), np.int32)
            merged[~is_new], merged[is_new] = old, new
            return merged

        lcp = merge(self.lcp, 0)
        changed = 1 + np.flatnonzero(is_new[n_empty + 1 :] | is_new[n_empty:-1])
        same_head = changed[heads[changed] == heads[changed - 1]]
        diff_head = changed[heads[changed] != heads[changed - 1]]
        lcp[n_empty + same_head] = width + _range_minima(
            self.lcp, tails[same_head - 1] + 1, tails[same_head] + 1
        )
        lcp[n_empty + diff_head] = _range_minima(
            self.shared_start, heads[diff_head - 1] + 1, heads[diff_head] + 1
        )
        bwt = merge(self.bwt, preceding)
        suffixes = merge(self.suffixes, starts)
        return replace(
            self,
            bwt=bwt,
            lcp=lcp,
            suffixes=suffixes,
            cursors=np.flatnonzero(is_new & (bwt != _END_MARKER)),
        )

    def repeated_windows(
        self, window_size: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's first and last start offset of a duplicated ``window_size``-byte window.

        The last offset is -1 if there is none. A window that starts ``shift`` bytes before a suffix is duplicated if
        another suffix shares its first ``window_size - shift`` bytes and their BWT symbols end in the same ``shift``
        bytes.
        """
        neighbor_lcp = np.maximum(self.lcp, np.append(self.lcp[1:], 0))
        candidates = np.flatnonzero(neighbor_lcp > window_size - width)
        lcp = self.lcp[candidates]
        preceding = self.bwt[candidates]
        suffixes = self.suffixes[candidates]
        string_ids = np.searchsorted(self.bounds, suffixes, side="right") - 1
        byte_offsets = (suffixes - self.bounds[string_ids]) * width - self.indents[
            string_ids
        ]
        max_starts = self.lengths[string_ids] - window_size
        backward_ranks = self.backward_rank[preceding]

        first_start = np.full(len(candidates), np.iinfo(np.int32).max)
        last_start = np.full(len(candidates), -1)
        for shift in range(width):
            in_bounds = np.flatnonzero(
                (byte_offsets >= shift) & (byte_offsets - shift <= max_starts)
            )
            lcp_intervals = np.cumsum(lcp < window_size - shift)
            symbol_groups = np.cumsum(self.shared_end < shift)
            keys = (
                lcp_intervals[in_bounds] << 32
                | symbol_groups[backward_ranks[in_bounds]]
            )
            order = np.argsort(keys, kind="stable")
            duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
            matches = in_bounds[order[ranges(duplicates, np.full(len(duplicates), 2))]]
            first_start[matches] = byte_offsets[matches] - shift
            last_start[matches] = np.maximum(last_start[matches], first_start[matches])

        first = np.full(len(self.lengths), np.iinfo(np.int32).max)
        last = np.full(len(self.lengths), -1)
        np.minimum.at(first, string_ids, first_start)
        np.maximum.at(last, string_ids, last_start)
        return first, last
