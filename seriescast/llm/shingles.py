"""Hashed word shingle sets and their pairwise intersection sizes."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seriescast.llm import arrays
from seriescast.llm.words import (
    LOWER_CASE_TABLE,
    TokenizedTexts,
    compute_rolling_hashes,
)
from seriescast.operators.grouped import register_pickle_by_value

# Approximate per-pair speedup of dense matrix multiplication over sparse, index-based counting.
_MATMUL_SPEEDUP = 200
_PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, each stored as a sorted slice of the 64-bit ``values`` delimited by ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build each text's set of lowercased ``n_words``-word shingles. A shorter text with any words yields one."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        counts = np.maximum(words.counts - n_words + 1, np.minimum(words.counts, 1))
        lengths = np.repeat(np.minimum(words.counts, n_words), counts)
        values = compute_rolling_hashes(
            words.hashes(), arrays.concat_ranges(words.offsets[:-1], counts), lengths
        ).view(np.int64)
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in itertools.pairwise(offsets):
            values[start:stop].sort()
        distinct_mask = arrays.group_start_mask(values)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(
            values[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]
        )

    @classmethod
    def of_arrays(cls, sets: Sequence[np.ndarray]) -> ShingleSets:
        return cls(
            np.concatenate([np.zeros(0, np.int64), *sets]),
            arrays.lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice | np.ndarray) -> ShingleSets:
        starts = self.offsets[:-1][rows]
        sizes = self.offsets[1:][rows] - starts
        return ShingleSets(
            self.values[arrays.concat_ranges(starts, sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def majority(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        values, counts = np.unique(self.values, return_counts=True)
        return values[2 * counts > len(self)]

    def distances(self, other: ShingleSets) -> np.ndarray:
        """Return the pairwise Jaccard distances to the sets in ``other``. All sets must be non-empty."""
        intersection, union = self.overlaps(other)
        return 1 - intersection / union

    def overlaps(self, other: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes with the sets in ``other``."""
        shingles, shingle_ids = np.unique(
            np.concatenate([self.values, other.values]), return_inverse=True
        )
        left = _IncidenceMatrix(
            len(self),
            arrays.offsets_to_row_indices(self.offsets),
            shingle_ids[: len(self.values)],
        )
        right = _IncidenceMatrix(
            len(other),
            arrays.offsets_to_row_indices(other.offsets),
            shingle_ids[len(self.values) :],
        )
        pair_counts = np.bincount(left.columns, minlength=len(shingles)) * np.bincount(
            right.columns, minlength=len(shingles)
        )
        is_frequent = pair_counts * _MATMUL_SPEEDUP > len(self) * len(other)
        intersection = (left.matrix(is_frequent) @ right.matrix(is_frequent).T).astype(
            np.int64
        )
        is_rare = (pair_counts > 0) & ~is_frequent
        if is_rare.any():
            intersection += left.within(is_rare).meetings(right.within(is_rare))
        return intersection, self.sizes[:, None] + other.sizes - intersection


@dataclass(frozen=True)
class _IncidenceMatrix:
    """A sparse binary matrix in coordinate (COO) format, with one row per set and one column per shingle."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def within(self, column_mask: np.ndarray) -> _IncidenceMatrix:
        entry_mask = column_mask[self.columns]
        return _IncidenceMatrix(
            self.n_rows, self.rows[entry_mask], self.columns[entry_mask]
        )

    def matrix(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix, using float32 unless exact counts require float64."""
        selected = self.within(column_mask)
        n_columns = np.count_nonzero(column_mask)
        dense = np.zeros(
            (self.n_rows, n_columns), np.float32 if n_columns < 1 << 24 else np.float64
        )
        dense[selected.rows, np.cumsum(column_mask)[selected.columns] - 1] = 1
        return dense

    def meetings(self, other: _IncidenceMatrix) -> np.ndarray:
        """Count the nonzero columns that each row shares with each row of ``other``."""
        order = np.argsort(other.columns)
        other_rows = other.rows[order]
        other_columns = other.columns[order]
        starts = np.searchsorted(other_columns, self.columns)
        counts = np.searchsorted(other_columns, self.columns, "right") - starts
        totals = np.zeros(self.n_rows * other.n_rows, np.int64)
        for chunk in arrays.iter_group_slices(
            arrays.lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH
        ):
            matched_rows = other_rows[
                arrays.concat_ranges(starts[chunk], counts[chunk])
            ]
            totals += np.bincount(
                np.repeat(self.rows[chunk] * other.n_rows, counts[chunk])
                + matched_rows,
                minlength=len(totals),
            )
        return totals.reshape(self.n_rows, other.n_rows)


register_pickle_by_value(__name__)
