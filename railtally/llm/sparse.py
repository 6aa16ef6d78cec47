"""Sparse matrices with one row per text, and their truncated SVD."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from railtally.llm.blocks import counts_to_offsets, counts_to_group_ids

POWER_ITERATIONS = 4

# Components whose squared singular value is below this fraction of the largest are rounding noise.
MIN_ENERGY = 1e-6


class SparseRows(NamedTuple):
    """CSR-style matrix: row i holds the next `sizes[i]` entries of `values`, at distinct indices in `columns`."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, matrices: list["SparseRows"]) -> "SparseRows":
        empty = cls(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))
        return cls(*map(np.concatenate, zip(empty, *matrices)))

    def unit(self) -> "SparseRows":
        """Return the matrix with each non-empty row L2-normalized."""
        rows = counts_to_group_ids(self.sizes)
        norms = np.sqrt(np.bincount(rows, np.square(self.values))).astype(np.float32)
        return self._replace(values=self.values / norms[rows])

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((len(self.sizes), dense.shape[1]), np.float32)
        for row, (columns, values) in enumerate(self._rows()):
            product[row] = values @ dense.take(columns, axis=0)
        return product

    def transposed_times(self, dense: np.ndarray, num_columns: int) -> np.ndarray:
        product = np.zeros((num_columns, dense.shape[1]), np.float32)
        for dense_row, (columns, values) in zip(dense, self._rows()):
            product[columns] += values[:, None] * dense_row
        return product

    def _rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(counts_to_offsets(self.sizes).tolist()):
            yield self.columns[start:end], self.values[start:end]


def top_singular_vectors(
    matrix: SparseRows, num_columns: int, num_components: int
) -> np.ndarray:
    """Return the top `num_components` right singular vectors, or fewer if the matrix has lower rank.

    Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011).
    """
    basis = np.random.default_rng(0).standard_normal(
        (len(matrix.sizes), 2 * num_components), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.times(matrix.transposed_times(basis, num_columns)))[
            0
        ]
    projected = matrix.transposed_times(basis, num_columns)
    eigenvalues, eigenvectors = np.linalg.eigh(projected.T @ projected)
    top_indices = np.flatnonzero(eigenvalues > MIN_ENERGY * eigenvalues.max(initial=0))[
        -num_components:
    ]
    return projected @ (
        eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    )
