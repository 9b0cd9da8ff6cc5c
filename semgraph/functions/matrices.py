"""Conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SCORE_SCALE = 1e6
# Maximum number of output entries per matrix multiplication batch.
MAX_SCORES_PER_BATCH = 1 << 21
# Maximum number of rows upcast to float64 at a time.
ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class UnitRows:
    """Lazy equivalent of ``normalize_rows`` for a column, computed only for the rows accessed.

    The values stay in the Arrow buffer, avoiding a second copy of the block.
    """

    values: np.ndarray
    norms: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "UnitRows":
        values = _to_native_matrix(column)
        norms = np.empty(len(column))
        for batch in batch_slices(len(values)):
            norms[batch] = row_norms(values[batch].astype(np.float64))
        return cls(values, norms, np.arange(len(values)))

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, selection: slice | np.ndarray) -> np.ndarray:
        rows = self.rows[selection]
        return (
            self.values[rows]
            / np.where(self.norms[rows] > 0, self.norms[rows], 1.0)[:, None]
        )

    @property
    def nonzero(self) -> np.ndarray:
        return self.norms[self.rows] != 0

    def take(self, selection: np.ndarray) -> "UnitRows":
        return UnitRows(self.values, self.norms, self.rows[selection])

    def dots(self, others: np.ndarray) -> np.ndarray:
        """Return pairwise dot products with shape ``(len(others), len(self))``."""
        products = np.empty((len(others), len(self)))
        for batch in batch_slices(len(self)):
            np.matmul(others, self[batch].T, out=products[:, batch])
        return products


def batch_slices(num_rows: int, scores_per_row: int = 1) -> Iterator[slice]:
    """Split rows into slices within both ``ROW_BATCH_SIZE`` and ``MAX_SCORES_PER_BATCH``."""
    batch_size = min(
        ROW_BATCH_SIZE, max(MAX_SCORES_PER_BATCH // max(scores_per_row, 1), 1)
    )
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a float64 matrix. Lists must be non-null and of equal length."""
    return _to_native_matrix(column).astype(np.float64)


def _to_native_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row, preserving its dtype."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(row_dots(matrix, matrix))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; zero rows stay zero."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def sum_by_label(
    matrix: np.ndarray | UnitRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by label and return the sorted distinct labels and each group's sum."""
    order = np.argsort(labels, kind="stable")
    distinct_labels, starts = np.unique(labels[order], return_index=True)
    groups = np.split(order, starts[1:])
    sums = [
        sum(matrix[rows[batch]].sum(axis=0) for batch in batch_slices(len(rows)))
        for rows in groups
    ]
    return distinct_labels, np.stack(sums)


def round_scores(values: np.ndarray) -> np.ndarray:
    """Round to six decimals, with ties toward positive infinity and no negative zero."""
    return np.floor(values * SCORE_SCALE + 0.5) / SCORE_SCALE
