"""Compute one tile of a sparse matrix product, and the connected components of its linked pairs."""

import numpy as np

from spendmart.llm.batches import lengths_to_offsets

PANEL_COLUMNS = 2_048
# A column that contributes to more than this fraction of a tile's cells is cheaper to multiply in a dense panel.
DENSE_SHARE = 1 / 500


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Count the columns shared by each pair of rows, i.e. ``left @ right.T`` for two incidence matrices.

    Each matrix is a list of rows, and each row is an array of distinct column ids. Columns missing from either side
    are dropped and the rest are accumulated one panel at a time, so memory stays within a few times the result size.
    """
    columns, column_codes = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    left_rows = _row_indices(left)
    right_rows = _row_indices(right)
    left_columns = column_codes[: len(left_rows)]
    right_columns = column_codes[len(left_rows) :]
    pair_counts = np.bincount(left_columns, minlength=len(columns)) * np.bincount(
        right_columns, minlength=len(columns)
    )
    # Renumber columns by descending density, so that each panel is either dense or sparse.
    density_order = np.argsort(-pair_counts)
    ranks = np.argsort(density_order)
    left_index = _ColumnIndex(left_rows, ranks[left_columns])
    right_index = _ColumnIndex(right_rows, ranks[right_columns])

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, np.count_nonzero(pair_counts), PANEL_COLUMNS):
        if pair_counts[density_order[start]] > DENSE_SHARE * counts.size:
            counts += (
                left_index.dense(start, len(left))
                @ right_index.dense(start, len(right)).T
            ).astype(np.int64)
        else:
            panel_rows, panel_columns = left_index.panel(start)
            match_counts, matched_rows = right_index.rows_of(panel_columns)
            np.add.at(
                counts.reshape(-1),
                np.repeat(panel_rows, match_counts) * len(right) + matched_rows,
                1,
            )
    return counts


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = np.array([root] if unvisited[root] else [], np.int64)
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _row_indices(matrix: list[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(matrix)), [len(row) for row in matrix])


class _ColumnIndex:
    """The nonzero entries of an incidence matrix, sorted by column."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray):
        order = np.argsort(columns)
        self._rows = rows[order]
        self._columns = columns[order]

    def panel(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the entries in the panel starting at column ``start``."""
        low, high = np.searchsorted(self._columns, [start, start + PANEL_COLUMNS])
        return self._rows[low:high], self._columns[low:high]

    def dense(self, start: int, n_rows: int) -> np.ndarray:
        """Return the panel starting at column ``start`` as a dense 0/1 matrix."""
        rows, columns = self.panel(start)
        matrix = np.zeros((n_rows, PANEL_COLUMNS), np.float32)
        matrix[rows, columns - start] = 1
        return matrix

    def rows_of(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of entries in each of ``columns`` and their row indices, concatenated by column."""
        low = np.searchsorted(self._columns, columns)
        counts = np.searchsorted(self._columns, columns, side="right") - low
        offsets = lengths_to_offsets(counts)
        return (
            counts,
            self._rows[np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], counts)],
        )
