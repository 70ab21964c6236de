"""Conversions between Arrow tables and NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """Convert column ``v`` of a non-empty table to a matrix with one row per point."""
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def to_vector_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an array column."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * dim, matrix.astype(float).ravel()
    )


def to_xy_matrix(table: pa.Table) -> np.ndarray:
    """Convert columns ``x`` and ``y`` to a matrix with one row per point."""
    return np.stack([table["x"].to_numpy(), table["y"].to_numpy()]).T


def as_complex(xy: np.ndarray) -> np.ndarray:
    """Return coordinates as complex numbers, which sort by x and then by y."""
    return np.ascontiguousarray(xy).view(complex).ravel()


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Return the table with columns added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def concat(tables: Sequence[pa.Table]) -> pa.Table:
    """Concatenate tables whose schemas may differ in column nullability."""
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def factorize_groups(table: pa.Table, by: Sequence[str]) -> np.ndarray:
    """Assign zero-based group codes in order of first appearance. Null is a valid group key."""
    codes = np.zeros(len(table), np.int64)
    for position, name in enumerate(by):
        col_codes = _factorize(table[name].combine_chunks())
        codes = (
            _factorize(pa.array(codes * len(table) + col_codes))
            if position
            else col_codes
        )
    return codes


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the previous row in any of the columns or matrices."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        differs = column[1:] != column[:-1]
        starts[1:] |= differs if differs.ndim == 1 else differs.any(axis=1)
    return starts


def run_positions(codes: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal codes."""
    rows = np.arange(len(codes))
    return rows - np.maximum.accumulate(np.where(mark_run_starts(codes), rows, 0))


def first_row_per_code(codes: np.ndarray) -> np.ndarray:
    """Return the first row index of each distinct code, in ascending order of code."""
    return np.unique(codes, return_index=True)[1]


def rows_by_code(codes: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of each distinct code, in ascending order of code."""
    order = np.argsort(codes, kind="stable")
    return np.split(order, np.flatnonzero(mark_run_starts(codes[order])))[1:]


def _factorize(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
