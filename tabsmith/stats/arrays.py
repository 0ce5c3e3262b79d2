"""Vectorized conversion of list columns between Arrow and NumPy on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCRATCH_BYTES = 24 * 2**20


def enable_memory_reuse() -> None:
    """Allocate and free a large array so the C allocator reuses smaller arrays' memory instead of remapping it."""
    np.empty(_SCRATCH_BYTES, np.uint8)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(list_array).to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_ragged_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def chunks(items: Sequence, size: int) -> list[Sequence]:
    """Split ``items`` into consecutive chunks of at most ``size`` elements."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, offsets[1:]))
