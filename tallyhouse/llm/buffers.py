"""Convert between Arrow string arrays and flat NumPy arrays without creating a Python object per value."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of bytes of memory per input byte, so this keeps a Python worker at a few hundred MB.
SLICE_BYTES = 4 << 20


def split_into_slices(values: pa.Array) -> list[slice]:
    """Split a string array into contiguous slices of about ``SLICE_BYTES``, keeping each string intact."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return runs(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal keys."""
    return [
        slice(start, end)
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one index array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, large_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array of any dtype. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_ranges(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each range of ``parts``, as delimited by ``offsets``, into one binary value."""
    data, part_offsets = flatten_bytes(parts)
    return to_binary_array(data, part_offsets[offsets])


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
