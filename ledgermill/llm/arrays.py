"""NumPy helpers for ragged arrays, stored as flat values plus segment offsets (``bounds``)."""

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(
    starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate integer ranges with the given starts, sizes and step into one array."""
    bounds = sizes_to_bounds(sizes) * step
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(0, bounds[-1], step)


def split_segments(bounds: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``max_size`` elements.

    Returns the chunk start offsets and the bounds that group the chunks by segment.
    """
    chunk_counts = -(-np.diff(bounds) // max_size)
    return concat_ranges(bounds[:-1], chunk_counts, max_size), sizes_to_bounds(
        chunk_counts
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value is in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Generate multipliers for a family of hash functions, deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of Arrow lists in their flattened values, treating null lists as empty."""
    return sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
