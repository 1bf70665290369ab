"""NumPy views of Arrow batches, represented as a flat array of values plus ``offsets`` marking the row boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier: the odd integer nearest 2**64 / golden ratio. It spreads consecutive values evenly.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def gather_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at ``row_indices``, which may contain duplicates."""
    starts = offsets[row_indices]
    sizes = offsets[1:][row_indices] - starts
    return values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values in ``mask``, such as words. Runs never span rows."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def iter_row_chunks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values in total. A larger row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(row_indices_at(offsets, offsets[start] + max_values)))
        yield slice(start, stop)
        start = stop


def arrow_offsets(array: pa.Array) -> np.ndarray:
    """Return the offsets of a binary or list array that has no nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return sizes_to_offsets(length_fn(array).to_numpy())


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array that has no nulls. The bytes are a zero-copy view."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def sliding_reduce_at(
    values: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute ``sliding_reduce`` at each of ``starts``, using the corresponding window width from ``widths``."""
    max_width = int(widths.max(initial=1))
    min_width = int(widths.min(initial=max_width))
    if min_width == max_width:
        return sliding_reduce(values, max_width, combine).take(starts)
    results, current_width = values.take(starts), 1
    while current_width < max_width:
        if min_width <= 2 * current_width:
            is_ready = (current_width < widths) & (widths <= 2 * current_width)
            left_starts = starts[is_ready]
            results[is_ready] = combine(
                values.take(left_starts),
                values.take(left_starts + widths[is_ready] - current_width),
            )
        values = combine(values[:-current_width], values[current_width:])
        current_width *= 2
    return results


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that each output bit depends on many input bits."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    return mix64(sliding_reduce(symbols.astype(np.uint64), width, _combine_hashes))


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of ``symbols[start : start + width]`` for each pair of start and width."""
    hashes = sliding_reduce_at(
        symbols.astype(np.uint64), starts, widths, _combine_hashes
    )
    return mix64(_combine_hashes(hashes, widths.astype(np.uint64)))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left + _GOLDEN_RATIO_64) + right
