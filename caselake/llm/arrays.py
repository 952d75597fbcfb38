"""Executor-side NumPy helpers for ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)


def to_int64_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a column into slices of about ``target_bytes``. Values are never split, so a slice may be larger."""
    ends = np.cumsum(to_int64_array(pc.binary_length(texts).fill_null(0)))
    starts = np.flatnonzero(run_start_mask(ends // target_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_bytes`` of ``text``, so task memory is independent of Spark's batch size."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], target_bytes):
            yield batch[row_slice]
