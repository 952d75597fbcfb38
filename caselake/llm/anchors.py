"""Executor-side computation of minimizers (anchors) over sliding byte windows.

A window's anchor is its lowest-hashing substring of about half the window length. It depends only on the window's
bytes, so identical windows have the same anchor at any position. Adjacent windows usually share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caselake.llm.arrays import run_start_mask, run_lengths, splitmix64

HASH_WORD_BYTES = 8
# The windows that share an anchor must fit in a 64-bit mask, one bit each.
MAX_WINDOWS_PER_RUN = 62
# Sized so that the working arrays fit in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 16
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def anchor_length(window_size: int) -> int:
    return max(
        HASH_WORD_BYTES,
        window_size // 2 // HASH_WORD_BYTES * HASH_WORD_BYTES,
        window_size + 1 - MAX_WINDOWS_PER_RUN,
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def view_as_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each byte offset as a little-endian uint64."""
    return np.ndarray(
        max(0, len(data) - HASH_WORD_BYTES + 1), "<u8", data, strides=1
    ).copy()


def compute_fingerprints(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, max_length: int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be between 8 and ``max_length`` bytes long."""
    # Hash the length first; otherwise a difference in length could cancel out a difference in the first byte.
    hashes = splitmix64(np.atleast_1d(lengths))
    last_word_starts = starts + lengths - HASH_WORD_BYTES
    for offset in range(0, max_length, HASH_WORD_BYTES):
        hashes = splitmix64(
            hashes + words[np.minimum(starts + offset, last_word_starts)]
        )
    return hashes.view(np.int64)


def _anchor_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of the ``length`` bytes at every offset. Collisions affect performance, not correctness."""
    hashes = np.zeros(len(words) + HASH_WORD_BYTES - length, np.uint64)
    for offset in [
        *range(0, length - HASH_WORD_BYTES, HASH_WORD_BYTES),
        length - HASH_WORD_BYTES,
    ]:
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_run_chunks(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[list[np.ndarray]]:
    anchor_size = anchor_length(window_size)
    for chunk_start in range(0, len(data) - window_size + 1, WINDOWS_PER_CHUNK):
        words = view_as_uint64(
            data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + window_size - 1]
        )
        hashes = _anchor_hashes(words, anchor_size)
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties resolve leftmost.
        packed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed, window_size - anchor_size + 1)
        is_run_start = run_start_mask(minima)
        positions, starts = (minima[is_run_start] & 0xFFFFFFFF).astype(
            np.int64
        ), chunk_start + np.flatnonzero(is_run_start)
        text_indices = np.searchsorted(offsets, chunk_start + positions, "right") - 1
        low = np.maximum(starts, offsets[text_indices])
        high = np.minimum(
            starts + run_lengths(is_run_start),
            offsets[text_indices + 1] - window_size + 1,
        )
        positions, text_indices, low, counts = (
            column[low < high] for column in (positions, text_indices, low, high - low)
        )
        fingerprints = compute_fingerprints(
            words,
            low - chunk_start,
            counts + window_size - 1,
            2 * window_size - anchor_size,
        )
        yield [
            splitmix64(hashes[positions]),
            text_indices,
            low - offsets[text_indices],
            counts,
            fingerprints,
        ]


def find_anchored_runs(texts: pa.Array, window_size: int) -> list[np.ndarray]:
    """Group the sliding windows of each text into runs of consecutive windows that share an anchor.

    Returns each run's anchor hash, text index, start offset, window count and a fingerprint of all its bytes.
    """
    empty_columns = [np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64)]
    return [
        np.concatenate(column)
        for column in zip(
            empty_columns,
            *_iter_run_chunks(*to_byte_buffer(texts), window_size),
            strict=True
        )
    ]
