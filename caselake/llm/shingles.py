"""Task-local word shingling and exact Jaccard comparisons among a bounded number of shingle sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caselake.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from caselake.llm.words import split_words

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the shingle count per text.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle, and a text
    with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    starts = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    hashes = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    text_indices = lengths_to_parent_indices(counts)
    for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        text_hashes.sort()
    is_distinct = run_start_mask(hashes, text_indices)
    return hashes[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for concatenated sets. The diagonal is not meaningful."""
    codes = factorize(elements)
    is_shared = np.bincount(codes) > 1
    element_mask = is_shared[codes]
    rows = lengths_to_parent_indices(sizes)[element_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[element_mask]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_shared = int(is_shared.sum())
    chunk_width = max(1, MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def jaccard_adjacency_matrix(
    elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Mark pairs of different sets with Jaccard similarity of at least ``threshold``, using integer arithmetic."""
    intersections = intersection_sizes(elements, sizes)
    adjacency = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
