"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, and those sizes bound their Hamming distance. A pair belongs to the size band of its
larger set; band b covers sizes up to 2 ** b. For each band, the element domain is hash-partitioned into groups, and
each group into ``PARTS_PER_GROUP`` parts. A set gets one signature for its projection onto each leave-one-out subset
of a group's parts. Two sets that differ in at most one element of a group therefore share a signature, and each band
has enough groups that a similar pair cannot differ twice in all of them. There are no false negatives.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from caselake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)

PARTS_PER_GROUP = 3
# Overprovision each band's groups by this factor, so that a set can safely drop its most frequent signatures.
GROUP_SLACK_FACTOR = Fraction(5, 4)


class Signatures(NamedTuple):
    """Parallel arrays with one entry per signature. ``owner`` is the index of the set it belongs to.

    ``spare`` is the set's budget for dropping signatures in this band: how far the number of differences needed to
    break all its signature matches can be lowered without missing a similar set."""

    hashes: np.ndarray
    owner: np.ndarray
    band: np.ndarray
    group: np.ndarray
    spare: np.ndarray


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(62), sizes)


def _max_hamming_distance(size_sum: np.ndarray, threshold: Fraction) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return size_sum * ratio.numerator // ratio.denominator


def signatures_per_element(threshold: Fraction) -> float:
    """Estimate the number of signatures per set element, summed over all bands that the set participates in."""
    return (
        float(PARTS_PER_GROUP * GROUP_SLACK_FACTOR * (1 - threshold) / (1 + threshold))
        * (2 / threshold - 1)
        / math.log(2)
    )


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute signatures for flattened sets of 64-bit hashes, in each set's band and those of any larger match."""
    max_match_size = sizes * threshold.denominator // threshold.numerator
    bands_per_set = np.where(
        sizes > 0, _size_band(max_match_size) - _size_band(sizes) + 1, 0
    )
    set_index = lengths_to_parent_indices(bands_per_set)
    band = concat_ranges(_size_band(sizes), bands_per_set)
    set_size, band_limit = sizes[set_index], 1 << band
    required_differences = _max_hamming_distance(2 * band_limit, threshold) + 1
    n_groups = -(
        -required_differences
        * GROUP_SLACK_FACTOR.numerator
        // (2 * GROUP_SLACK_FACTOR.denominator)
    )
    slack = (
        2 * n_groups
        - _max_hamming_distance(
            set_size + np.minimum(band_limit, max_match_size[set_index]), threshold
        )
        - 1
    )

    band_elements = elements[
        concat_ranges(lengths_to_offsets(sizes)[set_index], set_size)
    ]
    group_offsets = lengths_to_offsets(n_groups)
    part = (
        (band_elements >> 34).astype(np.int64)
        * np.repeat(n_groups * PARTS_PER_GROUP, set_size)
    ) >> 30
    part_sums = np.zeros((group_offsets[-1], PARTS_PER_GROUP), np.uint64)
    np.add.at(
        part_sums.reshape(-1),
        part + np.repeat(group_offsets[:-1] * PARTS_PER_GROUP, set_size),
        band_elements,
    )
    projections = part_sums.sum(axis=1, keepdims=True) - part_sums

    # Empty projections are the most frequent signatures, so drop them up front when the set has enough slack.
    set_band_index = lengths_to_parent_indices(n_groups)
    group = concat_ranges(0, n_groups)
    is_empty = projections == 0
    drop_cost = np.bincount(
        set_band_index, np.minimum(is_empty.sum(axis=1), 2), len(n_groups)
    ).astype(np.int64)
    row, omitted_part = np.nonzero(
        ~is_empty | (drop_cost > slack)[set_band_index, None]
    )
    set_band_index = set_band_index[row]
    group = group[row]
    hashes = splitmix64(
        projections[row, omitted_part]
        + splitmix64(
            ((group * PARTS_PER_GROUP + omitted_part) << 6 | band[set_band_index]) + 1
        )
    )
    return Signatures(
        hashes,
        set_index[set_band_index],
        band[set_band_index],
        group,
        np.maximum(slack - drop_cost, 0)[set_band_index],
    )
