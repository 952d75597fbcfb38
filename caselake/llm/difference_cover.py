"""Distributed suffix sorting by the difference cover {1, 2} modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, 2006).

The input is a table of blocks, each holding many complete strings. The suffixes of all blocks in a ``group`` are
sorted together, and every sort below is a distributed sample sort:

1. Sort the triples starting at the sample positions, 1 and 2 modulo 3, and use each rank as a lexicographic name.
2. Recurse on the strings of names, which are a third as long, to rank the sample suffixes.
3. Merge in the remaining suffixes: any two suffixes both reach a sample position at some offset of at most two.

Equal suffixes of different strings get the same rank. Recursion depth is logarithmic in the maximum string length.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from caselake.llm.packing import pack_columns, unpack
from caselake.llm.sample_sort import Columns, SortSpec, iter_rows, sort_blocks
from caselake.llm.work import Workspace

BLOCK_SCHEMA = "group long, block long, strings binary, sample binary"
# Number of zeros appended to each string so that a triple never extends into the next string.
PADDING = 2
KEY_BITS = 63


class Strings(NamedTuple):
    """Concatenated strings of positive ``symbols``. Only the first ``wanted`` suffixes of each string need a rank."""

    symbols: np.ndarray
    lengths: np.ndarray
    wanted: np.ndarray

    @classmethod
    def of(cls, block: Mapping) -> "Strings":
        return cls(*unpack(block["strings"]))

    def padded(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols with zero padding after each string, and each string's start offset in the result."""
        starts = lengths_to_offsets(self.lengths + PADDING)
        text = np.zeros(starts[-1], np.int64)
        text[concat_ranges(starts[:-1], self.lengths)] = self.symbols
        return text, starts[:-1]

    @property
    def reach(self) -> np.ndarray:
        """Length of the prefix of each string that is read when merging its ``wanted`` suffixes."""
        return np.where(self.wanted > 0, np.minimum(self.wanted + 2, self.lengths), 0)


def _sample_counts(limits: np.ndarray) -> np.ndarray:
    """Count the positions below each limit that are 1 and 2 modulo 3, returning the two counts interleaved."""
    return np.stack([(limits + 1) // 3, limits // 3], axis=1).ravel()


def _sample_positions(starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    counts = _sample_counts(limits)
    return np.repeat((starts[:, None] + [1, 2]).ravel(), counts) + 3 * concat_ranges(
        0, counts
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def rank_tuples(columns: Columns) -> np.ndarray:
    """Return dense ranks in lexicographic order. Columns are bit-packed into one sort key as long as they fit."""
    key, *rest = columns
    for column in rest:
        if _max_bit_length(key) + _max_bit_length(column) > KEY_BITS:
            key = _dense_ranks(key)
        if _max_bit_length(key) + _max_bit_length(column) > KEY_BITS:
            column = _dense_ranks(column)
        key = key << _max_bit_length(column) | column
    return _dense_ranks(key)


def _sampled_triples(block: Mapping) -> Columns:
    strings = Strings.of(block)
    text, starts = strings.padded()
    positions = _sample_positions(starts, strings.lengths)
    return [text[positions + offset] for offset in range(3)]


def _requested_triples(block: Mapping) -> Columns:
    strings = Strings.of(block)
    text, starts = strings.padded()
    positions = concat_ranges(starts, strings.wanted)
    return [text[positions + offset] for offset in range(3)]


def suffix_records(block: Mapping) -> Columns:
    """Build the merge record of each requested suffix: its residue, two symbols and the two nearest sample ranks."""
    strings = Strings.of(block)
    text, starts = strings.padded()
    ranks = np.zeros_like(text)
    (ranks[_sample_positions(starts, strings.reach)],) = unpack(block["ranks"])
    positions = concat_ranges(starts, strings.wanted)
    residue = concat_ranges(0, strings.wanted) % 3
    rank_plus_one = ranks[positions + (residue != 2)]
    rank_plus_two = ranks[positions + 2 * (residue != 1)]
    return [
        residue,
        text[positions],
        np.where(residue == 1, 0, text[positions + 1]),
        rank_plus_one,
        rank_plus_two,
    ]


def merge_suffixes(records: Columns) -> np.ndarray:
    """Return the dense ranks of suffix records.

    Each pair of residues has its own comparison key, and a suffix's position in the merged order is the number of
    smaller suffixes summed over all residues. A sample suffix stores its own rank in whichever of the two rank
    columns it does not otherwise use.
    """
    residue, first, second, rank_plus_one, rank_plus_two = records[:5]
    own_rank = np.where(residue == 1, rank_plus_two, rank_plus_one)
    comparisons = (
        (0, 1, [first, rank_plus_one]),
        (1, 2, [own_rank]),
        (2, 0, [first, second, rank_plus_two]),
    )
    num_smaller = np.zeros(len(residue), np.int64)
    for left_residue, right_residue, key in comparisons:
        left_indices = np.flatnonzero(residue == left_residue)
        right_indices = np.flatnonzero(residue == right_residue)
        indices = np.concatenate([left_indices, right_indices])
        left_ranks, right_ranks = np.split(
            rank_tuples([column[indices] for column in key]), [len(left_indices)]
        )
        left_prefix_sums = lengths_to_offsets(
            np.bincount(left_ranks, minlength=len(indices))
        )
        right_prefix_sums = lengths_to_offsets(
            np.bincount(right_ranks, minlength=len(indices))
        )
        num_smaller[left_indices] += (left_prefix_sums + right_prefix_sums)[left_ranks]
        num_smaller[right_indices] += left_prefix_sums[right_ranks]
    return lengths_to_offsets(np.bincount(num_smaller) > 0)[num_smaller]


TRIPLE_RANK_SORT = SortSpec(_sampled_triples, rank_tuples)
SUFFIX_MERGE_SORT = SortSpec(suffix_records, merge_suffixes)
# Base case of the recursion: in strings of up to three symbols, a suffix is equal to its triple.
SHORT_SUFFIX_SORT = SortSpec(_requested_triples, rank_tuples)


def _build_reduced_block(
    upcoming: SortSpec, block: Mapping, names: np.ndarray
) -> pa.Table:
    """Reduce each string to two strings: the lexicographic names of its triples at positions 1 and 2 modulo 3."""
    strings = Strings.of(block)
    reduced = pack_columns(
        names, _sample_counts(strings.lengths), _sample_counts(strings.reach)
    )
    return upcoming.prepare({**block, "strings": reduced})


def with_sample_ranks(
    blocks: DataFrame,
    max_length: int,
    merge_spec: SortSpec,
    workspace: Workspace,
    symbol_bits: int | None = None,
) -> DataFrame:
    """Rank the sample suffixes of materialized blocks whose strings have at most ``max_length`` symbols, and prepare
    the blocks for a ``merge_spec`` based on :func:`suffix_records` and :func:`merge_suffixes`.

    The blocks must be prepared for ``TRIPLE_RANK_SORT``, unless three symbols of ``symbol_bits`` bits fit in one
    integer. Such triples need no sort, since the packed value is already an order-preserving name.
    """
    max_length = (max_length + 1) // 3
    upcoming = TRIPLE_RANK_SORT if max_length > 3 else SHORT_SUFFIX_SORT
    string_blocks = blocks.select("group", "block", "strings")

    def pack_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            first, second, third = _sampled_triples(block)
            yield from _build_reduced_block(
                upcoming, block, (first << symbol_bits | second) << symbol_bits | third
            ).to_batches()

    def add_ranks(block: Mapping, ranks: np.ndarray) -> pa.Table:
        return merge_spec.prepare({**block, "ranks": pack_columns(ranks)})

    with Workspace() as level_workspace:
        if symbol_bits:
            reduced = level_workspace.store(
                string_blocks.mapInArrow(pack_triples, BLOCK_SCHEMA)
            )
        else:
            reduced = level_workspace.store(
                sort_blocks(
                    blocks,
                    TRIPLE_RANK_SORT,
                    string_blocks,
                    partial(_build_reduced_block, upcoming),
                    BLOCK_SCHEMA,
                    level_workspace,
                )
            )
        rank_spec = (
            SUFFIX_MERGE_SORT if upcoming is TRIPLE_RANK_SORT else SHORT_SUFFIX_SORT
        )
        if upcoming is TRIPLE_RANK_SORT:
            reduced = with_sample_ranks(
                reduced, max_length, SUFFIX_MERGE_SORT, level_workspace
            )
        target_blocks = blocks.drop("sample")
        schema = f"{target_blocks.schema.toDDL()}, ranks binary, sample binary"
        return workspace.store(
            sort_blocks(
                reduced, rank_spec, target_blocks, add_ranks, schema, level_workspace
            )
        )
