"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold per entry, vectorized across queries within a task.

All posting lists are split at the same entry IDs, so a block is a short range of entries with a known maximum impact
for each term. Because thresholds never increase, blocks can be searched independently: the cursors of all
(query, block) pairs that could reach a threshold advance in lockstep, one pivot step per array operation.
"""

from collections.abc import Iterator

import numpy as np

from caselake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
)

ENTRIES_PER_BLOCK = 8
# Maximum number of lanes, i.e. (query, block) pairs, whose score upper bounds are computed in one batch.
MAX_LANES_PER_BATCH = 1 << 14


class BlockMaxIndex:
    """An inverted index of integer impacts. An entry's score is the sum of impacts over the query's distinct terms."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        """Build the index from parallel arrays of postings. Term and entry IDs must be contiguous from 0."""
        order = np.lexsort([entries, terms])
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.entry_count = int(entries.max()) + 1
        self.block_count = -(-self.entry_count // ENTRIES_PER_BLOCK)
        self.term_maxima = np.maximum.reduceat(
            self.impacts, np.flatnonzero(run_start_mask(terms))
        )

        is_list_start = run_start_mask(terms, self.entries // ENTRIES_PER_BLOCK)
        self.list_starts = np.append(np.flatnonzero(is_list_start), len(terms))
        self.list_blocks = self.entries[is_list_start] // ENTRIES_PER_BLOCK
        self.list_maxima = np.maximum.reduceat(self.impacts, self.list_starts[:-1])
        self.term_lists = lengths_to_offsets(np.bincount(terms[is_list_start]))
        self.seek_keys = (np.cumsum(is_list_start) - 1) * (
            self.entry_count + 1
        ) + self.entries

    def search(
        self, queries: np.ndarray, terms: np.ndarray, thresholds: np.ndarray | int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, entry, score) for every score that meets the entry's threshold.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        entry_thresholds = np.broadcast_to(thresholds, self.entry_count)
        block_thresholds = np.minimum.reduceat(
            entry_thresholds, np.arange(0, self.entry_count, ENTRIES_PER_BLOCK)
        )
        is_candidate = (
            np.bincount(queries, self.term_maxima[terms]) >= block_thresholds.min()
        )[queries]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        splits = np.flatnonzero(run_start_mask(queries))[
            :: max(1, MAX_LANES_PER_BATCH // self.block_count)
        ]
        for batch_queries, batch_terms in zip(
            np.split(queries, splits)[1:], np.split(terms, splits)[1:], strict=True
        ):
            yield from self._pivot(
                *self._live_lists(batch_queries, batch_terms, block_thresholds),
                block_thresholds,
                entry_thresholds
            )

    def _live_lists(
        self, queries: np.ndarray, terms: np.ndarray, block_thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prune blocks where a query's score upper bound is below the block's minimum threshold."""
        counts = self.term_lists[terms + 1] - self.term_lists[terms]
        lists = concat_ranges(self.term_lists[terms], counts)
        lanes = (
            np.repeat(
                (np.cumsum(run_start_mask(queries)) - 1) * self.block_count, counts
            )
            + self.list_blocks[lists]
        )
        is_live = (
            np.bincount(lanes, self.list_maxima[lists])[lanes]
            >= block_thresholds[self.list_blocks[lists]]
        )
        return np.repeat(queries, counts)[is_live], lists[is_live]

    def _pivot(
        self,
        queries: np.ndarray,
        lists: np.ndarray,
        block_thresholds: np.ndarray,
        entry_thresholds: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        cursors = self.list_starts[lists]
        while len(cursors):
            order = np.argsort(queries * self.entry_count + self.entries[cursors])
            queries = queries[order]
            lists = lists[order]
            cursors = cursors[order]
            entry_ids = self.entries[cursors]
            is_lane_start = run_start_mask(queries, entry_ids // ENTRIES_PER_BLOCK)
            starts = np.flatnonzero(is_lane_start)
            sizes = run_lengths(is_lane_start)

            # The pivot is the first cursor where the cumulative max impact reaches the block's threshold.
            # No earlier entry can meet that threshold.
            bounds = lengths_to_offsets(self.list_maxima[lists])
            pivots = (
                np.searchsorted(
                    bounds,
                    bounds[starts]
                    + block_thresholds[entry_ids[starts] // ENTRIES_PER_BLOCK],
                )
                - 1
            )
            has_pivot = pivots < starts + sizes
            pivot_entries = entry_ids[np.where(has_pivot, pivots, starts)]
            is_aligned = has_pivot & (entry_ids[starts] == pivot_entries)
            scores = np.add.reduceat(
                self.impacts[cursors] * (entry_ids == np.repeat(pivot_entries, sizes)),
                starts,
            )
            hits = is_aligned & (scores >= entry_thresholds[pivot_entries])
            yield from zip(
                queries[starts[hits]].tolist(),
                pivot_entries[hits].tolist(),
                scores[hits].tolist(),
                strict=True,
            )

            is_active = np.repeat(has_pivot, sizes)
            seek_targets = np.maximum(
                entry_ids, np.repeat(pivot_entries + is_aligned, sizes)
            )[is_active]
            queries = queries[is_active]
            lists = lists[is_active]
            cursors = np.searchsorted(
                self.seek_keys, lists * (self.entry_count + 1) + seek_targets
            )
            is_active = cursors < self.list_starts[lists + 1]
            queries = queries[is_active]
            lists = lists[is_active]
            cursors = cursors[is_active]
