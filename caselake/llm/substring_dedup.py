"""Exact substring deduplication: use a suffix array to remove passages that occur in an earlier document.

Suffix sorting costs far more per byte than scanning, so the corpus is first pruned without losing any match. A
segment is a run of windows with the same anchor, and equal windows always have equal anchors. Later duplicates of a
whole text or segment skip the sort, as do windows whose anchor or boundary bytes differ from those in all other
documents. The remaining suffixes are sorted with the distributed difference-cover algorithm. Equal windows are
adjacent in suffix order, so comparing each window with its predecessor finds the earliest document containing it.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm import anchors
from caselake.llm.arrays import (
    factorize,
    to_list_array,
    to_int64_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)
from caselake.llm.corpus import (
    MAX_ID,
    distinct_texts,
    id_sort_key,
    text_digest,
    text_or_empty,
)
from caselake.llm.difference_cover import (
    Strings,
    merge_suffixes,
    suffix_records,
    with_sample_ranks,
)
from caselake.llm.packing import pack_columns, unpack
from caselake.llm.postings import find_repeated_postings
from caselake.llm.sample_sort import Columns, SortSpec, sort_blocks
from caselake.llm.work import Workspace, keep

SEGMENTS_PER_BLOCK = 30_000
# Segments are partitioned by anchor into groups that cannot match each other. Each group has its own suffix array,
# which keeps a block's fan-out to ranges constant regardless of corpus size.
SEGMENTS_PER_GROUP = 128 * SEGMENTS_PER_BLOCK
# Bytes are stored as their value plus one because zero is the string terminator.
SYMBOL_BITS = 9
BLOCK_COLUMNS = ["group", "block", "strings", "origins"]
BLOCKS = "group long, block long, strings binary, origins binary"
RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _fields(lists: pa.Array, *names: str) -> Columns:
    """Flatten a list-of-structs column into each struct's parent row index, followed by the named fields."""
    structs = lists.flatten()
    return [
        lengths_to_parent_indices(
            to_int64_array(pc.list_value_length(lists).fill_null(0))
        ),
        *(to_int64_array(structs.field(n)) for n in names),
    ]


def _min_by_group(group_ids: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum of ``doc_keys`` in its group. Group ids are small non-negative integers."""
    group_min = np.full(group_ids.max(initial=0) + 1, MAX_ID)
    np.minimum.at(group_min, group_ids, doc_keys)
    return group_min[group_ids]


def _in_multiple_documents(values: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    group_ids = factorize(values)
    return (
        np.bincount(group_ids, _min_by_group(group_ids, doc_keys) < doc_keys)[group_ids]
        > 0
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments that duplicate an earlier one (``is_copy``) or share an ``anchor`` with a different one."""

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, 8 << 20):
            hashes, row_indices, *run_columns = anchors.find_anchored_runs(
                chunk["text"], window
            )
            yield [
                hashes,
                to_int64_array(chunk["text_id"])[row_indices],
                to_int64_array(chunk["first"])[row_indices],
                *run_columns,
            ]

    def select_candidates(postings: Columns, is_scattered: np.ndarray) -> Columns:
        anchor_keys, text_ids, doc_keys, starts, window_counts, fingerprints = postings
        is_copy = (
            _min_by_group(factorize(fingerprints ^ anchor_keys), doc_keys) < doc_keys
        )
        is_candidate = is_copy | is_scattered
        is_candidate[~is_copy] |= _in_multiple_documents(
            anchor_keys[~is_copy], doc_keys[~is_copy]
        )
        return [
            column[is_candidate]
            for column in (
                text_ids,
                starts,
                window_counts,
                is_copy.astype(np.int64),
                anchor_keys * ~is_copy,
            )
        ]

    total_bytes = texts.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    expected_postings = 2 * total_bytes // (window - anchors.anchor_length(window) + 2)
    columns = ["text_id", "start", "windows", "is_copy", "anchor"]
    return find_repeated_postings(
        texts.select("text_id", "first", "text"),
        extract_postings,
        columns,
        expected_postings,
        select_candidates,
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 1 << 20):
        data, offsets = anchors.to_byte_buffer(chunk["text"])
        runs = _fields(chunk["runs"], "anchor", "start", "windows")
        for batch_start in range(0, len(runs[0]), SEGMENTS_PER_BLOCK):
            row_indices, anchor_keys, starts, window_counts = (
                column[batch_start : batch_start + SEGMENTS_PER_BLOCK]
                for column in runs
            )
            lengths = window_counts + window - 1
            segments = anchors.to_binary_array(
                data[concat_ranges(offsets[row_indices] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            source_columns = {
                name: chunk[name].take(row_indices) for name in ("text_id", "first")
            }
            yield pa.record_batch(
                source_columns
                | {"start": starts, "anchor": anchor_keys, "segment": segments}
            )


def _make_block_builder(window: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs segments into a block in document order, trimming each to its candidate windows.

    Unless an anchor is hot (``crowded``), all its segments are in the same block, so a window can only match if
    another document in the block has a window with the same anchor and the same first and last two bytes.
    """

    def build_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first")
        data, offsets = anchors.to_byte_buffer(rows["segment"].combine_chunks())
        window_counts = np.diff(offsets) - window + 1
        byte_pairs = data[:-1].astype(np.int64) << 8 | data[1:]
        row_indices, positions = lengths_to_parent_indices(
            window_counts
        ), concat_ranges(offsets[:-1], window_counts)
        signatures = (
            factorize(to_int64_array(rows["anchor"]))[row_indices] << 16
            | byte_pairs[positions]
        ) << 16 | byte_pairs[positions + window - 2]
        is_candidate = _in_multiple_documents(
            signatures, to_int64_array(rows["first"])[row_indices]
        )
        is_candidate |= (to_int64_array(rows["crowded"]) > 0)[row_indices]

        is_first = run_start_mask(row_indices[is_candidate])
        row_indices, low, high = (
            row_indices[is_candidate][is_first],
            positions[is_candidate][is_first],
            positions[is_candidate][np.roll(is_first, -1)],
        )
        strings = pack_columns(
            data[concat_ranges(low, high - low + window)].astype(np.int64) + 1,
            high - low + window,
            high - low + 1,
        )
        doc_keys, text_ids, starts = (
            to_int64_array(rows[name])[row_indices]
            for name in ("first", "text_id", "start")
        )
        origins = pack_columns(doc_keys, text_ids, starts + low - offsets[row_indices])
        return pa.table(
            [rows["group"][:1], rows["block"][:1], [strings], [origins]], BLOCK_COLUMNS
        )

    return build_block


def _build_blocks(
    texts: DataFrame, candidates: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Partition the segment bytes into blocks by anchor, salting anchors that are too frequent for one block."""
    num_segments = candidates.count()
    num_groups = max(1, math.ceil(num_segments / SEGMENTS_PER_GROUP))
    blocks_per_group = max(1, math.ceil(num_segments / num_groups / SEGMENTS_PER_BLOCK))
    hot_anchors = workspace.store(
        candidates.groupBy("anchor").count().filter(F.col("count") > SEGMENTS_PER_BLOCK)
    )

    runs = F.collect_list(F.struct("anchor", "start", "windows")).alias("runs")
    runs = candidates.repartition("text_id").groupBy("text_id").agg(runs)
    texts_with_runs = texts.select("text_id", "first", "text").join(runs, "text_id")
    schema = "text_id long, first long, start long, anchor long, segment binary"
    segments = texts_with_runs.mapInArrow(
        partial(_extract_segments, window), schema
    ).join(hot_anchors, "anchor", "left")

    group = F.col("anchor") % num_groups
    is_hot = F.isnotnull("count")
    salt = F.when(is_hot, F.struct("text_id", "start"))
    num_buckets = blocks_per_group + F.ceil(F.zeroifnull("count") / SEGMENTS_PER_BLOCK)
    block = group + num_groups * F.pmod(F.xxhash64("anchor", salt), num_buckets)
    assigned = segments.withColumns(
        {"group": group, "block": block, "crowded": is_hot}
    ).drop("count")
    return assigned.groupBy("block").applyInArrow(_make_block_builder(window), BLOCKS)


def _window_records(window: int, block: Mapping) -> Columns:
    """Return the suffix record starting at each window, with the window's fingerprint and document sort key."""
    strings = Strings.of(block)
    words = anchors.view_as_uint64((strings.symbols - 1).astype(np.uint8))
    fingerprints = anchors.compute_fingerprints(
        words,
        concat_ranges(lengths_to_offsets(strings.lengths)[:-1], strings.wanted),
        window,
        window,
    )
    return [
        *suffix_records(block),
        fingerprints,
        np.repeat(unpack(block["origins"])[0], strings.wanted),
    ]


def _earliest_in_range(
    records: Columns, ranks: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Find each window's earliest document within one range of the suffix array. The first and last runs may
    continue into adjacent ranges, so their windows are flagged 1 and 2, and the summary describes both runs.
    """
    *_, fingerprints, doc_keys = records
    fingerprints_by_rank = np.zeros(ranks.max(initial=-1) + 1, np.int64)
    fingerprints_by_rank[ranks] = fingerprints
    run_ids = (np.cumsum(run_start_mask(fingerprints_by_rank)) - 1)[ranks]
    earliest = _min_by_group(run_ids, doc_keys)
    in_first_run = run_ids == 0
    in_last_run = run_ids == run_ids.max(initial=0)
    summary = np.concatenate(
        [
            fingerprints_by_rank[:1],
            earliest[in_first_run][:1],
            fingerprints_by_rank[-1:],
            earliest[in_last_run][:1],
        ]
    )
    return [earliest, np.where(in_first_run, 1, 2 * in_last_run)], summary


def _earliest_in_group(
    answers: list[Columns], summaries: list[np.ndarray]
) -> np.ndarray:
    fingerprints, doc_keys = np.concatenate(summaries).reshape(-1, 2).T
    boundary_earliest = np.append(
        _min_by_group(np.cumsum(run_start_mask(fingerprints)), doc_keys), MAX_ID
    )
    boundary_offsets = lengths_to_offsets([len(summary) // 2 for summary in summaries])
    return np.concatenate(
        [
            np.where(
                boundary_flag > 0,
                boundary_earliest[offset + boundary_flag - 1],
                local_earliest,
            )
            for (local_earliest, boundary_flag), offset in zip(
                answers, boundary_offsets, strict=False
            )
        ]
    )


def _find_duplicate_windows(
    blocks: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return ``text_id``, ``start`` and a bit ``mask`` of the windows from ``start`` found in an earlier document."""

    def build_masks(block: Mapping, earliest: np.ndarray) -> pa.Table:
        window_counts, (doc_keys, text_ids, starts) = Strings.of(block).wanted, unpack(
            block["origins"]
        )
        bits = (earliest < np.repeat(doc_keys, window_counts)) << concat_ranges(
            0, window_counts
        )
        mask = np.add.reduceat(bits, lengths_to_offsets(window_counts)[:-1])
        return pa.table({"text_id": text_ids, "start": starts, "mask": mask}).filter(
            mask > 0
        )

    merge_spec = SortSpec(
        partial(_window_records, window),
        merge_suffixes,
        _earliest_in_range,
        _earliest_in_group,
    )
    ranked = with_sample_ranks(
        blocks,
        2 * window - anchors.anchor_length(window),
        merge_spec,
        workspace,
        SYMBOL_BITS,
    )
    return sort_blocks(
        ranked,
        merge_spec,
        blocks,
        build_masks,
        "text_id long, start long, mask long",
        workspace,
    )


def _mark_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each distinct text's ``digest``, ``first`` document and ``marks`` (bitmasks of windows to remove)."""
    with Workspace() as workspace:
        with Workspace() as staging:
            texts = staging.store(
                distinct_texts(docs).withColumn("first", id_sort_key("first_id"))
            )
            segments = workspace.store(_find_candidate_segments(texts, window))
            blocks = workspace.store(
                _build_blocks(texts, segments.filter("is_copy = 0"), window, staging)
            )
            texts = workspace.store(texts.select("text_id", "digest", "first"))
        full_mask = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.col("windows").cast("int")
            )
            - 1
        )
        duplicate_segments = segments.filter("is_copy = 1").select(
            "text_id", "start", full_mask
        )
        marks = (
            _find_duplicate_windows(blocks, window, workspace)
            .union(duplicate_segments)
            .repartition("text_id")
        )
        marks = marks.groupBy("text_id").agg(
            F.collect_list(F.struct("start", "mask")).alias("marks")
        )
        return keep(texts.join(marks, "text_id", "left").drop("text_id"))


def _remove_marked_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = anchors.to_byte_buffer(chunk["text"])
        sizes = np.diff(offsets)
        row_indices, starts, masks = _fields(chunk["marks"], "start", "mask")
        mark_indices, bit_indices = np.nonzero(
            np.unpackbits(
                masks.astype("<i8").view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
        )
        duplicate_rows = np.flatnonzero(
            (to_int64_array(chunk["is_copy"]) > 0) & (sizes >= window)
        )
        span_starts = (
            offsets[row_indices[mark_indices]] + starts[mark_indices] + bit_indices
        )
        span_ends = np.sort(
            np.concatenate([span_starts + window, offsets[duplicate_rows + 1]])
        )
        span_starts = np.sort(np.concatenate([span_starts, offsets[duplicate_rows]]))

        row_indices = np.searchsorted(offsets, span_starts, "right") - 1
        is_new_span = run_start_mask(row_indices) | (
            span_starts > np.roll(span_ends, 1)
        )
        row_indices = row_indices[is_new_span]
        span_starts = span_starts[is_new_span]
        span_ends = span_ends[np.roll(is_new_span, -1)]
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(span_starts, span_ends - span_starts)] = False
        removed_bytes = np.bincount(
            row_indices, span_ends - span_starts, len(chunk)
        ).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [span_starts - offsets[row_indices], span_ends - offsets[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "spans": to_list_array(
                    spans, np.bincount(row_indices, minlength=len(chunk))
                ),
                "kept": anchors.to_binary_array(
                    data[keep_mask], lengths_to_offsets(sizes - removed_bytes)
                ),
            }
        )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive
    ``end`` byte offsets) and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.

    Matches are computed on the original input and never cross document boundaries. The earliest document keeps all
    its occurrences of a passage. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Nothing is removed from null, empty or short texts, and long texts are searched without truncation.
    """
    if min_bytes < anchors.HASH_WORD_BYTES:
        raise ValueError(f"A passage needs at least {anchors.HASH_WORD_BYTES} bytes")
    # With the id in the join key, only a text's first document matches, and its duplicates spread across all tasks.
    join_keys = {"digest": text_digest(), "first": id_sort_key()}
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns(join_keys)
    originals = _mark_duplicate_spans(docs, min_bytes).withColumn(
        "original", F.lit(True)
    )
    is_copy = F.isnull("original").alias("is_copy")
    marked = keyed_docs.join(originals, list(join_keys), "left").select(
        "doc_id", "text", is_copy, "marks"
    )
    return marked.mapInArrow(partial(_remove_marked_spans, min_bytes), RESULT)
