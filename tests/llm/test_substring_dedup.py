"""Test suffix sorting against Python's sort, and substring deduplication against brute force. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caselake.llm import anchors, postings, sample_sort, substring_dedup
from caselake.llm.difference_cover import (
    SUFFIX_MERGE_SORT,
    rank_tuples,
    with_sample_ranks,
)
from caselake.llm.packing import pack_columns, unpack
from caselake.llm.sample_sort import sort_blocks
from caselake.llm.substring_dedup import remove_repeated_passages
from caselake.llm.work import Workspace
from caselake.runtime import literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    reference_substring_dedup,
    generate_text,
)


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(postings, "FREQUENT", 8)
    monkeypatch.setattr(sample_sort, "RECORDS_PER_SAMPLE", 40)
    monkeypatch.setattr(sample_sort, "SAMPLES_PER_RANGE", 3)


def _run_substring_dedup(spark, rows, window_size):
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window_size
    ).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_rows
    ]


def test_suffixes_are_ranked_across_blocks(spark):
    rng = random.Random(0)
    blocks = [
        [rng.choices([1, 2], [9, 1], k=rng.randint(1, 40)) for _ in range(12)]
        for _ in range(5)
    ]
    rows = [
        (
            0,
            block_id,
            pack_columns(
                np.concatenate(strings),
                lengths := np.array([*map(len, strings)]),
                lengths,
            ),
        )
        for block_id, strings in enumerate(blocks)
    ]

    def build_rank_table(block, ranks):
        return pa.table({"block": [block["block"]], "ranks": [ranks]})

    with Workspace() as workspace:
        blocks_df = literal_table(spark, rows, "group long, block long, strings binary")
        ranked_df = with_sample_ranks(
            blocks_df, 40, SUFFIX_MERGE_SORT, workspace, symbol_bits=2
        )
        actual = dict(
            sort_blocks(
                ranked_df,
                SUFFIX_MERGE_SORT,
                blocks_df,
                build_rank_table,
                "block long, ranks array<long>",
                workspace,
            ).collect()
        )
    suffixes = [
        [tuple(string[start:]) for string in strings for start in range(len(string))]
        for strings in blocks
    ]
    expected_ranks = {
        suffix: rank for rank, suffix in enumerate(sorted(set().union(*suffixes)), 1)
    }
    for block_id, block_suffixes in enumerate(suffixes):
        assert actual[block_id] == [expected_ranks[suffix] for suffix in block_suffixes]


def test_ranks_tuples_too_wide_for_a_single_key():
    columns = list(np.random.default_rng(0).choice([0, 5, 1 << 61], (3, 200)))
    assert (
        rank_tuples(columns).tolist()
        == np.unique(columns, axis=1, return_inverse=True)[1].ravel().tolist()
    )


def test_pack_and_unpack_round_trip_integer_columns():
    columns = [
        np.array([0, -1, (1 << 63) - 1]),
        np.zeros(5, int),
        np.zeros(0, int),
        np.arange(70_000),
    ]
    assert [column.tolist() for column in unpack(pack_columns(*columns))] == [
        column.tolist() for column in columns
    ]


def test_fingerprints_do_not_collide_for_periodic_segments_differing_in_length_and_first_byte():
    segments = [
        bytes([first_byte]) + b" sur" * n_repeats
        for first_byte in range(256)
        for n_repeats in range(13, 19)
    ]
    data, offsets = anchors.to_byte_buffer(pa.array(segments))
    assert len(
        set(
            anchors.compute_fingerprints(
                anchors.view_as_uint64(data), offsets[:-1], np.diff(offsets), 76
            )
        )
    ) == len(segments)


def test_removes_passages_seen_in_earlier_documents(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_BLOCK", 60)
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_GROUP", 300)
    rng = random.Random(1)
    original = generate_text(rng, 300)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, n_edits) for n_edits in range(0, 40, 4)]
    texts += [
        generate_text(rng, 9) + boilerplate[rng.randrange(99) :][: rng.randrange(200)]
        for _ in range(60)
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "y" + "x" * 50,
        "x" * 500,
        "ab" * 90,
        "ba" * 40,
        "é" * 30,
        "ũ" + "é" * 25,
    ]
    texts += [
        f"{(passage := generate_text(rng, 30))} {passage}",
        "p" * 25,
        "q" * 25,
        "p" * 25 + "q" * 25,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(rng)]
    assert to_multiset(_run_substring_dedup(spark, rows, 50)) == to_multiset(
        reference_substring_dedup(rows, 50)
    )


def test_short_windows_on_binary_alphabet_with_runs_spanning_sort_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_BLOCK", 25)
    rng = random.Random(2)
    rows = [
        (rng.randrange(50), "".join(rng.choices("a\0", [6, 1], k=70)))
        for _ in range(60)
    ]
    assert to_multiset(_run_substring_dedup(spark, rows, 16)) == to_multiset(
        reference_substring_dedup(rows, 16)
    )


def test_keeps_shared_substring_one_byte_shorter_than_window(spark):
    shared = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVW"
    rows = [(doc_id, f"{doc_id}" * 9 + shared + f"{doc_id}" * 9) for doc_id in (1, 2)]
    assert to_multiset(_run_substring_dedup(spark, rows, 50)) == to_multiset(
        (doc_id, 67, (), text.encode()) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert _run_substring_dedup(spark, [], 8) == []


def test_rejects_window_too_short_to_hash(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_passages(documents(spark, []), 7)
