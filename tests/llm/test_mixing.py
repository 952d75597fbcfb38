"""Test mix targets against hand-computed values, and quotas against sequential Sainte-Laguë apportionment."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselake.llm import mixing
from caselake.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from caselake.runtime import literal_table
from tests.llm.support import assert_native_plan, to_multiset, documents

MIX_RULE = MixConfig(block_words=10, blocks_per_shard=40)
# Word count per source, sorted by name. The weights are 3, 1, 2, 3 and 1, and the total budget is 4,500 words.
# 'B' and 'é' are capped at twice their size, which leaves 3,900 words for the other three.
SOURCE_SIZES = {"B": 300, "a": 1000, "c": 1100, "é": 0, None: 600}
TARGET_SIZES = {"B": 600, "a": 975, "c": 1950, "é": 0, None: 975}


def _rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for source, remaining_words in SOURCE_SIZES.items():
        rows += [(None, None, source), (len(rows), " ", source)]
        while remaining_words:
            n_words = min(remaining_words // 2, rng.randint(1, 30))
            rows += [
                (len(rows), "w " * n_words, source),
                (len(rows) + (n_words % 5 > 0), "w " * n_words, source),
            ]
            remaining_words -= 2 * n_words
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, _rows(), "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX_RULE)


def test_source_totals_are_within_one_block_of_targets(mix):
    assert_native_plan(mix.documents)
    planned_rows = mix.documents.collect()
    sampled_words = Counter()
    assert to_multiset((row.doc_id, row.source) for row in planned_rows) == to_multiset(
        (row[0], row[2]) for row in _rows()
    )
    for row in planned_rows:
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            pytest.approx(TARGET_SIZES[row.source]),
        )
        full_epochs = TARGET_SIZES[row.source] // max(SOURCE_SIZES[row.source], 1)
        assert full_epochs * row.size <= row.taken <= min(2, full_epochs + 1) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= MIX_RULE.block_words
        for source, target in TARGET_SIZES.items()
    )


def test_quotas_match_sainte_lague_apportionment(mix):
    allocated_blocks, expected = Counter(), Counter()
    for position in range(450):
        eligible_sources = [
            source
            for source in (None, "B", "a", "c")
            if allocated_blocks[source] * 10 < 2 * SOURCE_SIZES[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: TARGET_SIZES[source]
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        expected[position // 40, selected_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == expected


def test_each_slot_has_one_full_block_from_one_source(mix):
    blocks_df = mix.spans.groupBy("shard", "slot").agg(
        F.sum("words"), F.size(F.collect_set(F.struct("source")))
    )
    assert to_multiset(blocks_df) == to_multiset(
        (*divmod(position, 40), 10, 1) for position in range(450)
    )


def test_sampled_word_counts_match_span_totals(mix):
    sampled_df = (
        mix.documents.filter("taken > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("taken"))
    )
    assert to_multiset(sampled_df) == to_multiset(
        mix.spans.groupBy("doc_id", "source").agg(F.sum("words"))
    )


def test_source_quota_is_filled_in_document_order(mix):
    source_blocks = Counter()
    source_offsets = Counter()
    for _, source, count in mix.quotas.collect():
        source_blocks[source] += count
    for row in mix.documents.orderBy("number").collect():
        remaining_words = (
            source_blocks[row.source] * MIX_RULE.block_words
            - source_offsets[row.source]
        )
        assert row.taken == sum(
            min(row.size, max(remaining_words - epoch * row.source_size, 0))
            for epoch in range(2)
        )
        source_offsets[row.source] += row.size


def test_sampled_word_counts_include_only_words_assigned_to_slots(monkeypatch, docs):
    original_fill_seats = mixing._fill_seats
    monkeypatch.setattr(
        mixing,
        "_fill_seats",
        lambda *args: original_fill_seats(*args).filter("shard = 0"),
    )
    planned_df = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX_RULE
    ).documents
    assert (
        planned_df.agg(F.sum("taken")).first()[0]
        == MIX_RULE.blocks_per_shard * MIX_RULE.block_words
    )


def test_spans_are_independent_of_partitioning_and_cell_size(spark, monkeypatch, mix):
    monkeypatch.setattr(mixing, "CELL", 7)
    docs = documents(spark, _rows()[::-1], "source string").repartition(3)
    assert to_multiset(
        plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX_RULE).spans
    ) == to_multiset(mix.spans)


def test_mix_documents_emits_full_row_each_time_it_is_sampled(spark, docs):
    weights_df = literal_table(
        spark,
        [("B", 1.0), (None, 1.0), ("a", 0.0), ("gone", 5.0)],
        "source string, weight double",
    )
    mixed_df = mix_documents(docs, weights_df, MIX_RULE)
    assert mixed_df.columns == docs.columns
    expected = [
        row for row in _rows() if row[2] in ("B", None) and (row[1] or "").strip()
    ] * 2
    assert to_multiset(mixed_df.select("doc_id", "text", "source")) == to_multiset(
        expected
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], "source string")
    assert mix_documents(docs, assign_cyclic_weights(docs, (1,))).count() == 0
