"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest

from caselake.llm import jaccard_join, postings
from caselake.llm.components import connected_components
from caselake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from caselake.llm.partenum import compute_signatures
from caselake.llm.work import Workspace
from caselake.runtime import literal_table
from tests.llm.support import (
    reference_duplicate_clusters,
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)


def _make_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate variants of many lengths above and below the threshold, including boilerplate-heavy and chained ones."""
    texts, boilerplate = [], generate_text(rng, 90)
    for n_words in (6, 11, 17, 33, 66, 130, 400):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 30))
            for _ in range(14)
        ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(50)
    ]
    chain_words = generate_text(rng, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 150, 5)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(rng)]


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(3, "0.9", 4), (5, "0.8", 512)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, length, threshold, block
):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", block)
    rows = _make_near_duplicates(random.Random(length))
    actual_df = similarity_classes(
        documents(spark, rows),
        SimilarityConfig(length, float(threshold)),
        count_links=True,
    )
    assert to_multiset(actual_df) == to_multiset(
        reference_duplicate_clusters(rows, length, threshold)
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_sets_at_the_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(0)
    threshold = Fraction(threshold)
    for union_size in [*range(1, 140), 255, 256, 257, 1000] * 3:
        elements = rng.integers(1, 1 << 64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        offset = rng.integers(n_differing + 1)
        left = elements[offset:]
        right = elements[: union_size - n_differing + offset]
        signatures = compute_signatures(
            np.concatenate([left, right]), np.array([len(left), len(right)]), threshold
        )
        assert set(signatures.hashes[signatures.owner == 0]) & set(
            signatures.hashes[signatures.owner == 1]
        )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(1)
    first, second, third = (generate_text(rng, 200) for _ in range(3))
    expected = [(1, first), (3, second), (None, third), (7, None), (8, None), (9, " ")]
    duplicates = [
        (1, first),
        (2, first),
        (4, apply_random_edits(rng, second, 2)),
        (None, first),
        (None, third),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        docs := documents(spark, [*duplicates, *expected])
    )
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(documents(spark, []), count_links=True).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(1, 40)),
        (7, 7),
        (50, 1),
    ]
    with Workspace() as workspace:
        actual = dict(
            connected_components(
                literal_table(spark, edges, "a long, b long"), workspace
            ).collect()
        )
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(2, 40), 50], 1
    )


def test_finds_repeated_keys_across_multiple_partitioning_passes(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 100)
    monkeypatch.setattr(postings, "FAN_OUT", 4)
    monkeypatch.setattr(postings, "FREQUENT", 3)

    def extract_postings(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            keys = np.where(ids % 3 == 0, 0, ids % 2400)
            yield [keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), ids]

    repeated_df = postings.find_repeated_postings(
        spark.range(0, 3000, 1, 5), extract_postings, ["key", "id"], 3000
    )
    assert sorted(row.id for row in repeated_df.collect()) == [
        n for n in range(3000) if n % 3 == 0 or n % 2400 < 600
    ]
