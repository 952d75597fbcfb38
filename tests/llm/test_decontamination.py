"""Test WAND retrieval against exhaustive scoring, and leak detection on synthetic contaminated documents."""

import random

import numpy as np
import pytest

from caselake.llm.decontamination import (
    LeakRule,
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from caselake.llm.wand import BlockMaxIndex
from caselake.runtime import literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 150, 400, 900])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 100, (60, 45)) * (
        rng.random((60, 45)) < 3 / np.arange(3, 63)[:, None]
    )
    impacts[np.arange(60), np.arange(60) % 45] = 50
    query_term_mask = rng.random((300, 60)) < rng.random((300, 1))
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    scores = query_term_mask @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert sorted(index.search(*np.nonzero(query_term_mask), threshold)) == expected


def test_wand_applies_per_entry_thresholds():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 100, (60, 45)) * (rng.random((60, 45)) < 0.2)
    impacts[np.arange(60), np.arange(60) % 45] = 50
    query_term_mask = rng.random((300, 60)) < rng.random((300, 1))
    thresholds = rng.integers(1, 700, 45)
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    scores = query_term_mask @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in np.argwhere(scores >= thresholds)
    ]
    assert sorted(index.search(*np.nonzero(query_term_mask), thresholds)) == expected


@pytest.fixture(scope="module")
def planted(spark):
    """Return benchmark items, document rows, and a mapping from contaminated document ID to leaked item ID."""
    rng = random.Random(0)
    items = [
        (
            item_id,
            generate_text(rng, 15 + 4 * item_id) + "?",
            generate_text(rng, 1 + item_id),
        )
        for item_id in range(12)
    ]
    items[11] = (11, generate_text(rng, 400), generate_text(rng, 200))
    texts = [f"{question} {answer}" for _, question, answer in items]
    contaminated = [
        (
            item_id,
            f"{generate_text(rng, 7 * item_id)} {texts[item_id]} {generate_text(rng, 150)}",
        )
        for item_id in range(12)
    ]
    contaminated += [
        (9, f"{generate_text(rng, offset)} {texts[9]}") for offset in range(60, 200, 9)
    ]
    contaminated += [
        (3, texts[3].upper().replace(" ", " -- ")),
        (8, apply_random_edits(rng, texts[8], 2)),
        (5, f"{generate_text(rng, 20_000)} {items[5][1]}"),
    ]
    clean = [
        *(generate_text(rng, 500) for _ in range(10)),
        " ".join(rng.sample(texts[6].split(), 40)),
        " ".join(texts[7].split()[:7]),
        items[2][2],
    ]
    rows = [
        *enumerate([text for _, text in contaminated] + clean),
        (0, contaminated[0][1]),
        *make_edge_case_documents(rng),
    ]
    items += [items[0], (None, None, None), (20, "", "an"), (21, "an ba", None)]
    return (
        literal_table(spark, items, ITEM_SCHEMA),
        rows,
        {doc_id: item_id for doc_id, (item_id, _) in enumerate(contaminated)},
    )


def test_report_flags_only_contaminated_documents(spark, planted):
    items_df, rows, leaks = planted
    report_df = contamination_report(documents(spark, rows), items_df).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert to_multiset(report_df) == to_multiset(
        (doc_id, doc_id in leaks, int(doc_id in leaks), leaks.get(doc_id))
        for doc_id, _ in rows
    )


@pytest.fixture(scope="module")
def uneven():
    """Return synthetic items as (question words, answer words) pairs of very different lengths."""
    rng = random.Random(1)
    word_counts = [(13, 45), (45, 14), (6, 50), (150, 90), (20, 40)]
    return [
        tuple(generate_text(rng, n_words).split() for n_words in pair)
        for pair in word_counts
    ]


def _find_contaminated(
    spark, qa_pairs: list[tuple], excerpts: list[list[str]]
) -> list[tuple]:
    """Embed each excerpt in synthetic text and return (excerpt index, item ID) for those flagged as contaminated."""
    rng = random.Random(2)
    items_df = literal_table(
        spark,
        [(item_id, *map(" ".join, pair)) for item_id, pair in enumerate(qa_pairs)],
        ITEM_SCHEMA,
    )
    # The delimiter words appear in no item, so the surrounding text cannot extend a match by chance.
    delimited_excerpts = [f"quote {' '.join(excerpt)} unquote" for excerpt in excerpts]
    texts = [
        f"{generate_text(rng, rng.randrange(200))} {delimited} {generate_text(rng, 90)}"
        for delimited in delimited_excerpts
    ]
    report_df = contamination_report(documents(spark, list(enumerate(texts))), items_df)
    return sorted(
        map(
            tuple,
            report_df.filter("contaminated").select("doc_id", "item_id").collect(),
        )
    )


def test_detects_leak_of_only_the_shorter_item_part(spark, uneven):
    reworded = [
        word if position % 7 != 6 else "other"
        for position, word in enumerate(uneven[4][0])
    ]
    assert _find_contaminated(
        spark, uneven, [uneven[0][0], uneven[1][1], reworded, uneven[2][0]]
    ) == [(0, 0), (1, 1), (2, 4)]


def test_flags_every_13_gram_and_no_12_gram(spark, uneven):
    item_words = [question + answer for question, answer in uneven]
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, words in enumerate(item_words)
        for start in range(len(words) - 12)
    ]
    excerpts = [ngram for _, ngram in ngrams] + [ngram[:12] for _, ngram in ngrams]
    assert _find_contaminated(spark, uneven, excerpts) == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(ngrams)
    ]


def test_flags_ngram_with_few_distinct_words(spark, uneven):
    repetitive_words = ["la"] * 6 + ["di"] + ["la"] * 6
    assert _find_contaminated(
        spark, [(repetitive_words, uneven[0][1])], [repetitive_words]
    ) == [(0, 0)]


def test_leak_rule_rejects_passage_too_short_for_ngram():
    with pytest.raises(ValueError, match="half a passage"):
        LeakRule(passage_words=24)


def test_drop_contaminated_preserves_clean_rows(spark, planted):
    items_df, rows, leaks = planted
    clean_df = drop_contaminated(docs := documents(spark, rows), items_df)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[0] not in leaks
    )


def test_multi_pass_search_matches_single_pass(spark, planted):
    items_df, rows, _ = planted
    docs = documents(spark, rows)
    assert to_multiset(find_leaks(docs, items_df, words_per_index=400)) == to_multiset(
        find_leaks(docs, items_df)
    )


def test_empty_benchmark_or_corpus_has_no_leaks(spark, planted):
    assert (
        drop_contaminated(
            documents(spark, [(1, "an ba")]), literal_table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert contamination_report(documents(spark, []), planted[0]).count() == 0


def test_split_uses_last_sentence_as_answer(spark):
    texts = [
        (1, "It is 3.5. Why?  It rains. "),
        (2, "One sentence."),
        (3, None),
        (4, "Add them\n4"),
    ]
    split_df = split_question_answer(
        literal_table(spark, texts, "item_id long, text string")
    )
    expected = [
        (1, "It is 3.5. Why?  ", "It rains. "),
        (2, "One sentence.", ""),
        (3, "", ""),
        (4, "Add them\n", "4"),
    ]
    assert to_multiset(split_df) == to_multiset(expected)
