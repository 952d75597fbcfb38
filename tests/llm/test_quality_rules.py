"""Test quality signals against a Python reference, and the false rejection bound. Texts and corruptions are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from caselake.llm.quality_rules import (
    RiskPolicy,
    binomial_cdf,
    drop_low_quality,
    evaluate_quality,
)
from caselake.runtime import literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def _reference_base_rules(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    repeated_phrase = " ".join(f"w{n}" for n in range(15))
    texts = [
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\n \nx\n \nx \nx\r\n\x1c\n\x1c",
        "<#> *$% &|",
        "a\vb\fc\x85d",
    ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (49, 50)]
    texts += [
        f"{repeated_phrase} {' '.join(map(str, range(n_words)))} {repeated_phrase}"
        for n_words in (29, 30)
    ]
    rows = [(*row, None) for row in [*enumerate(texts), *make_edge_case_documents(rng)]]
    evaluated_df = evaluate_quality(
        documents(spark, rows, "lang string"), literal_table(spark, [], LABEL_SCHEMA)
    ).documents
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    assert to_multiset(evaluated_df.select(columns)) == to_multiset(
        (doc_id, *_reference_base_rules(text)) for doc_id, text, _ in rows
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents (every fifth one corrupted) and labels for even IDs. 'rare' has too few to certify a cutoff."""
    rng = random.Random(1)
    corruptions = [str.upper, lambda text: text.replace(" ", " ## ")]
    rows = []
    for doc_id in range(2460):
        text = generate_text(rng, rng.randint(50, 90))
        lang = "rare" if doc_id >= 2400 else rng.choice(["en", None])
        rows.append(
            (doc_id, text if doc_id % 5 else rng.choice(corruptions)(text), lang)
        )
    rows += [(doc_id, rows[2401][1], "rare") for doc_id in range(3001, 4000, 5)]
    labels = [
        (doc_id, int(doc_id % 5 > 0))
        for doc_id, _, _ in rows
        if doc_id % 2 == 0 or doc_id > 3000
    ]
    labels += [(None, 0), (1, None), (2, 0), labels[0]]
    return documents(spark, [*rows, rows[1]], "lang string"), literal_table(
        spark, labels, LABEL_SCHEMA
    )


def test_certified_cutoffs_reject_corrupted_and_keep_good_documents(labelled):
    report = evaluate_quality(*labelled)
    certified_cutoffs = report.cutoffs.collect()
    assert {row.stratum for row in certified_cutoffs} == {"en", None}
    for row in certified_cutoffs:
        assert row.p_value == pytest.approx(
            binomial_cdf(row.good_rejected, row.good, 0.05)
        )
        assert row.p_value <= 0.05 / 3
    held_out_rows = report.documents.filter(
        "doc_id % 2 = 1 AND doc_id < 2400"
    ).collect()
    assert not any(row.kept for row in held_out_rows if row.doc_id % 5 == 0)
    assert sum(not row.kept for row in held_out_rows if row.doc_id % 5) <= 5
    assert all(row.kept != bool(row.failed_rules) for row in held_out_rows)
    assert report.documents.filter("doc_id >= 2400 AND NOT kept").count() == 0


def test_rejects_nothing_when_labels_cannot_certify_risk_bound(labelled):
    docs, labels_df = labelled
    filtered_df = drop_low_quality(
        docs, labels_df, RiskPolicy(max_false_rejection=0.001)
    )
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, docs.count())


def test_empty_input_returns_no_rows(spark, labelled):
    assert (
        drop_low_quality(documents(spark, [], "lang string"), labelled[1]).count() == 0
    )


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 59), (3, 100), (40, 1000), (7, 7)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)
