"""Test the Viterbi decoder against exhaustive search, and classifier accuracy on unseen texts. All insults are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caselake.llm import deobfuscation as noisy
from caselake.llm.toxicity import score_toxicity, train_toxicity_model
from caselake.runtime import literal_table
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ["blockhead", "nitwit", "oaf", "dolt"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "b l o c k h e a d": "blockhead",
    "d.o.l.t": "dolt",
    "dooooolt": "dolt",
    "0@f": "oaf",
    "n-!-t-w-1-7": "nitwit",
    "bl0ckkkkh34d": "blockhead",
}
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_text(rng, 30)}, 1984!",
        )
        for n in range(600)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(500)),
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 0),
        (9200, 0),
    ]
    docs = documents(spark, [*rows, *make_edge_case_documents(rng)])
    return train_toxicity_model(
        docs, literal_table(spark, labels, LABEL_SCHEMA), max_labelled=400
    )


def test_deobfuscates_insults_and_leaves_plain_text_unchanged(spark, model):
    plain_texts = [
        "anne deen, 1984!",
        "",
        "日本語 😀",
        generate_text(random.Random(1), 300),
    ]
    expected = {
        f"an {text} ba": f"an {decoded} ba"
        for text, decoded in OBFUSCATED_INSULTS.items()
    } | dict(zip(plain_texts, plain_texts))
    docs = documents(spark, enumerate([*expected, None]))
    assert dict(
        docs.select("text", model.restored(F.col("text"))).collect()
    ) == expected | {None: ""}


def test_viterbi_finds_minimum_cost_path(model):
    def language_model_cost(text: str) -> int:
        return int(noisy.count_ngrams(pa.array([text])) @ model.characters)

    rng = random.Random(2)
    texts = ["".join(rng.choices("nno1$ .", k=6)) for _ in range(40)]
    for text, decoded in zip(
        texts, noisy.deobfuscate(pa.array(texts), model.characters).to_pylist()
    ):
        code_points = np.array([*map(ord, text + noisy.TEXT_PADDING)])
        options = [
            [(character, 0)]
            + [
                (letter, noisy.HOMOGLYPH_COST)
                for letter in noisy.HOMOGLYPHS.get(character, "")
                if allow_homoglyph
            ]
            + [("", int(deletion_cost))] * int(deletion_cost != noisy.IMPOSSIBLE_COST)
            for character, allow_homoglyph, deletion_cost in zip(
                text,
                *noisy.apply_channel_model(
                    code_points, noisy.SYMBOL_TABLE[code_points]
                ),
            )
        ]
        channel_costs = {}
        for path in product(*options):
            candidate, cost = "".join(letter for letter, _ in path), sum(
                cost for _, cost in path
            )
            channel_costs[candidate] = min(cost, channel_costs.get(candidate, cost))
        total_costs = {
            candidate: cost + language_model_cost(candidate)
            for candidate, cost in channel_costs.items()
        }
        assert total_costs[decoded] == min(total_costs.values())


def test_classifies_unseen_texts_regardless_of_length_or_obfuscation(spark, model):
    rng = random.Random(3)
    toxic_texts = [
        f"{generate_text(rng, 40)} {insult}."
        for insult in [*INSULTS, "NITWITS", *OBFUSCATED_INSULTS]
    ]
    toxic_texts.append(f"{generate_text(rng, 30_000)} d0lt")
    clean_texts = [
        *(generate_text(rng, 200) for _ in range(50)),
        "a" * 5000,
        "1!" * 3000,
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, text) for text in clean_texts),
        *make_edge_case_documents(rng),
    ]
    scored_rows = (
        score_toxicity(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert to_multiset(
        (doc_id, score >= 0.3) for doc_id, score in scored_rows
    ) == to_multiset((doc_id, doc_id == 1) for doc_id, _ in rows)


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_toxicity_model(
        documents(spark, []), literal_table(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, [(1, "d0lt")]), model).first().score == 0
    assert score_toxicity(documents(spark, []), model).collect() == []
