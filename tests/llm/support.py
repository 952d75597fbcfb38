"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.runtime import literal_table

SYLLABLES = "an ba de en er fa ge ha in ka le ma ne on ra se ta un ve wo ñu é".split()
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = "key digest document record number count size score first tie place fit page stratum text_id a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_documents(rng: random.Random) -> list[tuple]:
    """Return null, empty, blank, very short and long texts, with null, negative, shared and duplicate IDs."""
    duplicate_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    return [
        *enumerate(
            [
                None,
                None,
                "",
                " \t\n",
                " \t\n",
                "One",
                "one",
                "ONE two",
                "É",
                "é",
                "a\u00a0b\0 😀" * 9,
            ],
            9000,
        ),
        *[(9100, duplicate_text)] * 3,
        (9100, generate_text(rng, 60)),
        (None, duplicate_text),
        *[(None, null_id_text)] * 2,
        (None, None),
        (9200, long_text),
        (-5, apply_random_edits(rng, long_text, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus name-collision columns."""
    df = literal_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    )
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"meta": F.create_map(F.lit(1), F.lit(2))}
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def by_id(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_clusters(
    rows: Sequence[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row by comparing all pairs."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text, *_ in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update([i, j])
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min((rows[member][0] for member in components[i]), key=by_id),
            link_counts[i],
        )
        for i in range(len(rows))
    ]


def reference_substring_dedup(rows: Sequence[tuple], window_size: int) -> list[tuple]:
    """Return ``doc_id``, ``n_bytes``, removed spans and remaining bytes for each row by indexing every window."""
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda row: by_id(row[0]))
    ]
    first_doc_by_window, results = {}, []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    text[start : start + window_size], doc_id
                )
                != doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
