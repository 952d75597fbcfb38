"""Per-text statistics used by the quality rules."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    factorize,
    to_int64_array,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_size,
)
from caselake.llm.words import TokenizedTexts, split_words

SIGNALS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_non_letters n_capitals".split()
SYMBOL_PATTERN = "[#*$%&|<>]"
BLANK_LINE_PATTERN = re.compile(r"[\x20\x09-\x0D]*")
WINDOW_WORDS = 3
CHUNK_BYTES = 2 << 20


def _repeated_word_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngram_counts = np.maximum(words.counts - WINDOW_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    ngram_ids = lengths_to_parent_indices(ngram_counts)
    for offset in range(WINDOW_WORDS):
        ngram_ids = factorize(ngram_ids << 32 | words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return covered


def _count_lines(text: str) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [
        line for line in text.split("\n") if not BLANK_LINE_PATTERN.fullmatch(line)
    ]
    return len(lines), len(lines) - len(set(lines))


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    line_counts = np.array(
        [_count_lines(text or "") for text in texts.to_numpy(zero_copy_only=False)],
        np.int64,
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(to_int64_array(vocab_values)[words.codes])

    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": words.total(_repeated_word_mask(words)),
        "n_lines": line_counts[:, 0],
        "n_non_letters": sum_per_text(
            pc.count_substring_regex(words.vocabulary, r"\PL")
        ),
        "n_capitals": sum_per_text(
            pc.count_substring_regex(words.vocabulary, r"\p{Lu}")
        ),
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def text_signals(text: Column) -> Column:
    """Return a struct column with the counts in ``SIGNALS``. All counts are 0 for a null text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, of which ``n_symbols`` are in
    ``#*$%&|<>``, ``n_non_letters`` are not letters and ``n_capitals`` are uppercase. ``n_lines`` counts non-blank
    lines, of which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    trigram that occurs more than once.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_signals(texts[chunk])
                for chunk in slices_by_size(texts, CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(compute_batch, ", ".join(f"{name} long" for name in SIGNALS))(
        text
    )
