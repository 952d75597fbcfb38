"""Tokenize batches of text into dictionary-encoded words, so string operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caselake.llm.arrays import to_int64_array, lengths_to_offsets, concat_ranges

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text ``i`` are ``vocabulary[codes[offsets[i] : offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pc.dictionary_encode(tokens.flatten())
    codes = to_int64_array(encoded.indices)
    is_word = (to_int64_array(pc.binary_length(encoded.dictionary)) > 0)[codes]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(to_int64_array(pc.list_value_length(tokens)))
    ]
    return TokenizedTexts(codes[is_word], offsets, encoded.dictionary)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase alphanumeric terms."""
    words = split_words(texts)
    terms = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), NON_ALPHANUMERIC_PATTERN, " "
        )
    )
    terms_per_word = terms.counts[words.codes]
    codes = terms.codes[concat_ranges(terms.offsets[words.codes], terms_per_word)]
    return TokenizedTexts(
        codes, lengths_to_offsets(terms_per_word)[words.offsets], terms.vocabulary
    )
