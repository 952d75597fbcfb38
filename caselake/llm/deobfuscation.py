"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each character can be kept, replaced with a letter it resembles, or deleted, and these options form a lattice.
The channel model scores each edit, a character language model trained on the corpus scores the restored text, and
the Viterbi algorithm finds the lowest-cost path. Costs are in hundredths of a nat.

All paths converge ``ORDER`` - 1 characters after the last ambiguous position, so each ambiguous segment is decoded
independently, vectorized across all segments in a batch.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    to_int64_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
    iter_text_chunks,
)

ORDER, SYMBOL_BITS = 4, 5
SYMBOLS = 1 << SYMBOL_BITS
GRAMS = 1 << (ORDER * SYMBOL_BITS)
STATE_BITS = (ORDER - 1) * SYMBOL_BITS
# Symbols 1 to 26 are the letters a to z, ignoring accents. All other characters map to these classes.
BLANK = 0
OTHER_LETTER = 27
DIGIT = 28
SIGN = 29
PUNCTUATION = 30

# The letters that each character can represent in leetspeak.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"
HOMOGLYPH_COST = 150
# Deletion costs: in a run of three or more, in a pair, between spaced-out letters, and for a separator in a word.
STRETCH_COST = 50
DOUBLE_COST = 500
SPACING_COST = 50
BREAK_COST = 500
IMPOSSIBLE_COST = -1
# Longer segments are not real words and are split for decoding. This bounds the step count and the path cost.
LONGEST_STRETCH, COST_BITS = 96, 21
CHUNK_BYTES = 1 << 20
# Code points at or above this value all map to OTHER_LETTER.
SYMBOL_TABLE_SIZE = 0x3040


def _char_to_symbol(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0].lower()[0]
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    if character.isalnum():
        return OTHER_LETTER if character.isalpha() else DIGIT
    return (
        BLANK
        if character.isspace()
        else SIGN if character in HOMOGLYPHS else PUNCTUATION
    )


SYMBOL_TABLE = np.array(
    [
        *(_char_to_symbol(chr(code_point)) for code_point in range(SYMBOL_TABLE_SIZE)),
        OTHER_LETTER,
    ],
    np.uint8,
)
HOMOGLYPH_TABLE = np.array(
    [
        list(HOMOGLYPHS.get(chr(code_point), "").ljust(2, "\0").encode())
        for code_point in range(128)
    ],
    np.uint8,
)
IS_SEPARATOR = np.array([chr(code_point) in SEPARATORS for code_point in range(128)])
TEXT_PADDING = "\n" * ORDER


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's start offset. Padding keeps contexts from spanning texts."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    code_points = np.frombuffer(
        TEXT_PADDING.join(["", *strings, ""]).encode("utf-32-le"), np.int32
    )
    return (
        code_points,
        lengths_to_offsets([len(string) + ORDER for string in strings]) + ORDER,
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count each n-gram of ``ORDER`` symbols, including the padding after each text."""
    symbols = SYMBOL_TABLE.take(_to_code_points(texts)[0], mode="clip")[1:]
    ngrams = np.zeros(len(symbols) - ORDER + 1, np.int32)
    for offset in range(ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    return np.bincount(ngrams, minlength=GRAMS)


def model_from_counts(counts: np.ndarray) -> np.ndarray:
    """Compute the cost of each symbol given each context, using Witten-Bell smoothing with a uniform base."""
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        num_types = np.maximum(
            1, np.count_nonzero(ngram_counts, axis=-1, keepdims=True)
        )
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return np.round(-100 * np.log(probs)).astype(np.int16).ravel()


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train a character language model on the ``text`` column. Its size is fixed at ``GRAMS`` two-byte costs."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(GRAMS, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += count_ngrams(chunk["text"])
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return model_from_counts(
        np.bincount(
            to_int64_array(totals["gram"]), to_int64_array(totals["count"]), GRAMS
        )
    )


def _dilate_mask(mask: np.ndarray, *shifts: int) -> np.ndarray:
    return np.logical_or.reduce([np.roll(mask, shift) for shift in shifts])


def apply_channel_model(
    code_points: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the characters that may be homoglyphs of a letter, and each character's deletion cost."""
    is_letter = (symbols > BLANK) & (symbols <= OTHER_LETTER)
    is_homoglyph = ((symbols == DIGIT) | (symbols == SIGN)) & _dilate_mask(
        is_letter, -3, -2, -1, 1, 2, 3
    )
    is_word_char = is_letter | is_homoglyph
    is_isolated = is_word_char & ~_dilate_mask(is_word_char, -1, 1)
    is_inner_separator = (
        IS_SEPARATOR.take(code_points, mode="clip")
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )
    is_spacing = is_inner_separator & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    case_folded = code_points | 0x20
    is_repeat = (
        is_word_char
        & (case_folded == np.roll(case_folded, 1))
        & (symbols == np.roll(symbols, 1))
    )

    deletion_costs = np.full(len(code_points), IMPOSSIBLE_COST, np.int16)
    deletion_costs[is_inner_separator & (symbols != BLANK)] = BREAK_COST
    deletion_costs[is_spacing & _dilate_mask(is_spacing, -2, 2)] = SPACING_COST
    deletion_costs[is_repeat] = DOUBLE_COST
    deletion_costs[is_repeat & _dilate_mask(is_repeat, -1, 1)] = STRETCH_COST
    return is_homoglyph, deletion_costs


def _viterbi(
    model: np.ndarray,
    emissions: np.ndarray,
    costs: np.ndarray,
    lengths: np.ndarray,
    states: np.ndarray,
):
    """Return the best option at each position of concatenated lattices, given their ``lengths`` and initial ``states``.

    ``emissions`` and ``costs`` have one row per position and one column per option; a negative symbol emits nothing.
    """
    starts = lengths_to_offsets(lengths)
    lattice_ids = np.arange(len(lengths))
    path_costs = np.zeros(len(lengths), np.int64)
    backpointers = []
    while len(lattice_ids):
        positions = starts[lattice_ids] + len(backpointers)
        parents, options = np.nonzero(costs[positions] != IMPOSSIBLE_COST)
        lattice_ids = lattice_ids[parents]
        positions = positions[parents]
        states = states[parents]
        symbols = emissions[positions, options]
        ngrams = states << SYMBOL_BITS | np.maximum(symbols, 0)
        path_costs = (
            path_costs[parents]
            + costs[positions, options]
            + np.where(symbols < 0, 0, model[ngrams])
        )
        states = np.where(symbols < 0, states, ngrams % (1 << STATE_BITS))

        state_keys = lattice_ids << STATE_BITS | states
        order = np.argsort(state_keys << COST_BITS | path_costs, kind="stable")
        best = order[run_start_mask(state_keys[order])]
        is_finished = positions[best] + 1 == starts[lattice_ids[best] + 1]
        finished = best[is_finished]
        active = best[~is_finished]
        finished = finished[
            np.argsort(
                lattice_ids[finished] << COST_BITS | path_costs[finished], kind="stable"
            )
        ]
        survivors = np.concatenate(
            [active, finished[run_start_mask(lattice_ids[finished])]]
        )
        backpointers.append(
            (positions[survivors], options[survivors], parents[survivors], len(active))
        )
        lattice_ids = lattice_ids[active]
        states = states[active]
        path_costs = path_costs[active]

    best_options = np.zeros(starts[-1], np.int64)
    path_indices = np.zeros(0, np.int64)
    for positions, options, parents, active in reversed(backpointers):
        path_indices = np.concatenate([path_indices, np.arange(active, len(positions))])
        best_options[positions[path_indices]] = options[path_indices]
        path_indices = parents[path_indices]
    return best_options


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely plain form of each text, independent of the rest of the batch. Nulls become empty."""
    code_points, text_starts = _to_code_points(texts)
    symbols = SYMBOL_TABLE.take(code_points, mode="clip")
    is_homoglyph, deletion_costs = apply_channel_model(code_points, symbols)
    positions = np.flatnonzero(
        _dilate_mask(is_homoglyph | (deletion_costs != IMPOSSIBLE_COST), *range(ORDER))
    )
    is_segment_start = (
        concat_ranges(
            0, run_lengths(run_start_mask(positions - np.arange(len(positions))))
        )
        % LONGEST_STRETCH
        == 0
    )
    contexts = symbols[positions[is_segment_start, None] - np.arange(1, ORDER)].astype(
        np.int64
    )
    states = (contexts << SYMBOL_BITS * np.arange(ORDER - 1)).sum(axis=1)

    substitutions = (
        HOMOGLYPH_TABLE.take(code_points[positions], axis=0, mode="clip")
        * is_homoglyph[positions, None]
    )
    candidates = np.column_stack(
        [code_points[positions], substitutions, np.full(len(positions), -1, np.int32)]
    )
    emissions = np.where(
        candidates < 0, -1, SYMBOL_TABLE.take(candidates, mode="clip").astype(np.int8)
    )
    substitution_costs = np.where(
        substitutions > 0, np.int16(HOMOGLYPH_COST), np.int16(IMPOSSIBLE_COST)
    )
    costs = np.column_stack(
        [
            np.zeros(len(positions), np.int16),
            substitution_costs,
            deletion_costs[positions],
        ]
    )
    decoded = candidates[
        np.arange(len(positions)),
        _viterbi(model, emissions, costs, run_lengths(is_segment_start), states),
    ]

    restored = code_points.copy()
    restored[positions] = decoded
    joined = restored[restored >= 0].tobytes().decode("utf-32-le")
    starts = (
        text_starts - np.searchsorted(positions[decoded < 0], text_starts)
    ).tolist()
    return pa.array(
        [
            joined[start : end - ORDER]
            for start, end in zip(starts, starts[1:], strict=False)
        ],
        pa.string(),
    )
