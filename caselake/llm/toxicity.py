"""Toxicity scoring on deobfuscated text.

A single abusive word makes a text toxic regardless of its length, so the classifier is a noisy-OR model: each feature
has an independent probability of making the text toxic. Features (``cue`` in the data) are whole words and word
prefixes learned from labels; there is no predefined word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    to_list_array,
    to_int64_array,
    lengths_to_parent_indices,
    run_start_mask,
    slices_by_size,
)
from caselake.llm.corpus import text_digest, text_or_empty
from caselake.llm.deobfuscation import CHUNK_BYTES, deobfuscate, train_character_model
from caselake.llm.words import TokenizedTexts, split_terms
from caselake.llm.work import Workspace

PREFIX_LENGTHS = (4, 5, 6)
# Minimum log-likelihood ratio by which texts with a feature must be more toxic than the baseline.
MIN_EVIDENCE = 5
# Each toxic label is attributed to the text's features in proportion to their current attribution times their
# precision to this power. A few iterations suppress features that merely co-occur with toxic ones, such as the other
# words of a heavily duplicated text.
BLAME_PASSES, PRECISION_POWER = 3, 8


def _extract_features(terms: pa.Array) -> pa.Array:
    """Return all terms' features, grouped by type. Whole words end in a space; prefixes of too-short terms are null."""
    lengths = pc.utf8_length(terms)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terms, 0, length),
            None,
        )
        for length in PREFIX_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(terms, "", " "), *prefixes])


def _find_known_features(
    words: TokenizedTexts, known_features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the ``known_features`` found in each text."""
    feature_indices = to_int64_array(
        pc.index_in(_extract_features(words.vocabulary), known_features).fill_null(-1)
    )
    feature_indices = feature_indices.reshape(len(PREFIX_LENGTHS) + 1, -1)[
        :, words.codes
    ]
    pairs = np.sort(
        (lengths_to_parent_indices(words.counts) << 32 | feature_indices)[
            feature_indices >= 0
        ]
    )
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _apply_chunked_udf(func, return_type: str, text: Column) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slices_by_size(texts, CHUNK_BYTES)]
        )

    return F.arrow_udf(apply, return_type)(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``characters`` is the character model used for deobfuscation, ``cues`` holds the features, ``chances`` their
    probabilities, and ``base`` the baseline probability that applies to every text.
    """

    characters: np.ndarray
    cues: pa.Array
    chances: np.ndarray
    base: float

    def restored(self, text: Column) -> Column:
        """Deobfuscate the text by undoing leetspeak, inserted spacing and character repetition."""
        return _apply_chunked_udf(
            lambda texts: deobfuscate(texts, self.characters), "string", text
        )

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 based solely on the full text. Null and empty texts get the base score."""
        return _apply_chunked_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = _find_known_features(
            split_terms(deobfuscate(texts, self.characters)), self.cues
        )
        non_toxic_prob = np.exp(
            np.bincount(
                text_indices, np.log1p(-self.chances[feature_indices]), len(texts)
            )
        )
        return pa.array(1 - (1 - self.base) * non_toxic_prob)


def _distinct_features(char_model: np.ndarray) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        words = split_terms(deobfuscate(texts, char_model))
        text_indices, feature_indices = _find_known_features(
            words,
            features := pc.unique(_extract_features(words.vocabulary)).drop_null(),
        )
        return to_list_array(
            features.take(feature_indices),
            np.bincount(text_indices, minlength=len(texts)),
        )

    return _apply_chunked_udf(featurize, "array<string>", F.col("text"))


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts and labels for a hash-based sample of up to ``limit`` labelled ids."""
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return labelled.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))


def _select_significant_features(feature_counts: DataFrame) -> DataFrame:
    """Select features whose smoothed precision exceeds 0.5 and is significantly above the average over all features."""
    total_count, toxic_count = feature_counts.agg(
        F.sum("texts"), F.sum("toxic_texts")
    ).first()
    prior = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    toxic = F.col("toxic_texts")
    clean = F.col("texts") - F.col("toxic_texts")
    precision = (toxic + prior) / (F.col("texts") + 1)
    log_likelihood_ratio = toxic * F.log(precision / prior) + clean * F.log(
        (1 - precision) / (1 - prior)
    )
    feature_stats = feature_counts.select(
        "cue",
        clean.alias("clean"),
        precision.alias("precision"),
        log_likelihood_ratio.alias("evidence"),
    )
    return feature_stats.filter(
        (F.col("precision") > 0.5) & (F.col("evidence") >= MIN_EVIDENCE)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on those with a ``toxic`` label of 0 or 1.

    At most ``max_labelled`` labelled ids are used, which bounds the broadcast size and the number of features
    collected to the driver. Duplicate texts count once, a text with conflicting labels is treated as toxic, and null
    labels and ids are ignored. If there are no toxic labels, every text scores 0.
    """
    char_model = train_character_model(docs)
    with Workspace() as workspace:
        examples = _examples(docs, labels, max_labelled)
        features = _distinct_features(char_model).alias("cues")
        examples = workspace.store(
            examples.select(text_digest().alias("example"), "toxic", features)
        )
        occurrences = examples.select(
            "example", "toxic", F.explode("cues").alias("cue")
        )
        count_aggs = [
            F.count("*").alias("texts"),
            F.zeroifnull(F.sum("toxic")).alias("toxic_texts"),
        ]
        feature_counts = workspace.store(
            occurrences.groupBy("cue").agg(*count_aggs).filter("texts > 2")
        )
        candidates = workspace.store(_select_significant_features(feature_counts))
        occurrences = workspace.store(occurrences.join(candidates, "cue"))

        attributions = candidates.select("cue", F.col("evidence").alias("blame"))
        for _ in range(BLAME_PASSES):
            weight = F.col("blame") * F.col("precision") ** PRECISION_POWER
            normalized_weight = weight / F.sum(weight).over(
                Window.partitionBy("example")
            )
            contributions = (
                occurrences.filter("toxic = 1")
                .join(attributions, "cue")
                .select("cue", normalized_weight.alias("share"))
            )
            attributions = workspace.store(
                contributions.groupBy("cue").agg(F.sum("share").alias("blame"))
            )
        probability = F.col("blame") / (F.col("blame") + F.col("clean") + 1)
        feature_probs = (
            candidates.join(attributions, "cue")
            .select("cue", probability.alias("chance"))
            .toArrow()
            .sort_by("cue")
        )
        num_unmatched, num_unmatched_toxic = (
            examples.select("example", "toxic")
            .join(occurrences, "example", "anti")
            .agg(*count_aggs)
            .first()
        )
    base_rate = num_unmatched_toxic / (num_unmatched + 1)
    return ToxicityModel(
        char_model,
        feature_probs["cue"].combine_chunks(),
        feature_probs["chance"].to_numpy(),
        base_rate,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` to every row of ``docs``, including duplicates, replacing any existing ``score``."""
    return docs.withColumn("score", model.score(F.col("text")))
