"""Quality rules with cutoffs calibrated to bound the false rejection rate (Learn then Test).

Labelled texts are split by content hash. The training split proposes a sequence of increasingly strict cutoff sets.
On the holdout split, each stratum tests every candidate with an exact binomial test of the null hypothesis that it
rejects more good documents than allowed. Candidates are nested, so fixed-sequence testing spends the error budget
only once, and a Bonferroni correction divides it among the strata. Each stratum uses its certified candidate with
the fewest misclassifications.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.corpus import document_key, text_digest, exclude_documents
from caselake.llm.quality_signals import SIGNALS, text_signals
from caselake.llm.work import Workspace, keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Each rule is a (numerator, denominator) pair of signals. A text is rejected if the ratio exceeds the rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "non_letters": ("n_non_letters", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
# Cutoffs are searched on a log-scale grid: 2 ** (step / STEPS_PER_DOUBLING), for steps from -GRID to GRID.
STEPS_PER_DOUBLING, GRID = 8, 80
# A cutoff is proposed only if it rejects at least this many bad texts for each good one.
MIN_BAD_PER_GOOD_REJECTED = 2


@dataclass(frozen=True)
class RiskPolicy:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The rate is measured over distinct good texts that pass the base rule, and the guarantee assumes that the labelled
    texts are a random sample. ``stratum`` is the column to stratify by. ``holdout_share`` is the fraction of labelled
    texts held out for testing.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    holdout_share: float = 0.75

    def __post_init__(self):
        if not all(
            0 < value < 1
            for value in (self.max_false_rejection, self.confidence, self.holdout_share)
        ):
            raise ValueError(
                "The rejection rate, the confidence and the holdout share must lie between 0 and 1"
            )


@dataclass(frozen=True)
class QualityReport:
    """``documents`` has one result per input row. ``cutoffs`` has one row per stratum with certified cutoffs,
    including its holdout statistics: the ``good`` and ``good_rejected`` text counts, and the ``p_value``.
    """

    documents: DataFrame
    cutoffs: DataFrame


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""
    counts = np.arange(successes)
    log_ratios = np.log((trials - counts) / (counts + 1)) + math.log(
        probability / (1 - probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return min(1.0, math.exp(np.logaddexp.reduce(log_pmf)))


def _rule_ratio(rule: str) -> Column:
    return F.zeroifnull(F.try_divide(*RULES[rule]))


def _to_map_literal(cutoffs: Mapping[str, float]) -> Column:
    return F.create_map(
        *(F.lit(item) for entry in cutoffs.items() for item in entry)
    ).cast("map<string, double>")


def _exceeds_cutoffs(cutoffs: Column) -> dict[str, Column]:
    return {
        rule: F.coalesce(_rule_ratio(rule) > cutoffs[rule], F.lit(False))
        for rule in RULES
    }


def _is_rejected(cutoffs: Column) -> Column:
    return reduce(or_, _exceeds_cutoffs(cutoffs).values())


def _find_best_cutoff(texts: DataFrame) -> dict[str, float]:
    """Return the single cutoff that rejects the most bad ``texts`` per good one, or an empty dict if none qualifies."""
    steps = [
        F.coalesce(F.ceil(F.log2(_rule_ratio(rule)) * STEPS_PER_DOUBLING), F.lit(-GRID))
        for rule in RULES
    ]
    binned = texts.select("good", F.posexplode(F.array(*steps)).alias("rule", "step"))
    bin_col = F.least(F.greatest("step", F.lit(-GRID)), F.lit(GRID)) + GRID
    histogram = np.zeros((2, len(RULES), 2 * GRID + 1))
    for is_good, rule_index, bin_index, count in (
        binned.groupBy("good", "rule", bin_col).count().collect()
    ):
        histogram[int(is_good), rule_index, bin_index] = count
    bad_rejected, good_rejected = histogram.sum(
        axis=2, keepdims=True
    ) - histogram.cumsum(axis=2)
    scores = bad_rejected / (good_rejected + 1)
    rule_index = int(scores.max(axis=1).argmax())
    if scores[rule_index].max() < MIN_BAD_PER_GOOD_REJECTED:
        return {}
    # Break ties with the cutoff closest to the midpoint, which leaves the widest margin on both sides.
    best = 2.0 ** (
        (np.flatnonzero(scores[rule_index] == scores[rule_index].max()) - GRID)
        / STEPS_PER_DOUBLING
    )
    return {
        list(RULES)[rule_index]: float(
            best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]
        )
    }


def _propose_cutoff_sequence(texts: DataFrame) -> list[dict[str, float]]:
    """Greedily build nested cutoff sets, starting from the empty set. Each rejects everything the previous one does."""
    candidates: list[dict[str, float]] = [{}]
    while next_cutoff := _find_best_cutoff(
        texts.filter(~_is_rejected(_to_map_literal(candidates[-1])))
    ):
        if next_cutoff.items() <= candidates[-1].items():
            break
        candidates.append(candidates[-1] | next_cutoff)
    return candidates


def _certify_cutoffs(
    holdout: DataFrame, candidates: Sequence[Mapping[str, float]], policy: RiskPolicy
) -> DataFrame:
    def compute_p_values(rejected_counts: pa.Array, good_counts: pa.Array) -> pa.Array:
        pairs = zip(rejected_counts.to_pylist(), good_counts.to_pylist(), strict=True)
        return pa.array(
            [binomial_cdf(*pair, policy.max_false_rejection) for pair in pairs],
            pa.float64(),
        )

    cutoffs = F.array(*map(_to_map_literal, candidates))[F.col("rung")]
    is_good = F.col("good")
    is_rejected = _is_rejected(cutoffs)
    exploded = holdout.withColumn(
        "rung", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))
    )
    outcomes = exploded.groupBy("stratum", "rung").agg(
        F.count_if(is_good).alias("good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(is_good == is_rejected).alias("errors"),
    )
    n_strata = max(1, holdout.select("stratum").distinct().count())
    tested = outcomes.withColumn(
        "p_value", F.arrow_udf(compute_p_values, "double")("good_rejected", "good")
    )
    certified = tested.filter(F.col("p_value") <= (1 - policy.confidence) / n_strata)
    best = F.min(F.struct("errors", "rung", "good", "good_rejected", "p_value")).alias(
        "best"
    )
    selected = certified.groupBy("stratum").agg(best).select("stratum", "best.*")
    return selected.select(
        "stratum", cutoffs.alias("cutoffs"), "good", "good_rejected", "p_value"
    )


def _calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Calibrate cutoffs per stratum. Texts are deduplicated first, as the binomial test needs independent trials."""
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    labelled = signals_df.filter("NOT base_failed").join(doc_labels, "doc_id")
    texts = labelled.groupBy("digest", "stratum", *SIGNALS).agg(
        (F.max("quality") == 1).alias("good")
    )
    is_holdout = (
        F.pmod(F.xxhash64("digest"), F.lit(10_000)) < policy.holdout_share * 10_000
    )
    with Workspace() as workspace:
        texts = workspace.store(texts)
        return keep(
            _certify_cutoffs(
                texts.filter(is_holdout),
                _propose_cutoff_sequence(texts.filter(~is_holdout)),
                policy,
            )
        )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> QualityReport:
    """Evaluate every row of ``docs``. ``labels`` maps a subset of ``doc_id`` values to ``quality`` 1 (good) or 0 (bad).

    Each result row has ``key``, ``doc_id``, the signals, ``base_failed``, ``failed_rules`` and ``kept``. The base rule
    rejects texts under 50 words (including null and empty texts) and texts with over half of their words in repeated
    windows. Other texts are kept unless they exceed a cutoff certified for their stratum. Null is treated as a regular
    stratum. Only the base rule applies to a stratum with too few labels to certify a cutoff, or if there are no labels
    at all. Labels with a null value or id are ignored, a text with conflicting labels counts as good, and duplicate
    rows all get the same result.
    """
    signals_df = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        F.col(policy.stratum).alias("stratum"),
        text_signals(F.col("text")).alias("signals"),
    ).select("doc_id", "digest", "stratum", "signals.*")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    signals_df = keep(signals_df.withColumn("base_failed", base_failed))

    cutoffs = _calibrate_cutoffs(signals_df, labels, policy)
    stratum_cutoffs = cutoffs.select(F.col("stratum").alias("certified"), "cutoffs")
    joined = signals_df.join(
        stratum_cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left"
    )
    failed_rules = [
        F.when(exceeded, rule)
        for rule, exceeded in _exceeds_cutoffs(F.col("cutoffs")).items()
    ]
    documents = joined.select(
        document_key("stratum", digest=F.col("digest")).alias("key"),
        "doc_id",
        *SIGNALS,
        "base_failed",
        F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
        (~F.col("base_failed") & ~_is_rejected(F.col("cutoffs"))).alias("kept"),
    )
    return QualityReport(documents, cutoffs)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all their columns."""
    rejected = evaluate_quality(docs, labels, policy).documents.filter("NOT kept")
    return exclude_documents(
        docs, document_key(policy.stratum), keep(rejected.select("key").distinct())
    )
