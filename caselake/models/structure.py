"""Principal component analysis and latent class analysis of binary columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from caselake.models.patterns import PatternCounts, count_patterns
from caselake.operators.sampling import DEFAULT_SEED
from caselake.records import FLAG_COLUMNS
from caselake.runtime import literal_table

MAX_EM_STEPS = 500


def principal_components(
    cases: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, num_components: int = 3
) -> DataFrame:
    """Return each flag's ``loading`` on the top covariance eigenvectors, and their explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Returns an empty DataFrame if
    all flags are constant.
    """
    indicators, row_counts, _ = count_patterns(cases, flags)
    loadings = []
    if len(row_counts) > 1:
        variances, vectors = np.linalg.eigh(
            np.cov(indicators, rowvar=False, fweights=row_counts.astype(np.int64))
        )
        for component in range(1, num_components + 1):
            vector, variance_ratio = (
                vectors[:, -component],
                variances[-component] / variances.sum(),
            )
            max_index = np.flatnonzero(np.abs(vector) > np.abs(vector).max() - 1e-12)[0]
            signed = vector * np.sign(vector[max_index]) + 0.0
            loadings += [
                (component, flag, loading, variance_ratio)
                for flag, loading in zip(flags, signed, strict=True)
            ]
    schema = "component int, flag string, loading double, explained_share double"
    return literal_table(cases.sparkSession, loadings, schema)


class _Mixture(NamedTuple):
    log_likelihood: float
    shares: np.ndarray
    chances: np.ndarray


def _fit_mixture(patterns: PatternCounts, responsibilities: np.ndarray) -> _Mixture:
    """Fit a Bernoulli mixture by expectation-maximization, given initial class responsibilities for each pattern."""
    indicators = patterns.indicators
    weights = patterns.rows / patterns.rows.sum()
    mixture = _Mixture(-np.inf, np.empty(0), np.empty(0))
    for _ in range(MAX_EM_STEPS):
        mass = responsibilities * weights[:, None]
        priors = np.maximum(mass.sum(axis=0), 1e-300)
        flag_probs = np.clip(mass.T @ indicators / priors[:, None], 1e-12, 1 - 1e-12)
        joint = priors * np.exp(
            indicators @ np.log(flag_probs).T
            + (1 - indicators) @ np.log1p(-flag_probs).T
        )
        responsibilities = joint / joint.sum(axis=1, keepdims=True)
        previous = mixture
        mixture = _Mixture(weights @ np.log(joint.sum(axis=1)), priors, flag_probs)
        if mixture.log_likelihood - previous.log_likelihood < 1e-9:
            break
    return mixture


def latent_classes(
    cases: DataFrame,
    flags: Sequence[str] = FLAG_COLUMNS,
    num_classes: int = 4,
    num_starts: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a latent class model from several seeded random starts and return the fit with the highest likelihood.

    Flags are assumed to be independent within each class. Classes are numbered by descending ``class_share``, and
    ``probability`` is the probability of a flag given the class.
    """
    patterns = count_patterns(cases, flags)
    rows = []
    if len(patterns.rows):
        initializations = np.random.default_rng(seed).dirichlet(
            np.ones(num_classes), (num_starts, len(patterns.rows))
        )
        best = max(
            (_fit_mixture(patterns, init) for init in initializations),
            key=lambda fit: fit.log_likelihood,
        )
        overall_rates = patterns.rows @ patterns.indicators / patterns.rows.sum()
        rows = [
            (
                class_no,
                flag,
                best.shares[class_index],
                best.chances[class_index, flag_index],
                overall_rates[flag_index],
            )
            for class_no, class_index in enumerate(
                np.argsort(-best.shares, kind="stable"), start=1
            )
            for flag_index, flag in enumerate(flags)
        ]
    schema = "class_no int, flag string, class_share double, probability double, overall_rate double"
    return literal_table(cases.sparkSession, rows, schema)
