"""Odds ratios from a ridge logistic regression on binary predictors, solved to full precision."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from caselake.models.patterns import count_patterns
from caselake.runtime import literal_table

MAX_NEWTON_STEPS = 100


def _fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression to binomial counts by Newton's method. Column 0 is the unpenalized intercept."""
    ridge = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = (
            design.T @ (trials * probabilities - successes) + ridge * coefficients
        )
        hessian = (
            design.T * (trials * probabilities * (1 - probabilities))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so no log-odds change by more than 1. The Hessian varies little over that range,
        # so the loss always decreases.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-11:
            break
    return coefficients


def odds_ratios(
    cases: DataFrame, label: Column, predictors: Sequence[str], penalty: float = 1.0
) -> DataFrame:
    """Estimate the odds ratio of label 1 for code 1 in each predictor, adjusted for the other predictors.

    Returns an empty DataFrame unless both classes are present.
    """
    patterns = count_patterns(cases.filter(label.isNotNull()), predictors, label)
    terms = []
    if 0 < patterns.successes.sum() < patterns.rows.sum():
        design = np.column_stack([np.ones(len(patterns.rows)), patterns.indicators])
        coefficients = _fit_logistic(design, patterns.rows, patterns.successes, penalty)
        exposed_counts = (patterns.rows @ design).astype(np.int64)
        terms = zip(
            ["intercept", *predictors],
            exposed_counts.tolist(),
            np.exp(coefficients).tolist(),
            strict=True,
        )
    return literal_table(
        cases.sparkSession, terms, "term string, exposed_rows bigint, odds_ratio double"
    )
