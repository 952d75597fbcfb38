"""Employment and housing outcomes of each service's users compared with similar non-users.

These comparisons are observational and control only for the listed patient attributes.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.outcomes import POSITIVE_OUTCOMES, received_service
from caselake.functions.statistics import sum_where, sum_over_group
from caselake.records import SERVICE_COLUMNS
from caselake.runtime import literal_table

ADJUSTMENT_COLUMNS = ("statefip", "age", "mh1")

# Ordered from loosest to strictest. Tiers are cumulative: each adds its attributes to those of the previous tiers.
MATCHING_TIERS = (("age", "mh1"), ("gender", "smised", "sap"), ("statefip",))

_COMPARISON_KEYS = ["service", "outcome"]


def _build_contingency_tables(cases: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Count ``users``, non-users (``others``) and the positive outcomes of each per service, outcome and stratum."""
    counts = cases.groupBy(
        *strata,
        *(received_service(service).alias(service) for service in SERVICE_COLUMNS),
        *(
            indicator_fn().alias(outcome)
            for outcome, indicator_fn in POSITIVE_OUTCOMES.items()
        ),
    ).agg(F.count("*").alias("row_count"))
    id_cols = [*strata, "row_count"]
    per_outcome = counts.unpivot(
        [*id_cols, *SERVICE_COLUMNS], list(POSITIVE_OUTCOMES), "outcome", "good"
    )
    per_service = per_outcome.unpivot(
        [*id_cols, "outcome", "good"], list(SERVICE_COLUMNS), "service", "used"
    )
    is_user = F.col("used") == 1
    is_positive = F.col("good") == 1
    return (
        per_service.dropna(subset=["used", "good"])
        .groupBy(*_COMPARISON_KEYS, *strata)
        .agg(
            sum_where(is_user).alias("users"),
            sum_where(is_user & is_positive).alias("good_users"),
            sum_where(~is_user).alias("others"),
            sum_where(~is_user & is_positive).alias("good_others"),
        )
    )


def _fill_missing_comparisons(results: DataFrame, count_cols: list[str]) -> DataFrame:
    pairs = product(SERVICE_COLUMNS, POSITIVE_OUTCOMES)
    comparisons = literal_table(
        results.sparkSession, pairs, "service string, outcome string"
    )
    return comparisons.join(results, _COMPARISON_KEYS, "left").fillna(0, count_cols)


def compute_adjusted_odds_ratios(
    cases: DataFrame, strata: Sequence[str] = ADJUSTMENT_COLUMNS
) -> DataFrame:
    """Compute crude positive-outcome rates with and without each service, and the Mantel-Haenszel odds ratio."""
    users, positive_users, controls, positive_controls = map(
        F.col, ("users", "good_users", "others", "good_others")
    )
    numerator_term = (
        positive_users / (users + controls) * (controls - positive_controls)
    )
    denominator_term = (users - positive_users) / (users + controls) * positive_controls
    results = (
        _build_contingency_tables(cases, strata)
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            F.sum(users).alias("served_rows"),
            F.sum(controls).alias("unserved_rows"),
            F.try_divide(F.sum(positive_users), F.sum(users)).alias("served_rate"),
            F.try_divide(F.sum(positive_controls), F.sum(controls)).alias(
                "unserved_rate"
            ),
            F.try_divide(F.sum(numerator_term), F.sum(denominator_term)).alias(
                "adjusted_odds_ratio"
            ),
        )
    )
    return _fill_missing_comparisons(results, ["served_rows", "unserved_rows"])


def estimate_matched_effects(
    cases: DataFrame, tiers: Sequence[Sequence[str]] = MATCHING_TIERS
) -> DataFrame:
    """Estimate each service's effect on its users: their positive-outcome rate minus that of matched non-users.

    Each user is exact-matched to all non-users in the strictest tier that has a match, and the user's weight is
    split evenly among those controls. Users stay unmatched only if even the loosest tier has no match. Weights
    are derived from per-cell counts, so individual pairs are never materialized.
    """
    cells = _build_contingency_tables(cases, [name for tier in tiers for name in tier])
    cells = cells.withColumns({"unmatched": F.col("users"), "weight": F.lit(0.0)})
    for depth in range(len(tiers), 0, -1):
        match_keys = [
            *_COMPARISON_KEYS,
            *(name for tier in tiers[:depth] for name in tier),
        ]
        tier_weight = F.try_divide(
            sum_over_group("unmatched", *match_keys),
            sum_over_group("others", *match_keys),
        )
        cells = cells.withColumn("share", tier_weight).withColumns(
            {
                "weight": F.col("weight") + F.coalesce("share", F.lit(0.0)),
                "unmatched": F.when(F.isnull("share"), F.col("unmatched")).otherwise(0),
            }
        )

    is_matched = F.col("unmatched") == 0
    weight = F.col("weight")
    matched_count = sum_where(is_matched, "users")
    user_rate = F.try_divide(sum_where(is_matched, "good_users"), matched_count)
    control_rate = F.try_divide(
        F.sum(weight * F.col("good_others")), F.sum(weight * F.col("others"))
    )
    sum_squared_weights = F.sum(weight * weight * F.col("others"))
    variance = matched_count * user_rate * (
        1 - user_rate
    ) + sum_squared_weights * control_rate * (1 - control_rate)
    crude_diff = F.try_divide(F.sum("good_users"), F.sum("users")) - F.try_divide(
        F.sum("good_others"), F.sum("others")
    )
    results = cells.groupBy(*_COMPARISON_KEYS).agg(
        F.sum("users").alias("user_rows"),
        matched_count.alias("matched_rows"),
        sum_where(F.col("others") > 0, "users").alias("strictly_matched_rows"),
        user_rate.alias("user_rate"),
        control_rate.alias("match_rate"),
        (user_rate - control_rate).alias("effect"),
        F.try_divide(F.sqrt(variance), matched_count).alias("standard_error"),
        crude_diff.alias("crude_difference"),
    )
    return _fill_missing_comparisons(
        results, ["user_rows", "matched_rows", "strictly_matched_rows"]
    )
