"""Evaluation metrics for binary classification scores, overall and by patient subgroup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.statistics import sum_over_group
from caselake.records import TESTING, TRAINING

# Number of buckets used to rank scores in [0, 1] in parallel. Does not affect the result.
SCORE_BUCKETS = 100_000


def compute_score_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score for each group.

    ``counts`` holds the ``row_count`` and ``positives`` for each ``score``. A cumulative sum over the
    distinct scores avoids a pairwise comparison of positive and negative rows.
    """
    scores = counts.groupBy(*group_cols, "score").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "positives"))
    )
    score = F.col("score")
    positives = F.col("positives")
    negatives = (F.col("row_count") - positives).cast("double")

    def cumulative_negatives(order_col: str, *partition_cols: str) -> Column:
        return F.sum(negatives).over(
            Window.partitionBy(*group_cols, *partition_cols).orderBy(order_col)
        )

    buckets = (
        scores.withColumn("band", F.floor(score * SCORE_BUCKETS))
        .withColumn("outranked", cumulative_negatives("score", "band") - negatives / 2)
        .groupBy(*group_cols, "band")
        .agg(
            F.sum(positives * F.col("outranked")).alias("wins"),
            F.sum(positives * (1 - score) ** 2 + negatives * score**2).alias(
                "squared_error"
            ),
            *(F.sum(name).alias(name) for name in ("row_count", "positives")),
        )
    )
    return (
        buckets.withColumn(
            "wins",
            F.col("wins") + positives * (cumulative_negatives("band") - negatives),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(positives).alias("positives"),
            F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            ),
            (F.sum("squared_error") / F.sum("row_count")).alias("brier"),
        )
    )


def evaluate_baseline(
    cases: DataFrame, label: Column, inputs: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Evaluate a baseline model on the test split with :func:`compute_score_metrics`. Other models should beat it.

    A row's score is the positive rate among training rows with the same inputs, with Laplace (add-one) smoothing.
    Metrics are reported overall ('all') and for every category of each attribute.
    """
    counts = (
        cases.filter(label.isNotNull() & F.col("split").isin(TRAINING, TESTING))
        .groupBy("split", *inputs, *attributes)
        .agg(F.count("*").alias("row_count"), F.sum(label).alias("positives"))
    )

    def sum_over_training(count_col: str) -> Column:
        return sum_over_group(
            F.when(F.col("split") == TRAINING, F.col(count_col)).otherwise(0), *inputs
        )

    scored = counts.withColumn(
        "score",
        (sum_over_training("positives") + 1) / (sum_over_training("row_count") + 2),
    )
    categories = {"all": F.lit(None), **{name: F.col(name) for name in attributes}}
    unpivoted = scored.filter(F.col("split") == TESTING).unpivot(
        ["score", "row_count", "positives"],
        [category.cast("string").alias(name) for name, category in categories.items()],
        "attribute",
        "category",
    )
    return compute_score_metrics(unpivoted, ["attribute", "category"])
