"""Rank the factors behind an outcome by feature importance in a random forest, which captures interactions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.outcomes import POSITIVE_OUTCOMES
from caselake.models.evaluation import compute_score_metrics
from caselake.operators.sampling import DEFAULT_SEED
from caselake.records import SERVICE_COLUMNS, TRAINING, VALIDATION
from caselake.runtime import literal_table, run_concurrently, temporary_table

FACTORS = (
    "age",
    "educ",
    "gender",
    "race",
    "ethnic",
    "marstat",
    "veteran",
    "mh1",
    "smised",
    "sap",
    *SERVICE_COLUMNS,
)


def _fit_category_encoder(
    training: DataFrame, factors: Sequence[str]
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a function that adds the ``features`` column, and the maximum cardinality of any factor.

    Each value seen in training gets its own category. Unseen values map to the most frequent one.
    """
    index_cols = [f"{name}_index" for name in factors]
    indexer = StringIndexer(
        inputCols=list(factors), outputCols=index_cols, handleInvalid="keep"
    ).fit(training)
    cardinalities = dict(zip(index_cols, map(len, indexer.labelsArray), strict=True))
    categories = [
        (F.col(index_col) % size).alias(
            index_col, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
        )
        for index_col, size in cardinalities.items()
    ]

    def encode(df: DataFrame) -> DataFrame:
        indexed = indexer.transform(df).select(*df.columns, *categories)
        return VectorAssembler(inputCols=index_cols, outputCol="features").transform(
            indexed
        )

    return encode, max(cardinalities.values())


def _rank_factors(
    cases: DataFrame,
    label: Column,
    factors: Sequence[str],
    forest: RandomForestRegressor,
) -> list[tuple]:
    # Prefixing the column name makes null its own category, distinct from the empty string.
    categories = [
        F.concat_ws("=", F.lit(name), F.col(name)).alias(name) for name in factors
    ]
    counts = (
        cases.filter(label.isNotNull() & F.col("split").isin(TRAINING, VALIDATION))
        .groupBy("split", label.cast("double").alias("label"), *categories)
        .agg(F.count("*").alias("weight"))
    )
    with temporary_table(counts) as examples:
        training = examples.filter(F.col("split") == TRAINING)
        if training.select("label").distinct().count() < 2:
            return []
        encode, max_cardinality = _fit_category_encoder(training, factors)
        model = forest.copy().setMaxBins(max(2, max_cardinality)).fit(encode(training))
        scored = model.transform(
            encode(examples.filter(F.col("split") == VALIDATION))
        ).select(
            "split",
            F.col("prediction").alias("score"),
            F.col("weight").alias("row_count"),
            (F.col("weight") * F.col("label")).alias("positives"),
        )
        metrics = compute_score_metrics(scored, ["split"]).first()
    ranked = sorted(
        zip(factors, model.featureImportances.toArray(), strict=True),
        key=lambda pair: -pair[1],
    )
    return [
        (rank, *pair, metrics.auc if metrics else None)
        for rank, pair in enumerate(ranked, start=1)
    ]


def factor_importance(
    cases: DataFrame,
    outcomes: Mapping[str, Callable[[], Column]] = POSITIVE_OUTCOMES,
    factors: Sequence[str] = FACTORS,
    trees: int = 20,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each factor's rank (``place``) and ``importance`` (share of total impurity reduction) per outcome.

    ``validation_auc`` indicates how reliable the forest, and therefore its ranking, is. An outcome that is constant
    in the training split produces no rows. Trees are randomized by feature subsampling only, because bootstrap
    sampling would make the result depend on partitioning.
    """
    # Regression trees on a 0/1 label estimate its probability. Classification trees would prune every split whose
    # children predict the same class, which for a rare outcome is all of them.
    forest = RandomForestRegressor(
        weightCol="weight",
        numTrees=trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=0.002,
        bootstrap=False,
        seed=seed,
    )
    rankings = run_concurrently(
        cases.sparkSession,
        lambda label_fn: _rank_factors(cases, label_fn(), factors, forest),
        outcomes.values(),
    )
    rows = [
        (outcome, *entry)
        for outcome, ranking in zip(outcomes, rankings, strict=True)
        for entry in ranking
    ]
    schema = "outcome string, place int, factor string, importance double, validation_auc double"
    return literal_table(cases.sparkSession, rows, schema)
