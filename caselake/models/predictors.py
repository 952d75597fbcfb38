"""Supervised models that are fitted on the training split, saved as Spark ML pipelines, and used to score any rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions import outcomes
from caselake.records import (
    FLAG_COLUMNS,
    MAX_HEALTH_DAYS,
    SERVICE_COLUMNS,
    TRAINING,
    VALIDATION,
)
from caselake.runtime import (
    literal_table,
    materialize,
    run_concurrently,
    temporary_table,
)
from caselake.sources.table import store

# Spark ML truncates the vocabulary to 262,144 terms by default, so use the maximum vector size instead.
UNLIMITED_VOCAB_SIZE = (1 << 31) - 1

_CLINICAL_FEATURES = ("age", "gender", "sap", *FLAG_COLUMNS, *SERVICE_COLUMNS)


class NoTrainingLabelsError(ValueError):
    """Raised when the training split has no labelled rows."""


def _feature_terms(input_cols: Sequence[str]) -> Column:
    """Encode the input columns as terms like 'age=3'. Null becomes the bare column name, a separate category."""
    return F.array(*(F.concat_ws("=", F.lit(name), F.col(name)) for name in input_cols))


@dataclass(frozen=True)
class Predictor(ABC):
    """A linear model on one-hot encoded inputs. Rows with a null ``label`` are excluded from training.

    ``penalties`` lists the candidate ridge (L2) regularization strengths. Each is divided by the training row count,
    so its effect weakens as the data grows. The candidate with the lowest validation loss is selected.
    """

    ANSWER: ClassVar[tuple[str, str]]

    label: Callable[[], Column]
    inputs: tuple[str, ...]
    penalties: tuple[float, ...] = (1.0,)

    def train(self, cases: DataFrame, output_dir: str) -> PipelineModel:
        """Fit all candidates, saving the best model to ``model/`` and the validation losses to ``candidates/``.

        Raises :class:`NoTrainingLabelsError` if there are no labelled training rows. If all training rows have the
        same label, the model predicts that label for every row.
        """
        spark = cases.sparkSession
        with temporary_table(self._examples(cases)) as examples:
            training = examples.filter(F.col("split") == TRAINING)
            if not (row_count := training.agg(F.sum("weight")).first()[0]):
                raise NoTrainingLabelsError(
                    "No training row has a label; do the outcome definitions fit the codebook?"
                )
            encoder = CountVectorizer(
                inputCol="values", outputCol="features", vocabSize=UNLIMITED_VOCAB_SIZE
            ).fit(training)
            encoded_training = encoder.transform(training)
            encoded_validation = encoder.transform(
                examples.filter(F.col("split") == VALIDATION)
            )

            def fit_candidate(penalty: float):
                model = self._estimator(penalty / row_count).fit(encoded_training)
                mean_loss = F.sum(self._loss() * F.col("weight")) / F.sum("weight")
                return (
                    model,
                    model.transform(encoded_validation).agg(mean_loss).first()[0],
                )

            models, losses = zip(
                *run_concurrently(spark, fit_candidate, self.penalties), strict=True
            )

        best_index = 0 if None in losses else losses.index(min(losses))
        candidates = [
            (type(models[i]).__name__, penalty, losses[i], i == best_index)
            for i, penalty in enumerate(self.penalties)
        ]
        schema = "kind string, penalty double, validation_loss double, chosen boolean"
        store(
            literal_table(spark, candidates, schema).coalesce(1),
            f"{output_dir}/candidates",
            partition_by=(),
        )
        best_model = PipelineModel([encoder, models[best_index]])
        best_model.write().overwrite().save(f"{output_dir}/model")
        return best_model

    @staticmethod
    def load(output_dir: str) -> PipelineModel:
        """Load the model saved by :meth:`train` in this or an earlier run."""
        return PipelineModel.load(f"{output_dir}/model")

    def score(self, model: PipelineModel, cases: DataFrame) -> DataFrame:
        """Return ``caseid``, ``label`` (null if unknown) and the prediction for every row, without a shuffle."""
        features = cases.select(
            "caseid",
            self.label().alias("label"),
            _feature_terms(self.inputs).alias("values"),
        )
        return model.transform(features).select(
            "caseid", "label", self._answer().alias(self.ANSWER[0])
        )

    def no_scores(self, cases: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the output schema of :meth:`score`. No fitted model is required."""
        name, data_type = self.ANSWER
        return cases.limit(0).select(
            "caseid",
            self.label().alias("label"),
            F.lit(None).cast(data_type).alias(name),
        )

    def _examples(self, cases: DataFrame) -> DataFrame:
        """Aggregate the training and validation rows into distinct examples, with their row count as ``weight``."""
        labelled = cases.filter(
            F.col("split").isin(TRAINING, VALIDATION) & self.label().isNotNull()
        )
        counts = labelled.groupBy(
            "split", self._target().cast("double").alias("target"), *self.inputs
        ).count()
        return counts.select(
            "split",
            "target",
            _feature_terms(self.inputs).alias("values"),
            F.col("count").cast("double").alias("weight"),
        )

    def _target(self) -> Column:
        """Return the label encoded as the estimator's numeric target."""
        return self.label()

    @abstractmethod
    def _estimator(self, reg_param: float) -> Estimator:
        """Build the Spark ML estimator that predicts ``target`` from ``features``, weighted by ``weight``."""

    @abstractmethod
    def _loss(self) -> Column:
        """Return the per-example loss, computed from the fitted model's output columns."""

    @abstractmethod
    def _answer(self) -> Column:
        """Return the prediction column for :meth:`score`, computed from the fitted model's output columns."""


@dataclass(frozen=True)
class ProbabilityPredictor(Predictor):
    """Predicts the probability of label 1 by logistic regression, evaluated with log loss."""

    ANSWER = ("probability", "double")

    def _estimator(self, reg_param: float) -> Estimator:
        return LogisticRegression(
            labelCol="target",
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            tol=1e-4,
        )

    def _loss(self) -> Column:
        target_probability = F.get(
            vector_to_array(F.col("probability")), F.col("target").cast("int")
        )
        return -F.log(F.greatest(target_probability, F.lit(1e-15)))

    def _answer(self) -> Column:
        return vector_to_array(F.col("probability"))[1]


@dataclass(frozen=True)
class ClassPredictor(ProbabilityPredictor):
    """Predicts the most probable class in ``classes``."""

    ANSWER = ("prediction", "string")

    classes: tuple[str, ...] = ()

    def _target(self) -> Column:
        return F.array_position(F.lit(list(self.classes)), self.label()) - 1

    def _answer(self) -> Column:
        return F.get(F.lit(list(self.classes)), F.col("prediction").cast("int"))


@dataclass(frozen=True)
class RegressionPredictor(Predictor):
    """Predicts a numeric value by least squares, clipped to ``bounds``."""

    ANSWER = ("prediction", "double")

    bounds: tuple[float, float] = (0.0, 1.0)

    def _estimator(self, reg_param: float) -> Estimator:
        return LinearRegression(
            labelCol="target",
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
        )

    def _loss(self) -> Column:
        return (F.col("prediction") - F.col("target")) ** 2

    def _answer(self) -> Column:
        lower_bound, upper_bound = map(F.lit, self.bounds)
        return F.least(F.greatest("prediction", lower_bound), upper_bound)


def with_mental_health_days(cases: DataFrame, health_days: DataFrame) -> DataFrame:
    """Add ``mental_health_days``, the mean of each case's valid responses, or null if it has none."""
    responses = health_days.select(
        "caseid", outcomes.parse_reported_days("menhlth").alias("days")
    ).dropna()
    means = responses.groupBy("caseid").agg(F.avg("days").alias("mental_health_days"))
    return cases.join(materialize(means), "caseid", "left")


SERIOUS_ILLNESS = ProbabilityPredictor(outcomes.seriously_ill, _CLINICAL_FEATURES)
HOMELESSNESS = ProbabilityPredictor(
    outcomes.homeless,
    (*_CLINICAL_FEATURES, "employ", "smised"),
    penalties=(1.0, 10.0, 100.0),
)
EMPLOYMENT = ClassPredictor(
    outcomes.employment_class,
    (*_CLINICAL_FEATURES, "educ", "smised"),
    classes=outcomes.EMPLOYMENT_CLASSES,
)
MENTAL_HEALTH_DAYS = RegressionPredictor(
    lambda: F.col("mental_health_days"),
    (*_CLINICAL_FEATURES, "smised"),
    (30.0,),
    bounds=(0.0, float(MAX_HEALTH_DAYS)),
)
