"""Deterministic sampling and training/testing/validation splits.

Each row is assigned by hashing its values with the seed. This needs no shuffle, and the result is independent
of row order, partitioning, batching and task retries. Identical rows get the same assignment, so duplicates
cannot leak from training into testing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import seeded_uniform, stratum_key
from caselake.operators.combining import join_null_safe
from caselake.records import TESTING, TRAINING, VALIDATION
from caselake.runtime import literal_table, materialize

DEFAULT_SEED = 12345


def _validate_fraction(value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"A fraction must lie from 0 to 1, not {value}")


@dataclass(frozen=True)
class SplitRule:
    """Configuration for the training/testing/validation split.

    ``train_fraction`` of the rows go to training and validation combined, and the rest to testing.
    ``validation_fraction`` of that combined set is held out for validation. The defaults give 72% training,
    20% testing and 8% validation.

    Rows with the same non-null value in the ``keep_together`` column, such as a patient ID, get the same split.
    """

    train_fraction: float = 0.8
    validation_fraction: float = 0.1
    seed: int = DEFAULT_SEED
    keep_together: str | None = None

    def __post_init__(self):
        _validate_fraction(self.train_fraction)
        _validate_fraction(self.validation_fraction)


DEFAULT_SPLIT = SplitRule()


def assign_splits(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Add a ``split`` column. Every stratum matches the rule's proportions up to sampling error."""
    random_value = seeded_uniform(sorted(df.columns), rule.seed, "split")
    if key := rule.keep_together:
        random_value = F.when(F.isnull(key), random_value).otherwise(
            seeded_uniform([key], rule.seed, "split")
        )
    split = (
        F.when(
            random_value < rule.train_fraction * (1 - rule.validation_fraction),
            TRAINING,
        )
        .when(random_value < rule.train_fraction, VALIDATION)
        .otherwise(TESTING)
    )
    return df.withColumn("split", split)


def sample_by_stratum(
    df: DataFrame,
    strata: Sequence[str],
    fractions: Mapping[tuple, float] | DataFrame | None = None,
    default_fraction: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample without replacement, keeping each row with probability equal to its stratum's fraction.

    ``fractions`` is either a mapping from tuples of stratum values to fractions, or a DataFrame with the
    stratum columns and ``fraction``. If the DataFrame lists a stratum more than once, the maximum is used.
    Unlisted strata use ``default_fraction``.
    """
    _validate_fraction(default_fraction)
    random_value = seeded_uniform(sorted(df.columns), seed, "sample")
    if fractions is None:
        return df.filter(random_value < default_fraction)
    if isinstance(fractions, DataFrame):
        lookup_df = materialize(
            fractions.groupBy(*strata).agg(F.max("fraction").alias("_fraction"))
        )
    else:
        for fraction in fractions.values():
            _validate_fraction(fraction)
        schema = df.select(*strata).schema.toNullable().add("_fraction", "double")
        lookup_rows = [
            (*stratum, float(fraction)) for stratum, fraction in fractions.items()
        ]
        lookup_df = literal_table(df.sparkSession, lookup_rows, schema)
    joined_df = join_null_safe(df, lookup_df, strata, "left")
    return joined_df.filter(
        random_value < F.coalesce("_fraction", F.lit(default_fraction))
    ).drop("_fraction")


def list_strata(
    df: DataFrame, strata: Sequence[str], rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return each stratum with its display key, row count and split fractions."""
    return df.groupBy(*strata).agg(
        stratum_key(strata).alias("stratum_key"),
        F.count("*").alias("row_count"),
        F.lit(float(rule.train_fraction)).alias("train_fraction"),
        F.lit(float(rule.validation_fraction)).alias("validation_fraction"),
    )
