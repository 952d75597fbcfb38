"""Row counts per pattern of binary columns, which are sufficient statistics for any model of those columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import encode_bitmask

# k columns have at most 2 ** k patterns, so this bounds the rows collected to the driver regardless of table size.
MAX_PATTERN_COLUMNS = 20


class PatternCounts(NamedTuple):
    """The 0/1 ``indicators``, row count (``rows``) and label sum (``successes``) of each observed pattern."""

    indicators: np.ndarray
    rows: np.ndarray
    successes: np.ndarray


def count_patterns(
    cases: DataFrame, columns: Sequence[str], label: Column | None = None
) -> PatternCounts:
    """Count rows grouped by which of ``columns`` equal 1, in a single scan."""
    if len(columns) > MAX_PATTERN_COLUMNS:
        raise ValueError(
            f"At most {MAX_PATTERN_COLUMNS} columns can form a pattern, not {len(columns)}"
        )
    label_sum = F.sum(F.lit(0) if label is None else label)
    counts = cases.groupBy(encode_bitmask(columns).alias("mask")).agg(
        F.count("*"), label_sum
    )
    masks, row_counts, successes = (
        values.to_numpy() for values in counts.toArrow().sort_by("mask").columns
    )
    indicators = (masks[:, None] >> np.arange(len(columns))) & 1
    return PatternCounts(
        indicators.astype(float), row_counts.astype(float), successes.astype(float)
    )
