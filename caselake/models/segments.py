"""Demographic segmentation with k-modes, which assigns each row to the nearest prototype by Hamming distance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.profiling import value_counts
from caselake.runtime import literal_table, materialize

PROFILE_COLUMNS = ("age", "gender", "race", "ethnic", "marstat", "educ", "veteran")

Prototype = tuple[str | None, ...]


class Segmentation(NamedTuple):
    """Clustering result: each profile's ``row_count`` and ``segment``, and each segment's prototype and size."""

    profiles: DataFrame
    prototypes: DataFrame


def _hamming_distances(
    prototypes: Sequence[Prototype], columns: Sequence[str]
) -> Column:
    """Return an array with the row's Hamming distance to each prototype."""
    string_cols = [F.col(name).cast("string") for name in columns]
    return F.array(
        *(
            sum(
                (~col.eqNullSafe(value)).cast("int")
                for col, value in zip(string_cols, prototype, strict=True)
            )
            for prototype in prototypes
        )
    ).cast("array<int>")


def _init_prototypes(
    profiles: DataFrame, columns: Sequence[str], num_segments: int
) -> list[Prototype]:
    """Choose initial prototypes with a deterministic variant of k-means++. Each step selects the profile that
    maximizes row count times squared distance to the nearest prototype chosen so far.
    """
    profile = F.array(*(F.col(name).cast("string") for name in columns))
    prototypes: list[Prototype] = []
    while len(prototypes) < num_segments:
        distance = F.coalesce(
            F.array_min(_hamming_distances(prototypes, columns)), F.lit(1)
        )
        sort_key = F.struct(-F.col("row_count") * distance * distance, profile)
        if (
            best := profiles.filter(distance > 0)
            .agg(F.min_by(profile, sort_key))
            .first()[0]
        ) is None:
            break
        prototypes.append(tuple(best))
    return prototypes


def _compute_modes(
    assigned: DataFrame, columns: Sequence[str]
) -> tuple[dict[int, tuple[Prototype, int]], int]:
    """Return each segment's column modes and row count, and the cost (number of values that differ from the mode)."""
    counts = value_counts(assigned, columns, by=["segment"], weight="row_count")
    modes = counts.groupBy("segment", "column_name").agg(
        F.min_by("value", F.struct(-F.col("row_count"), "value")),
        F.sum("row_count"),
        F.max("row_count"),
    )
    values, sizes, cost = {}, {}, 0
    for segment, name, value, size, mode_count in modes.collect():
        values[segment, name], sizes[segment] = value, size
        cost += size - mode_count
    return {
        segment: (tuple(values[segment, name] for name in columns), size)
        for segment, size in sizes.items()
    }, cost


def segment_profiles(
    cases: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, num_segments: int = 8
) -> Segmentation:
    """Cluster rows on ``columns`` with k-modes, iterating until the cost stops decreasing. Ties go to the
    lowest-numbered segment. The result is deterministic."""
    profiles = materialize(cases.groupBy(*columns).agg(F.count("*").alias("row_count")))
    prototypes, best_cost = _init_prototypes(profiles, columns, num_segments), math.inf
    while True:
        distances = _hamming_distances(prototypes, columns)
        assigned = profiles.withColumn(
            "segment", F.array_position(distances, F.array_min(distances)).cast("int")
        )
        modes, cost = _compute_modes(assigned, columns)
        if cost >= best_cost:
            break
        prototypes = [
            modes[i][0] if i in modes else previous
            for i, previous in enumerate(prototypes, start=1)
        ]
        best_cost = cost

    schema = ", ".join(
        ["segment int", *(f"{name} string" for name in columns), "row_count bigint"]
    )
    modes_df = literal_table(
        cases.sparkSession,
        [(i, *values, size) for i, (values, size) in modes.items()],
        schema,
    )
    typed_df = modes_df.withColumns(
        {name: F.col(name).cast(cases.schema[name].dataType) for name in columns}
    )
    return Segmentation(assigned, typed_df)
