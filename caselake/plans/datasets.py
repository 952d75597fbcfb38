"""Definitions of the four gold datasets. Each has one row per row of its source silver split."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from caselake.functions.rows import binary_encode, row_total
from caselake.operators.scaling import normalize
from caselake.records import DIAGNOSIS_COLUMNS, SERVICE_COLUMNS

DEMOGRAPHICS = "patient_demographics"
DIAGNOSIS = "mental_health_diagnosis"
SERVICES = "service_utilization"
OUTCOMES = "outcome_and_label"

# The (label, code) encoded as 0 in the demographics dataset. The label applies if silver decodes the column.
BINARY_ZERO_VALUES = {"gender": ("Female", 2), "veteran": ("No", 2)}

# Disorder flags included in gold, in output column order. The substance flag is excluded.
GOLD_FLAGS = """
    schizoflg depressflg bipolarflg anxietyflg adhdflg conductflg
    oddflg delirdemflg personflg pddflg traustreflg otherdisflg
""".split()


@dataclass(frozen=True)
class GoldDataset:
    columns: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()

    def build(self, split: DataFrame, only: Column | None = None) -> DataFrame:
        """Build the dataset from one silver split. ``only`` filters the output; statistics use the whole split."""
        df = self.derive(split) if self.derive else split
        return (df if only is None else df.filter(only)).select(*self.columns)


def _encode_gender_and_veteran(split: DataFrame) -> DataFrame:
    dtypes = dict(split.dtypes)
    zero_values = {
        name: label if dtypes[name] == "string" else code
        for name, (label, code) in BINARY_ZERO_VALUES.items()
    }
    return split.withColumns(
        {
            name: binary_encode(name, [zero_value])
            for name, zero_value in zero_values.items()
        }
    )


def _add_total_services(split: DataFrame) -> DataFrame:
    return split.withColumn("total_services", row_total(SERVICE_COLUMNS))


def _normalize_age(split: DataFrame) -> DataFrame:
    return normalize(split, ["age"])


GOLD_DATASETS = {
    DEMOGRAPHICS: GoldDataset(
        (
            "caseid",
            "age",
            "gender",
            "race",
            "ethnic",
            "marstat",
            "educ",
            "veteran",
            "statefip",
            "region",
            "division",
        ),
        _encode_gender_and_veteran,
        partition_by=("statefip",),
    ),
    DIAGNOSIS: GoldDataset(("caseid", *DIAGNOSIS_COLUMNS, "nummhs", *GOLD_FLAGS)),
    SERVICES: GoldDataset(
        ("caseid", *sorted(SERVICE_COLUMNS), "total_services"), _add_total_services
    ),
    OUTCOMES: GoldDataset(
        (
            "caseid",
            "employ",
            "livarag",
            "detnlf",
            "smised",
            "veteran",
            "age",
            "age_normalized",
        ),
        _normalize_age,
    ),
}
