"""Layout of a lake's sixteen tables: ``bronze/``, ``silver/<split>/`` and ``gold/<dataset>/<split>/``."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake import files
from caselake.operators.combining import union_all
from caselake.operators.decoding import Codebook
from caselake.operators.sampling import SplitRule
from caselake.plans.datasets import GOLD_DATASETS
from caselake.records import (
    DELIVERY_COLUMNS,
    RECORD_SCHEMA,
    SPLITS,
    STRATUM_COLUMNS,
    TRAINING,
)
from caselake.runtime import literal_table, new_scratch_path, run_concurrently
from caselake.schemas import with_string_columns
from caselake.sources.table import Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
SETTINGS_FILE = "_settings.json"


class UnknownTableError(ValueError):
    """Raised when a layer, split or dataset name is not defined in the lake."""


def _validate_name(kind: str, name: str | None, valid_names: Collection[str]) -> str:
    if name not in valid_names:
        raise UnknownTableError(
            f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
        )
    return name


def _read_settings(spark: SparkSession, root: str) -> dict:
    path = f"{root}/{SETTINGS_FILE}"
    return (
        json.loads(files.read_text(spark, path) or "{}")
        if files.exists(spark, path)
        else {}
    )


class Lake:
    """Catalog of each table's path, required schema and partitioning.

    Silver stores labels in the ``decoded`` columns, and its splits are compared by the ``strata`` columns.
    ``silver_schema`` defaults to the bronze schema with the decoded columns typed as strings.
    ``silver_layout`` defaults to one partition per stratum. That creates thousands of directories, which pays off
    for a large lake; use fewer partition columns for a small lake or one with frequent appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = RECORD_SCHEMA,
        silver_layout: Sequence[str] | None = None,
        decoded: Sequence[str] = STRATUM_COLUMNS,
        strata: Sequence[str] = STRATUM_COLUMNS,
        silver_schema: StructType | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_schema = schema
        self.decoded = tuple(decoded)
        self.strata = tuple(strata)
        self.silver_schema = (
            with_string_columns(schema, decoded)
            if silver_schema is None
            else silver_schema
        )
        self.silver_layout = (
            self.strata if silver_layout is None else tuple(silver_layout)
        )
        self._choices = {
            "silver_layout": silver_layout,
            "decoded": decoded,
            "strata": strata,
        }
        self._declared = {"schema": schema, "silver_schema": silver_schema}
        self._gold_schemas: dict[str, StructType] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str, **overrides) -> Self:
        """Open a lake with the settings from its last silver build, applying any ``overrides`` that are not None."""
        settings = _read_settings(spark, root)
        schemas = {
            name: StructType.fromJson(schema)
            for name, schema in settings.get("schemas", {}).items()
        }
        explicit_overrides = {
            name: value for name, value in overrides.items() if value is not None
        }
        return cls(
            spark, root, **(settings.get("choices", {}) | schemas | explicit_overrides)
        )

    def save_settings(
        self, codebook: Codebook | None = None, rule: SplitRule | None = None
    ) -> None:
        """Persist the silver build settings so that later jobs need only the lake's root path."""
        settings = {
            "choices": self._choices,
            "schemas": {
                name: schema.jsonValue()
                for name, schema in self._declared.items()
                if schema
            },
            "codebook": codebook and codebook.to_json(),
            "rule": asdict(rule) if rule else {},
        }
        files.write_text(
            self.spark, f"{self.root}/{SETTINGS_FILE}", json.dumps(settings)
        )

    def stored_codebook(self) -> Codebook | None:
        codebook_json = _read_settings(self.spark, self.root).get("codebook")
        return Codebook.from_json(codebook_json) if codebook_json else None

    def stored_rule(self) -> SplitRule:
        return SplitRule(**_read_settings(self.spark, self.root).get("rule", {}))

    def bronze(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{BRONZE}",
            self.bronze_schema,
            ("statefip",),
            ("year", "caseid"),
        )

    def silver(self, split: str) -> Table:
        path = f"{self.root}/{SILVER}/{_validate_name('split', split, SPLITS)}"
        return Table(
            self.spark, path, self.silver_schema, self.silver_layout, DELIVERY_COLUMNS
        )

    def gold(self, dataset: str, split: str) -> Table:
        definition = GOLD_DATASETS[_validate_name("dataset", dataset, GOLD_DATASETS)]
        if dataset not in self._gold_schemas:
            self._gold_schemas[dataset] = definition.build(
                literal_table(self.spark, [], self.silver_schema)
            ).schema
        path = f"{self.root}/{GOLD}/{dataset}/{_validate_name('split', split, SPLITS)}"
        return Table(
            self.spark, path, self._gold_schemas[dataset], definition.partition_by
        )

    def table(
        self, layer: str, split: str | None = None, dataset: str | None = None
    ) -> Table:
        """Look up a table by name. ``split`` defaults to training; ``dataset`` is required for gold."""
        if _validate_name("layer", layer, LAYERS) == BRONZE:
            return self.bronze()
        split = split or TRAINING
        return self.silver(split) if layer == SILVER else self.gold(dataset, split)

    def load(
        self, layer: str, split: str | None = None, dataset: str | None = None
    ) -> DataFrame:
        return self.table(layer, split, dataset).read()

    def load_all_splits(
        self, layer: str = SILVER, dataset: str | None = None
    ) -> DataFrame:
        """Union the three splits of silver, or of one gold dataset, adding a ``split`` column."""
        _validate_name("split layer", layer, (SILVER, GOLD))

        def load_split(split: str) -> DataFrame:
            return self.load(layer, split, dataset).withColumn("split", F.lit(split))

        return union_all(run_concurrently(self.spark, load_split, SPLITS))


def create_unpartitioned_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Create a lake with unpartitioned silver tables to avoid a shuffle on write. Defaults to a new scratch path."""
    return Lake(spark, root or new_scratch_path(spark, "lake"), silver_layout=())
