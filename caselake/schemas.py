"""Schema definitions: JSON documents that list each column's name, type and nullability."""

import json
from collections.abc import Collection
from importlib.resources import files

from pyspark.sql.types import StringType, StructField, StructType

SUPPORTED_TYPES = ("integer", "long", "double", "string")


def parse_schema(schema_json: str) -> StructType:
    """Parse ``{"fields": [{"name": ..., "type": ..., "nullable": ...}]}``, rejecting unsupported types."""
    schema_dict = json.loads(schema_json)
    unsupported = {
        field["name"]: field["type"]
        for field in schema_dict["fields"]
        if field["type"] not in SUPPORTED_TYPES
    }
    if unsupported:
        raise ValueError(
            f"Unknown column types {unsupported}; use one of {', '.join(SUPPORTED_TYPES)}"
        )
    return StructType.fromJson(schema_dict)


def load_packaged_schema(name: str) -> StructType:
    return parse_schema(
        files("caselake").joinpath(f"{name}.json").read_text(encoding="utf-8")
    )


def with_string_columns(schema: StructType, columns: Collection[str]) -> StructType:
    """Return the schema with ``columns`` changed to string type, matching their type after decoding."""
    return StructType(
        [
            StructField(f.name, StringType(), f.nullable) if f.name in columns else f
            for f in schema
        ]
    )
