"""Decode integer codes into codebook labels."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import column
from caselake.runtime import collect_config_rows


@dataclass(frozen=True)
class Codebook:
    """Labels by column and code. They are embedded in the query plan as literals, so decoding needs no join."""

    labels: Mapping[str, Mapping[int, str]]

    @classmethod
    def from_json(cls, document: str) -> Self:
        """Parse ``{"column": {"code": "label"}}``. Column names are lowercased to match the lake tables."""
        return cls(
            {
                name.lower(): {int(code): label for code, label in entries.items()}
                for name, entries in json.loads(document).items()
            }
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Build a codebook from a DataFrame with ``column_name``, ``code`` and ``label`` columns."""
        labels: dict[str, dict[int, str]] = {}
        for name, code, label in collect_config_rows(
            df.select("column_name", "code", "label"), "codebook"
        ):
            labels.setdefault(name, {})[code] = label
        return cls(labels)

    def to_json(self) -> str:
        return json.dumps(self.labels, sort_keys=True)

    def label(self, name: str) -> Column:
        """Map a column's codes to their labels, verbatim. Unmapped codes are cast to string and nulls stay null."""
        code = column(name)
        entries = self.labels.get(name)
        if not entries:
            return code.cast("string")
        lookup = F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
        return F.coalesce(F.try_element_at(lookup, code), code.cast("string"))

    def ambiguous_codes(self, name: str) -> set[int | None]:
        """Return the codes of a column that are indistinguishable once decoded and written.

        Two codes may share a label, a label may collide with an unmapped code cast to string, and an empty label
        is stored as null when used as a partition value.
        """
        entries = self.labels.get(name, {})
        codes_by_label: dict[str, set[int | None]] = {"": {None}}
        for code, label in entries.items():
            codes_by_label.setdefault(label, set()).add(code)
            if (
                label.removeprefix("-").isdecimal()
                and len(label) < 19
                and int(label) not in entries
            ):
                codes_by_label.setdefault(str(int(label)), set()).add(int(label))
        return {
            code
            for codes in codes_by_label.values()
            if len(codes) > 1
            for code in codes
        }


def decode(df: DataFrame, codebook: Codebook, columns: Sequence[str]) -> DataFrame:
    """Replace the codes in ``columns`` with their labels. Raise KeyError if a column is not in the codebook."""
    missing_columns = [name for name in columns if not codebook.labels.get(name)]
    if missing_columns:
        raise KeyError(f"The codebook has no entry for: {', '.join(missing_columns)}")
    return df.withColumns({name: codebook.label(name) for name in columns})
