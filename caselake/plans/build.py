"""End-to-end build of the lake from raw CSV files, with support for resuming an interrupted build."""

from hashlib import sha256

from pyspark.sql import functions as F

from caselake.operators.decoding import Codebook
from caselake.operators.sampling import DEFAULT_SPLIT, SplitRule
from caselake.plans.bronze import build_bronze
from caselake.plans.gold import refresh_gold
from caselake.plans.lake import Lake
from caselake.plans.silver import build_silver
from caselake.sources.csv_files import list_files
from caselake.version import __version__


def _compute_fingerprint(*inputs: object) -> str:
    return sha256(repr(inputs).encode()).hexdigest()


def build_lake(
    lake: Lake, input_dir: str, codebook: Codebook, rule: SplitRule = DEFAULT_SPLIT
) -> None:
    """Build bronze, silver and gold in order, each from the persisted upstream data. A failure stops later layers.

    Every completed table records a fingerprint of its input files and settings. A rerun skips tables whose
    fingerprint is still valid and overwrites those that are partially written, have been modified or were
    built from different input. The build is idempotent: a rerun gives the same result as an uninterrupted run.
    """
    file_hash = F.xxhash64("file", "length", "modified")
    input_summary = (
        list_files(lake.spark, input_dir)
        .agg(F.count("*"), F.bit_xor(file_hash))
        .first()
    )
    bronze_fingerprint = _compute_fingerprint(
        __version__, *input_summary, lake.bronze_schema.json()
    )
    silver_fingerprint = _compute_fingerprint(
        bronze_fingerprint,
        codebook.to_json(),
        rule,
        lake.decoded,
        lake.silver_schema.json(),
        lake.silver_layout,
    )

    build_bronze(lake, input_dir, stamp=bronze_fingerprint)
    build_silver(lake, codebook, rule, stamp=silver_fingerprint)
    refresh_gold(lake)
