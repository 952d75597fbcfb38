"""A medallion (bronze/silver/gold) data lake for coded case records, with data quality checks, reports and models."""

from caselake.operators.decoding import Codebook
from caselake.operators.sampling import SplitRule
from caselake.plans.adhoc import run_sql
from caselake.plans.bronze import build_bronze
from caselake.plans.build import build_lake
from caselake.plans.gold import build_gold
from caselake.plans.lake import Lake
from caselake.plans.silver import build_silver
from caselake.runtime import build_session
from caselake.sources.table import Table, store
from caselake.version import __version__

__all__ = [
    "Codebook",
    "Lake",
    "SplitRule",
    "Table",
    "__version__",
    "build_bronze",
    "build_gold",
    "build_lake",
    "build_session",
    "build_silver",
    "run_sql",
    "store",
]
