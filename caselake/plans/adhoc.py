"""Ad hoc SQL queries against a stored table, exposed as a temporary view named ``table``."""

from importlib.resources import files as package_files
from threading import Lock

from pyspark.sql import DataFrame

from caselake import files
from caselake.plans.lake import Lake

VIEW_NAME = "table"

_view_lock = Lock()


def load_packaged_sql(name: str) -> str:
    """Return the SQL text of a report packaged under ``statements/``."""
    return (
        package_files("caselake.plans")
        .joinpath("statements", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def run_sql(
    lake: Lake,
    statement: str,
    layer: str,
    split: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Run a SQL statement. The lazy result stays bound to this table even if a later call replaces the view."""
    df = lake.load(layer, split, dataset)
    with _view_lock:
        df.createOrReplaceTempView(VIEW_NAME)
        return lake.spark.sql(statement)


def run_sql_file(
    lake: Lake,
    path: str,
    layer: str,
    split: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    return run_sql(lake, files.read_text(lake.spark, path), layer, split, dataset)
