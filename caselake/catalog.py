"""Catalog of named queries. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caselake.models import queries as models
from caselake.operators import queries as operators
from caselake.plans import queries as plans
from caselake.reports import queries as reports
from caselake.sources import queries as sources


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the subpackages' ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (sources, operators, plans, reports, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
