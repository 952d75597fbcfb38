"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselake import Lake, build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import EXTRACTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving time exposes code that shifts timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def _derive_data_dir(output_dir, transform: Callable[[str, pa.Table], pa.Table]) -> str:
    for name in EXTRACTS:
        table = pq.read_table(f"{_sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            transform(name, table) if name in EDGE_CASE_ROWS else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """The smallest sample extracts with edge-case rows added."""

    def add_edge_case_rows(name: str, table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema), table]
        )

    return _derive_data_dir(tmp_path_factory.mktemp("odd"), add_edge_case_rows)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Empty extracts, with the standard codebook and schema contracts."""
    return _derive_data_dir(
        tmp_path_factory.mktemp("empty"), lambda _, table: table.slice(0, 0)
    )


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Extracts large enough to train models on."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(params=["odd_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
