"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotwise.session import create_session
from slotwise.sources.warehouse import Warehouse
from tests.messy_inputs import COLUMNS, write_empty_inputs, write_messy_inputs

# Reference dates used by the input tables and SQL queries.
os.environ.update(
    SLOTWISE_AS_OF="2026-01-25",
    SLOTWISE_RUN_DAYS="2026-01-11 2026-01-25",
    SLOTWISE_EXTRACT_WEEKS="2025-12-22 2025-12-29",
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return create_session("local[*]", spark_conf)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def season_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_inputs(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, small_dir, messy_dir):
    """Return a directory containing the union of the small and messy datasets."""
    output_dir = tmp_path_factory.mktemp("mixed")
    for name in COLUMNS:
        messy, small = (
            pq.read_table(f"{source_dir}/{name}.parquet")
            for source_dir in (messy_dir, small_dir)
        )
        pq.write_table(
            pa.concat_tables([messy, small.cast(messy.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["season", "messy"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
