"""Shared fixtures for the Spark session and raw table directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from furrow.session import build_session
from furrow.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataFolders(dict):
    """Data directories by name. The sample is resolved lazily, so other tests run without it."""

    def __missing__(self, name):
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Provide the directories of the sample, edge-case and empty datasets."""
    return DataFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    with ExitStack() as stack:

        def override_settings(settings):
            for name, value in settings.items():
                stack.callback(spark.conf.set, name, spark.conf.get(name))
                spark.conf.set(name, value)

        yield override_settings
