import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coppice.sources.stored_table import VersionedTable
from tests.made_up import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with a non-UTC time zone. Four uncoalesced shuffle partitions spread even tiny datasets."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("coppice-tests")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.adaptive.coalescePartitions.enabled", False)
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Edge-case tables with infinite values, including in the training tables."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(trainable=False)
    )


@pytest.fixture(scope="session")
def trainable_dir(tmp_path_factory):
    """Edge-case tables with infinite values only in the feeds."""
    return write_tables(
        tmp_path_factory.mktemp("trainable"), make_edge_case_tables(trainable=True)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0)
        for name, table in make_edge_case_tables(trainable=True).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def stop_at_write(monkeypatch):
    """Context manager that injects and expects a failure just before or after the n-th ``VersionedTable`` write."""

    @contextmanager
    def inject_failure(n, after):
        original_write, calls = VersionedTable._write, []

        def failing_write(table, *args, **kwargs):
            calls.append(table)
            if len(calls) != n or after:
                original_write(table, *args, **kwargs)
            if len(calls) == n:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedTable, "_write", failing_write)
            yield

    return inject_failure
