"""Fixtures for the shared Spark session, the shared tables and a small edge-case dataset."""

import os
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from ledgermill.session import build_session
from ledgermill.sources.config import load_ingest_rules
from ledgermill.sources.folders import Folder
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import count_shuffled_rows_by_column


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.make_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(awkward_tables.make_all_tables(), [])
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def rules(spark, awkward_dir):
    return load_ingest_rules(spark, awkward_dir)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a job between writing and committing a table's files."""

    @contextmanager
    def fail_before_commit(table_name):
        original_write_text = Folder.write_text

        def write_or_fail(folder, name, text):
            if folder.path.endswith(f"/{table_name}"):
                raise OSError("stopped for the test")
            original_write_text(folder, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "write_text", write_or_fail)
            with pytest.raises(Exception, match="stopped for the test"):
                yield

    return fail_before_commit


@pytest.fixture
def large_data_settings(spark):
    """Configure Spark to plan a few thousand rows as it would a large dataset."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames written during the test in a list that the test may clear."""
    written_dfs = []

    def with_recording(write):
        def record_and_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            write(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_recording(getattr(DataFrameWriter, name))
        )
    return written_dfs


@pytest.fixture
def count_shuffled(monkeypatch, large_data_settings):
    """Return a context manager that counts shuffled rows per column across all Parquet writes."""

    @contextmanager
    def track_shuffled_rows():
        counts = Counter()
        original_write = DataFrameWriter.parquet

        def count_and_write(writer, *args, **kwargs):
            counts.update(count_shuffled_rows_by_column(writer._df))
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", count_and_write)
            yield counts

    return track_shuffled_rows
