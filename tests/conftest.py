import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from roadcast.sources.archive import TABLES, Archive
from tests.odd_archive import write_edge_case_archive

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # The +05:45 offset shifts hours and dates, exposing any use of the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir() -> Path:
    """Return the directory containing the sample archives."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, samples_dir) -> str:
    """Return the path to a copy of the smallest sample archive with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("archive")
    write_edge_case_archive(samples_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with the test archive's tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture
def archive(spark, data_dir):
    return Archive(spark, data_dir)
