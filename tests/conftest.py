from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.runtime import get_spark_session
from starloom.storage.folder import Folder
from tests.dirty_data import generate_dirty_tables
from tests.support import SENT_AT, plans_for_large_data, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_spark_session(
        "starloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tiny inputs the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={temp_dir / 'derby.log'}"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with empty tables and one zero-byte CSV file."""
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), csv_files=[("MOCK_DATA.csv", SENT_AT, "")]
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def as_if_large(spark):
    with plans_for_large_data(spark):
        yield
