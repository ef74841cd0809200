"""Shared fixtures. The Spark session uses a time zone with DST to expose timestamp conversions."""

import os
from pathlib import Path

import pytest

from tests.clinics import generate_edge_case_clinic
from tests.support import write_tables
from wardlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-Duser.timezone=America/New_York -Dderby.system.home={tmp_dir}"
    session = build_session(
        "wardlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_clinic())
