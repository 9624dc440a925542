"""Shared fixtures for the local Spark session and input table directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.rough_tables import write_dirty_copy
from tests.support import SAMPLE_SITE, write_tables
from wardlens.session import build_session
from wardlens.site import use_site
from wardlens.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def sample_site():
    use_site(SAMPLE_SITE)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory):
    return write_dirty_copy(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
