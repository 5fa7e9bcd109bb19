import os
from pathlib import Path

import pytest

from landloom import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import FORCE_SHUFFLE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    small_data_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", small_data_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def nothing_fits(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield
