import os
from pathlib import Path

import pytest

from swapmeet.session import build_session
from tests.awkward_market import generate_edge_case_data
from tests.support import write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Havana's midnight DST transitions expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Havana",
        },
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_data(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))
