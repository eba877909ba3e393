import os
from pathlib import Path

import pytest

from loamstar.session import build_session
from tests import dumps


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving to expose time-zone-dependent results.

    Failed tasks are retried once to mimic a cluster.
    """
    session = build_session(
        "loamstar-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dump(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dump(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dump(tmp_path_factory) -> str:
    return dumps.write_dump(
        tmp_path_factory.mktemp("awkward"), **dumps.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dump(tmp_path_factory) -> str:
    return dumps.write_dump(tmp_path_factory.mktemp("empty"))
