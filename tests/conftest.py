import os
from pathlib import Path

import pytest

from tests.messy import write_messy_tables
from tests.support import LARGE_DATA_CONF, settings
from tierhouse.runtime import build_session

PROJECT_ROOT = Path(__file__).resolve().parent.parent


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(PROJECT_ROOT),
    }
    session = build_session("tierhouse-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Generate a small dataset with many ties, duplicates and malformed records."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session", params=["regular", "messy"])
def data_dir(request) -> str:
    """Parametrize end-to-end query tests over the regular and messy data directories."""
    if request.param == "messy":
        return request.getfixturevalue("messy_dir")
    return str(request.getfixturevalue("data_root") / "sf0.01")
