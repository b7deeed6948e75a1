import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from examflow.session import build_session

    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
                                     "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    # The folder with nulls, repeated rows and repeated keys sits beside the scale folders.
    return str(Path(data_root) / "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(Path(data_root) / "sf0.001")
