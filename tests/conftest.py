import os

import pytest

from lumen.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "lumen-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def mid_dir():
    """Model-quality checks need enough held-out rows to be meaningful."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
