import os
import tempfile

import pytest

from routecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", shuffle_partitions=4,
                          extra_conf={"spark.driver.memory": "4g"})
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="routecast-test-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set beside the scale folders")
    return path
