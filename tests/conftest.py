import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from cadenza.session import build_session

    spark = build_session(master="local[4]", app_name="cadenza-tests", shuffle_partitions=8,
                          extra_conf={"spark.driver.memory": "4g"})
    if not spark.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoint"))
        spark.conf.set("spark.checkpoint.dir", ckpt)
        spark.sparkContext.setCheckpointDir(ckpt)
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.compare import duck_for
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    from tests.compare import duck_for
    return duck_for(odd)
