import os
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from signalyard.operators.ordered import GROUP_ROWS_SETTING
from signalyard.session import local_session

# Pickle test transports by value: they run in Spark's Python workers, which cannot import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def pytest_collection_modifyitems(items):
    """Run one SQL comparison first, which starts them all in the background, and run the other tests meanwhile."""
    comparisons = [item for item in items if "results" in item.fixturenames]
    items[:] = [
        *comparisons[:1],
        *(item for item in items if item not in comparisons),
        *comparisons[1:],
    ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # As on a cluster, Python workers cannot import the library from their working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    # Use eight cores and retry a failed task once, to mimic task retries on a cluster.
    session = local_session(cores="8,2", memory="6g", **settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the sample archive path. TEST_DATA_DIR points to the folder containing sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = []

    def override_conf(name: str, value: str) -> None:
        original_settings.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield override_conf
    for name, original_value in reversed(original_settings):
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, set_conf):
    """Run a test twice: once with default settings, and once with every group of over three rows treated as skewed."""
    if request.param == "split groups":
        set_conf(GROUP_ROWS_SETTING, "3")
