import pytest

from panelkit.session import build_session
from tests.support import LARGE_DATA_CONF, get_dataset_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "panelkit-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The suite has many short tests, so favor fast JIT compilation over full optimization.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "huge"])
def any_size(request, spark):
    """Run a test twice: with defaults, and with broadcast and single-task paths disabled."""
    with settings(spark, LARGE_DATA_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return get_dataset_dir("sf0.001")
