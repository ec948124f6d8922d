import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from pricetrail.session import LOCAL_SETTINGS, build_session

JVM_OPTIONS_SETTING = "spark.driver.extraJavaOptions"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers need the repository on their path to import the library and test doubles.
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    session = build_session(
        {
            **LOCAL_SETTINGS,
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler: its overhead outweighs the gain for hundreds of tiny jobs.
            JVM_OPTIONS_SETTING: f"{LOCAL_SETTINGS[JVM_OPTIONS_SETTING]} -XX:TieredStopAtLevel=1",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "256k",
            # Use neither UTC nor the market's time zone, to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def settings(spark):
    """Use as ``with settings({...}):`` to temporarily override the session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_slices(settings):
    """Disable partition coalescing and automatic broadcast joins, so small inputs behave like large ones."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    ):
        yield
