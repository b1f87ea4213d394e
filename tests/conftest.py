import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postpulse.sources.stores import Stores

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in neither UTC nor Jakarta time, since results must not depend on its zone."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def stores(spark, tmp_path) -> Stores:
    return Stores.under(spark, str(tmp_path / "stores"))


@pytest.fixture
def configured(spark):
    """Temporarily override Spark configuration: ``with configured({option: value}):``."""

    @contextmanager
    def override_conf(options):
        original_conf = {name: spark.conf.get(name) for name in options}
        try:
            for name, value in options.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def no_broadcasts(configured):
    """Disable automatic broadcast joins."""
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
