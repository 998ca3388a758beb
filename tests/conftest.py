"""Shared Spark session and dataset fixtures."""

import logging
import os
import threading
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import CLUSTER_PLAN_CONF, write_dataset
from tests.topics import Topic
from tieweave.folders import Folder
from tieweave.session import build_session, overridden

# Tests plan thousands of queries on a few rows each, so the JVM's optimising compiler is not worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Number of simulated executor losses. Spark aborts a stage after four consecutive failures.
_LOSSES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir} {_FAST_STARTUP_JVM_OPTIONS}",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster_plans(spark):
    with overridden(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture
def losing_executor(spark):
    java_context = spark.sparkContext._jsc
    finished = threading.Event()
    spark_env = java_context.sc().env()

    def simulate_executor_losses():
        for _ in range(_LOSSES):
            if finished.wait(1):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_losses)
    thread.start()
    yield
    finished.set()
    thread.join()


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, tmp_path)


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, logger="tieweave")
    return caplog


def sample_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return sample_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_dataset("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
