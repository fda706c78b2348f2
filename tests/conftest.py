import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marginmill.scratch import materialize
from marginmill.star import Star
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Use a time zone with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Query planning and compilation dominate the runtime on tiny inputs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR isn't set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("example"), datasets.worked_example()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def spread_out(spark):
    """Return a session with auto broadcast joins and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Lower the snapshot interval so that every table's third batch builds on a snapshot."""
    monkeypatch.setattr("marginmill.sources.batch_table.SNAPSHOT_EVERY", 2)


@pytest.fixture(scope="session")
def large_sales(spark, sample_data):
    """Return a sales dataset large enough to test the accuracy of estimates and models."""
    return materialize(Star.read(spark, str(sample_data / "sf0.1")).sales)


@pytest.fixture(scope="session")
def awkward_sales(spark, awkward_dir):
    return materialize(Star.read(spark, awkward_dir).sales)
