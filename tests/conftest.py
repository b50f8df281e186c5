"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clipledger.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so minimize per-job overhead.
            "spark.default.parallelism": "2",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # A zone with daylight saving and a half-hour offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(settings: dict):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Return a function that captures the physical plans of a DataFrame and all intermediate writes."""
    dataframe_cls = type(spark.range(1))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    return lambda df: df.explain() or capsys.readouterr().out


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables with a few thousand videos."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Realistic tables with enough channels and playlists to evaluate the models trained on them."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small tables dominated by edge cases: nulls, ties, duplicates, hot keys and malformed input."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Tables without any rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), categories=[])
