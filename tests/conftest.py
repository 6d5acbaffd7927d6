"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from spendmart.session import build_session
from spendmart.sources import scratch
from tests.building import LARGE_INPUT_SETTINGS, make_edge_case_tables, write_source

pytest.register_assert_rewrite("tests.comparing")

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Skip the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables to use the execution plans of large ones."""
    for name, value in LARGE_INPUT_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_INPUT_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a source directory with a few thousand commitments and invoices."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return a source directory ten times the size of ``sample``, for evaluating estimates and models."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small source directory with many nulls, duplicates, ties and malformed values."""
    return write_source(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a source directory in which every table is empty."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes a source directory from lists of rows keyed by table name."""
    counter = count()
    return lambda **tables: write_source(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def intermediates(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[str], list[DataFrame]]:
    """Return a function that reads the tables materialized under a given label during the test."""
    recorded = []
    original_scratch_location = scratch.scratch_location

    def record_location(session: SparkSession, label: str) -> str:
        location = original_scratch_location(session, label)
        recorded.append((label, location))
        return location

    monkeypatch.setattr(scratch, "scratch_location", record_location)
    return lambda target_label: [
        spark.read.parquet(location)
        for label, location in recorded
        if label == target_label
    ]
