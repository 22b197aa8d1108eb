"""Shared Spark session and test data fixtures."""

import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from metersift.runtime import configured
from tests.odd_tables import write_edge_case_tables

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite runs thousands of tiny queries, so compilation time dominates execution time.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # A time zone with DST exposes code that converts timestamp_ntz values via the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans on small inputs: many slices, salted joins and no automatic broadcast."""
    conf_overrides = {
        "spark.metersift.minSliceRows": "3",
        "spark.metersift.broadcastBytes": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def learnable_dir():
    """Return the directory of a dataset with enough labelled rows to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
