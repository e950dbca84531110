"""Shared fixtures for the Spark session, source folders and warehouse."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import building
from tillframe.settings import WarehousePaths, Settings
from tillframe.sources.warehouse import Warehouse

# Query planning and code generation dominate runtime on small inputs; these settings reduce that overhead.
FAST_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=FAST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the source folder for the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_folder(small_folder, tmp_path_factory) -> str:
    """Create a copy of the small source folder with nulls, duplicates and boundary cases added."""
    base_rows = {
        name: pq.read_table(f"{small_folder}/{name}.parquet").to_pylist()
        for name in building.SCHEMAS
    }
    return building.write_sources(
        tmp_path_factory.mktemp("awkward"),
        invoice_lines=base_rows["invoice_lines"]
        + building.make_edge_case_lines(base_rows["invoice_lines"]),
        line_feed=base_rows["line_feed"]
        + building.make_edge_case_feed_rows(base_rows["line_feed"]),
        sheet_rows=base_rows["sheet_rows"],
        workbooks=base_rows["workbooks"],
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Create a folder of empty source tables."""
    return building.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse with the default settings."""
    return Warehouse(spark, Settings(WarehousePaths.under(str(tmp_path))))
