from __future__ import annotations

import os
from pathlib import Path

import pytest

from pawledger.plans.catalog import discover_plans
from pawledger.session import SHARED_FOLDER_SETTING, build_session
from pawledger.sources.warehouse import Warehouse
from tests.odd_clinic import generate_edge_case_tables
from tests.support import to_multiset, write_export

# A small young generation is reused frequently, which keeps the memory footprint of a test run low.
JVM_OPTIONS = (
    "-Xms1g",
    "-Xmn256m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose unintended time zone conversions of wall-clock times."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Test jobs are so short that compiling their code would take longer than running it.
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def export(spark, tmp_path):
    """Return a factory that writes an export folder from rows keyed by table name. Other tables are empty."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def warehouse_over(spark, export, tmp_path):
    """Return a factory that opens a new warehouse over source rows keyed by table name."""
    return lambda **tables: Warehouse(spark, tmp_path / "warehouse", export(**tables))


@pytest.fixture
def report(spark, export):
    """Return a function that runs a named plan, with any extra arguments, on rows keyed by table name."""
    return lambda plan_name, *args, **tables: to_multiset(
        discover_plans()[plan_name](spark, export(**tables), *args)
    )
