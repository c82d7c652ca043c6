import os
import tempfile

import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = [
    "fleet",
    "airframe_masters",
    "slots",
    "maintenance_slots",
    "flights",
    "maintenance_events",
    "operation_interruptions",
    "logbook_orders",
    "forecasted_orders",
    "work_packages",
    "attachments",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("skyledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("skyledger.warehouse.dir", tempfile.mkdtemp(prefix="skyledger-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture
def scratch(spark) -> str:
    """A fresh shared folder for one test's stored tables."""
    from skyledger.plans.storage import new_run_dir

    return new_run_dir(spark, "test")
