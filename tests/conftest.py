import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from estatehub.session import STARTUP_SETTINGS, configure
from tests.support import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return configure(session)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample inputs at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def site(spark, tmp_path) -> Site:
    """Create an isolated input directory and store for each test."""
    return Site(spark, tmp_path)
