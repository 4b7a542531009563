import os
import sys
from pathlib import Path

import pytest

from emberlake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_data_folder

pytest.register_assert_rewrite("tests.comparing")

# Tests run many tiny jobs, so use only the C1 JIT compiler. Hadoop spawns a process per file, so use vfork on Linux.
_JVM_OPTIONS = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
if sys.platform == "linux":
    _JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession that retries failed tasks once and uses a time zone with daylight saving time."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root) -> str:
    """A sample dataset large enough to evaluate models and estimates."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
