import os
from pathlib import Path

import pytest

from realyield.session import build_session
from tests import sample_data

pytest.register_assert_rewrite("tests.support")

# Disable the slow C2 JIT compiler, which does not benefit thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose wall-clock timestamps converted through the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a function that resolves a dataset name to its path, from `sample_data.DATASETS` or TEST_DATA_DIR."""
    generated_dir = tmp_path_factory.mktemp("data")

    def get_dataset_path(name: str) -> str:
        if name in sample_data.DATASETS:
            if not (generated_dir / name).exists():
                sample_data.DATASETS[name](generated_dir / name)
            return str(generated_dir / name)
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_dataset_path
