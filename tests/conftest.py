import os
from pathlib import Path

import pytest

from tests.odd_shop import generate_dirty_tables
from tests.support import write_snapshot
from vendaval.session import build_session, remove_scratch_dir
from vendaval.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    remove_scratch_dir(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample snapshots sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_dirty_tables(seed=1))


@pytest.fixture(params=["sample", "odd"])
def snapshot(request) -> str:
    """Parametrize a test over a realistic snapshot and a small one with data quality issues in nearly every row."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    return request.getfixturevalue("odd_snapshot")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
