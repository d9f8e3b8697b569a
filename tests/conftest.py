import os
from pathlib import Path

import pytest

from cartstrata.session import build_session
from cartstrata.sources.warehouse import Warehouse
from tests import odd_rows, small_shop
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on exports containing only the given rows."""
    return lambda job, **tables: job(
        spark, write_exports(tmp_path_factory.mktemp("rows"), **tables)
    )


@pytest.fixture
def shop_csv(tmp_path) -> Path:
    return small_shop.write_csv(tmp_path / "exports")
