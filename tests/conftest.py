import os
from pathlib import Path

import pytest

from forecourt import settings
from forecourt.session import build_session, configured
from forecourt.sources.landing import AddressFeed
from forecourt.sources.warehouse import Warehouse
from tests.by_hand import write_tables
from tests.helpers import collect_sorted


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # One session runs thousands of queries, and by default retains the plans of the last 1,000.
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "50",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def feed(tmp_path) -> AddressFeed:
    (tmp_path / "landing").mkdir()
    return AddressFeed(str(tmp_path / "landing"), str(tmp_path / "archive"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on ``write_tables`` inputs and collects sorted rows."""
    return lambda query, **tables: collect_sorted(
        query(spark, write_tables(tmp_path, **tables))
    )


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot-key minimum row count so that small datasets exercise skew handling."""
    with configured(spark, {settings.HOT_KEY_MIN_ROWS: "2"}):
        yield
