from __future__ import annotations

import os

import pytest

from feelift import TableStore
from feelift.session import build_session
from tests.marketplace import MarketplaceBuilder
from tests.messy import generate_dirty_marketplace


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "feelift-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-whole-hour UTC offset (+05:30) so that tests catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 2,000 orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Generate a small dataset with nulls, duplicates and edge cases in every table, and return its path."""
    return generate_dirty_marketplace(
        spark, tmp_path_factory.mktemp("messy"), seed=7
    ).save()


@pytest.fixture
def market(spark, tmp_path) -> MarketplaceBuilder:
    """Return a marketplace builder with one experiment in one zone and no traffic."""
    return MarketplaceBuilder(spark, tmp_path / "sources")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "tables"))
