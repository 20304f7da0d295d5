import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kindred.session import SETTINGS
from tests.support.odd_tables import make_edge_case_tables, write_tables

SMALL_LIMITS = {
    "kindred.plans.joins.BROADCAST_ROWS": 6,
    "kindred.plans.joins.BLOCK_ROWS": 3,
    "kindred.plans.pruning.FILTER_KEYS": 2,
    "kindred.plans.ranking.WINDOW_ROWS": 2,
    "kindred.operators.components.TASK_EDGES": 12,
    "kindred.operators.diagnostics.LISTED_BUCKET_SIZE": 3,
    "kindred.operators.distinct_sets.COPIES_PER_BLOCK": 3,
    "kindred.operators.distinct_sets.HASH_JOIN_ITEMS": 1,
    "kindred.operators.exact_join.RANKED_FROM": 2,
    "kindred.operators.holders.GROUP_HOLDERS": 3,
    "kindred.operators.long_tables.ARRAY_ROWS": 24,
    "kindred.operators.nearest.FIRST_BUDGET": 4,
    "kindred.sources.shards.TASK_KEYS": 50,
    "kindred.sources.versioned.MOST_SEGMENTS": 1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest provided dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small dataset of edge-case rows and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower all size limits so that small inputs exercise the code paths for large and skewed data."""
    for name, value in SMALL_LIMITS.items():
        monkeypatch.setattr(name, value)
