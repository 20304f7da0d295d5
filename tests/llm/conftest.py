import os
from pathlib import Path

import pytest

SMALL_LIMITS = {
    "kindred.plans.joins.BROADCAST_ROWS": 6,
    "kindred.plans.joins.BLOCK_ROWS": 3,
    "kindred.llm.jaccard_join.SHARD_SETS": 8,
    "kindred.llm.block_index.REFERENCE_BLOCKS": 4,
    "kindred.llm.crowded_anchors.EARLIEST_BLOCKS": 2,
    "kindred.llm.packing.SHARD_PIECES": 400,
}


@pytest.fixture(params=["usual limits", "small limits"])
def any_limits(request, monkeypatch):
    """Run a test with default limits, then with small ones that trigger the code paths for large and skewed data."""
    if request.param == "small limits":
        for name, value in SMALL_LIMITS.items():
            monkeypatch.setattr(name, value)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
