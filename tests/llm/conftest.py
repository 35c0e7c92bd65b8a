from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import session_conf


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so lookups use the same join strategy as on a large corpus."""
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
