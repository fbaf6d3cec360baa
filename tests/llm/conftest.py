import pytest

from tallyline.llm import lookups
from tallyline.session import scoped_settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the query plans used for large lookup tables."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
