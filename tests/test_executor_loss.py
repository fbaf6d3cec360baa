"""Test that job results are unchanged when all data stored on executors is lost before each write."""

import pytest

from tallyline.catalog import JOBS
from tallyline.streaming import final_results_sql
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["user_order_count_job", "payment_risk_job", "order_state_upsert_stream"]
)
def test_job_recovers_from_executor_loss(spark, awkward_dir, losses, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir),
        awkward_dir,
        getattr(final_results_sql, name.upper()),
    )
    assert len(losses) > 1
