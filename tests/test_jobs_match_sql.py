"""Test that every job with a reference SQL query matches it on the sample, edge-case and empty datasets."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyline.catalog import JOBS
from tallyline.streaming import final_results_sql
from tests.support.compare import assert_matches_sql


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling SQL module, or None if there is none."""
    if job.__module__.startswith("tallyline.streaming"):
        return getattr(final_results_sql, job.__name__.upper(), None)
    if importlib.util.find_spec(f"{job.__module__}_sql"):
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    return None


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(
            job(spark.newSession(), data_dir), data_dir, get_reference_sql(job)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            compare, JOBS[name], request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()
