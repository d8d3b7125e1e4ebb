"""Tests that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from barsignals.cli import discover_jobs
from barsignals.definitions import list_query_names
from tests.comparing import assert_matches_reference_sql
from tests.settings import LARGE_INPUT_SETTINGS, configured

JOBS = discover_jobs()
SETTINGS = {
    "sample_folder": {},
    "awkward_folder": LARGE_INPUT_SETTINGS,
    "empty_folder": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected job. They run concurrently because query planning dominates small jobs."""
    folder = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        assert_matches_reference_sql(JOBS[name](spark, folder), name, folder)

    with configured(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in list_query_names()])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
