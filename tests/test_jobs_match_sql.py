"""Test each job against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallyflow.plans.catalog import get_all_jobs, get_area_jobs
from tallyflow.plans.expected import expected_sql
from tests.builders import create_streaming_session

JOBS = get_all_jobs()
STREAMING_JOBS = get_area_jobs("streams") | get_area_jobs("workflows")
EXPECTED_SQL = expected_sql()


@pytest.fixture(scope="module")
def results(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job: str, dataset: str) -> pa.Table:
        session = (
            create_streaming_session(spark)
            if job in STREAMING_JOBS
            else spark.newSession()
        )
        return JOBS[job](session, datasets[dataset]).toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.originalname == "test_job_returns_what_its_sql_states"
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_reference_query_has_registered_job():
    assert set(EXPECTED_SQL) <= set(JOBS)
