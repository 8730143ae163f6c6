"""Check every job that has an exact reference result on sample, edge-case and empty data.

On the edge-case data, each job also runs with the query plans reserved for large tables.
"""

import inspect
import shutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.results import assert_matches_reference, has_reference_result
from wardgate.jobs import JOBS

JOBS_WITH_REFERENCE = [name for name, job in JOBS.items() if has_reference_result(job)]

# These jobs load the tables they need themselves; the others start from a completed load.
LOADING_FIRST = ["admit_inserts"]

CASES = [
    *((name, "odd_clinic", "cluster") for name in JOBS_WITH_REFERENCE),
    *(
        (name, clinic, "spark")
        for clinic in ("odd_clinic", "sample_clinic", "empty_clinic")
        for name in JOBS_WITH_REFERENCE
    ),
]

# Query planning dominates the runtime on tables this small, so run several jobs concurrently.
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def comparisons(
    request, tmp_path_factory
) -> Iterator[dict[tuple[str, str, str], Future]]:
    """Submit a comparison for each selected test. Each future resolves to the number of rows compared."""

    def load_store(input_dir: str, session: SparkSession) -> Path:
        store_dir = tmp_path_factory.mktemp("loaded")
        JOBS["load_model"](session, input_dir, str(store_dir))
        return store_dir

    def run_comparison(
        job_name: str, input_dir: str, session: SparkSession, load_future: Future | None
    ) -> int:
        options = {}
        if load_future:
            options["output_dir"] = shutil.copytree(
                load_future.result(), f"{load_future.result()}-{job_name}"
            )
        return assert_matches_reference(
            JOBS[job_name](session, input_dir, **options), JOBS[job_name], input_dir
        )

    @cache
    def submit_load(input_dir: str, session: SparkSession) -> Future:
        return pool.submit(load_store, input_dir, session)

    def submit_comparison(
        job_name: str, input_dir: str, session: SparkSession
    ) -> Future:
        # Jobs that write output get a copy of a shared, preloaded store to avoid repeating the load.
        shares_load = (
            job_name not in LOADING_FIRST
            and "output_dir" in inspect.signature(JOBS[job_name]).parameters
        )
        return pool.submit(
            run_comparison,
            job_name,
            input_dir,
            session,
            submit_load(input_dir, session) if shares_load else None,
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        case: submit_comparison(case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_result(comparisons, case):
    rows_compared = comparisons[case].result()
    assert rows_compared > 0 or "empty_clinic" in case
