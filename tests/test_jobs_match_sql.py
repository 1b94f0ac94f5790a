"""Tests that each job with an exact result returns the same rows as its reference SQL query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from claimloom.catalog import JOBS
from claimloom.plain_sql import load_statement
from tests.comparison import assert_matches_sql

# These jobs are tested for accuracy in `test_models.py` and `test_estimates.py`.
APPROXIMATE_JOBS = (
    "approx_allowed_quantiles",
    "approx_members_per_group",
    "cluster_providers",
    "predict_allowed_amount",
    "predict_claim_refusal",
    "predict_line_group",
    "predict_member_cost",
    "score_billing_anomalies",
)
EXACT_JOBS = [
    name for name in JOBS if name not in (*APPROXIMATE_JOBS, "group_claims_licensed")
]

# Session and data directory fixtures per case. The edge-case tables exercise hot-key handling.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("large_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run a case's selected comparisons concurrently, since a single job leaves cores idle."""
    session, data_dir = map(request.getfixturevalue, CASES[request.param])
    selected_tests = {item.name for item in request.session.items}

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](session, data_dir), load_statement(name), data_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in EXACT_JOBS
        if f"test_job_matches_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
