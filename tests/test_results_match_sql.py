"""Compare every job expressible in SQL with its reference query on sample, edge-case and empty tables."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from acreline.cli import JOBS
from acreline.concurrency import try_run_concurrently
from tests.compare import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(
    scope="module", params=["small_source", "unruly_source", "empty_source"]
)
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, source):
    """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name: str):
        return JOBS[name](spark, source).toArrow()

    return try_run_concurrently(
        spark,
        {
            name: partial(run_job, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        },
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, source, outcomes):
    results, errors = outcomes
    if name in errors:
        raise errors[name]
    assert_matches_sql(results[name], source, get_reference_sql(JOBS[name]))
