"""Tests that each deterministic job matches its reference SQL query on four kinds of input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywatch.jobs import discover_jobs
from tests import made_up
from tests.comparing import RESULT_COLUMNS, SQL_STATEMENTS, assert_same_rows, run_sql

JOBS = discover_jobs()


def compares_two_tables(job_name: str) -> bool:
    return (
        sum(
            f"{dataset}_contacts" in SQL_STATEMENTS[job_name]
            for dataset in ("train", "test", "current")
        )
        == 2
    )


# Each case is (session fixture name, data directory fixture name, job name).
CASES = [
    *[("spark", "small_dir", name) for name in SQL_STATEMENTS],
    *[("cramped", "awkward_dir", name) for name in SQL_STATEMENTS],
    *[
        ("spark", "empty_dir", name)
        for name in SQL_STATEMENTS
        if name != "ingest_train_files"
    ],
    *[
        ("spark", "no_reference_dir", name)
        for name in SQL_STATEMENTS
        if compares_two_tables(name)
    ],
]


@pytest.fixture(scope="module")
def no_reference_dir(tmp_path_factory) -> str:
    tables = dict(made_up.awkward_tables())
    tables["train_contacts"] = tables["train_contacts"].slice(0, 0)
    return made_up.write(tmp_path_factory.mktemp("no_reference"), tables)


@pytest.fixture(scope="module")
def results(request):
    """Submit the selected cases to a thread pool, since small jobs spend most of their time idle."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in test_items]

    def run_case(session, data_dir, job_name):
        result_df = JOBS[job_name](session, data_dir)
        return (
            result_df.dtypes,
            result_df.toArrow(),
            run_sql(SQL_STATEMENTS[job_name], data_dir),
        )

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_case, *map(request.getfixturevalue, case[:2]), case[2])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: f"{case[1]}-{case[2]}")
def test_job_matches_reference_sql(results, case):
    dtypes, actual, expected = results[case].result()
    assert dtypes == RESULT_COLUMNS[case[2]]
    assert_same_rows(actual, expected)
