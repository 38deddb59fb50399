"""Compare each job with its reference SQL on sample tables, a dirty copy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from statline.catalog import get_all_jobs
from statline.sources.schemas import TABLE_SCHEMAS
from tests.made_up import Tables
from tests.roughen import write_dirty_tables
from tests.support import assert_same_rows, get_test_data_dir, run_sql

# Exclude the sheet jobs, which read a directory of CSV sheets instead of tables.
JOBS = {name: job for name, job in get_all_jobs().items() if "_sheets_" not in name}


def get_job_sql(name: str) -> str | None:
    module = JOBS[name].__module__.replace(".jobs", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    dirty = Tables(spark, tmp_path_factory.mktemp("rough"))
    write_dirty_tables(get_test_data_dir("sf0.01"), dirty, seed=1)
    empty = Tables(spark, tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        empty.add(name)
    return {
        "given": get_test_data_dir("sf0.01"),
        "rough": dirty.path,
        "empty": empty.path,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected test cases concurrently, since small jobs leave most cores idle."""

    def run_job(name, data):
        return JOBS[name](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_job, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given", "rough", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    assert data == "empty" or result.num_rows > 0
    assert_same_rows(result, run_sql(folders[data], get_job_sql(name)))


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == 0
