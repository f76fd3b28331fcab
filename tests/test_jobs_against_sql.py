"""Compare every job that can be expressed in SQL with its reference query."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from sensorlens.cli import JOBS
from sensorlens.operators.shards import MIN_SHARD_ROWS_SETTING
from sensorlens.plans import ingestion_sql
from tests.comparison import assert_same_rows, run_sql


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


REFERENCE_SQL_BY_JOB = {name: sql for name in JOBS if (sql := get_reference_sql(name))}
REFERENCE_SQL_BY_JOB |= {
    "contract_gate": ingestion_sql.GATE_VERDICTS,
    "publish_datasets": ingestion_sql.DATASET_REGISTER,
}
FREE_TEXT_COLUMNS = ("detail", "location")


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def results(request, spark):
    """Yield the dataset name, its directory, and a future for each selected job's result.

    ``odd_data`` is split into tiny shards. Jobs this small spend most of their time waiting, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_data":
        session.conf.set(MIN_SHARD_ROWS_SETTING, "16")

    def run_job(job_name: str):
        return JOBS[job_name](session, data_dir).drop(*FREE_TEXT_COLUMNS).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    futures = {
        case["name"]: pool.submit(run_job, case["name"])
        for case in selected_cases
        if case["results"] == request.param
    }
    yield request.param, data_dir, futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(results, name):
    dataset_name, data_dir, futures = results
    expected = run_sql(REFERENCE_SQL_BY_JOB[name], data_dir)
    assert_same_rows(futures[name].result(), expected)
    assert expected.num_rows > 0 or dataset_name != "odd_data"
