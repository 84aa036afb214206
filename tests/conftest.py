"""Shared fixtures for the Spark session, input tables and job results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ownergraph.jobs import JOBS
from ownergraph.session import get_session
from ownergraph.sources.scratch import scratch_scope
from tests.datasets import make_messy_tables
from tests.support import collect_rows, run_sql, sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short queries, on which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def clean_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def input_dirs(tmp_path_factory):
    """Return paths to the sample data and to synthetic data with nulls, duplicates and odd text."""
    messy_dir = write_inputs(tmp_path_factory.mktemp("messy"), **make_messy_tables(4))
    return {"sample": sample_dir(), "messy": messy_dir}


@pytest.fixture(scope="session")
def job_results(request, spark, input_dirs):
    """Run each selected test's ``job`` once per dataset in a thread pool and yield the futures."""

    def run_job(job: str, tables: str):
        with scratch_scope():
            return JOBS[job](spark, input_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    runs = [
        (case["job"], case.get("tables", "sample")) for case in cases if "job" in case
    ]
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(run_job, *key) for key in dict.fromkeys(runs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables():
    """Return the default ``input_dirs`` key. Tests override it through parametrisation."""
    return "sample"


@pytest.fixture
def result(job_results, job, tables):
    """Return the output of the test's ``job`` on its ``tables`` as an Arrow table."""
    return job_results[job, tables].result()


@pytest.fixture
def query(input_dirs, tables):
    """Return a function that runs a DuckDB query on the test's ``tables`` and collects the rows."""
    return lambda sql: collect_rows(run_sql(input_dirs[tables], sql))
