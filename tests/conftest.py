import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from rxassay.jobs import JOBS
from rxassay.session import get_session
from tests.brute_force.values import InMemoryTables
from tests.odd_tables import generate_edge_case_rows, read_schemas, write_tables
from tests.support import TINY_LIMITS


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the table folders sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.rxassay.blockRecords": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def schemas(data_root):
    return read_schemas(f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def cases(data_root, schemas, tmp_path_factory):
    """Return the input datasets by case name. ``split`` runs with limits so low that every key is a hot key."""

    def build_case(name, rows):
        return InMemoryTables(
            write_tables(tmp_path_factory.mktemp(name), schemas, rows)
        )

    return {
        "small": InMemoryTables(f"{data_root}/sf0.001"),
        "given": InMemoryTables(f"{data_root}/sf0.01"),
        "holed": InMemoryTables(f"{data_root}/odd"),
        "odd": build_case("odd", generate_edge_case_rows(schemas, seed=1)),
        "split": build_case("split", generate_edge_case_rows(schemas, seed=2)),
        "empty": build_case("empty", {}),
    }


@pytest.fixture(scope="module")
def job_result(request, spark, cases):
    """Look up a job's result on a case as an Arrow table. Jobs for the module's selected tests run concurrently."""
    low_limit_session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        low_limit_session.conf.set(name, value)
    pool = ThreadPoolExecutor(4)

    @cache
    def submit_job(case, job):
        return pool.submit(
            lambda: JOBS[job](
                low_limit_session if case == "split" else spark, cases[case].folder
            ).toArrow()
        )

    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if item.module is request.module and parameters.keys() >= {"case", "job"}:
            submit_job(parameters["case"], parameters["job"])
    yield lambda case, job: submit_job(case, job).result()
    pool.shutdown(cancel_futures=True)
