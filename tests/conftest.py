import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelspark.catalog import get_all_jobs
from panelspark.session import get_session
from tests.support import odd_tables
from tests.support.frames import to_pandas


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="folder under TEST_DATA_DIR whose tables the jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark():
    session = get_session(4, {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--sample", "sf0.01"
    )


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample tables plus the generated edge-case funds and files."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("tables"),
        odd_tables.make_edge_case_tables(),
        sample_dir,
        keep_sample=True,
    )


@pytest.fixture
def tables_of(sample_dir, tmp_path_factory):
    """Return a factory that writes a directory of tables containing only the given rows."""
    return lambda **rows_by_table: odd_tables.write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table, sample_dir, keep_sample=False
    )


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a cached loader that reads an input table by name as an Arrow table."""
    return cache(lambda name: pq.read_table(f"{data_dir}/{name}.parquet"))


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Return a function that runs a job on ``data_dir`` with default options and caches its pandas result per session."""
    jobs = get_all_jobs()
    return cache(lambda name: to_pandas(jobs[name](spark, data_dir)))
