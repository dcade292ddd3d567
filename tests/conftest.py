import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfgate.session import build_session
from tests import sample_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the time zone, so test with one that has daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session that treats every input as large, forcing salted joins and partitioned sequences."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("odd"), sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    return sample_tables.write_tables(folder, sample_tables.make_empty_tables())


@pytest.fixture(scope="module")
def run_ahead(request):
    """Submit `run_case(**params)` for each selected case of a test and return futures by case name.

    On small tables, runtime is dominated by single-threaded planning, so jobs can run concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_cases(test_name, run_case):
        cases = (
            item
            for item in request.session.items
            if item.module is request.module and item.originalname == test_name
        )
        return {
            item.name: pool.submit(run_case, **item.callspec.params) for item in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
