import os
from collections import defaultdict

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import count_rows_by_operator
from wikiframes.sources.workspace import WorkTable


def pytest_addoption(parser):
    parser.addoption(
        "--folders",
        default="awkward",
        help="comma-separated data folders to check every job on: awkward, empty, or names inside TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder",
            metafunc.config.getoption("folders").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These settings only reduce the overhead of planning and compiling many small queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample wiki datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder(request, spark, tmp_path_factory):
    """Return the path of an input dataset to run jobs on."""
    if request.param not in ("awkward", "empty"):
        return f"{request.getfixturevalue('data_dir')}/{request.param}"
    rows_by_table = awkward.generate_tables() if request.param == "awkward" else {}
    return awkward.write_data_folder(
        tmp_path_factory.mktemp(request.param), **rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the current test. A value of None unsets the key."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def work_rows(monkeypatch):
    """Collect ``count_rows_by_operator`` results for every work table saved during the test."""
    counts_by_operator = defaultdict(list)
    original_save = WorkTable.save

    def save_with_row_counts(table, df, **metrics):
        for operator, row_counts in count_rows_by_operator(df).items():
            counts_by_operator[operator] += row_counts
        return original_save(table, df, **metrics)

    monkeypatch.setattr(WorkTable, "save", save_with_row_counts)
    return counts_by_operator
