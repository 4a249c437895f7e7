"""Fixtures. `TEST_DATA_DIR` names the folder that holds the data sets sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from fitloom.plans.lineage import LOOKUP_ROWS_SETTING
from fitloom.session import build_session
from fitloom.sources.tables import create_local_dataframe
from tests.support import data_sets


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help=f"run the job tests on this folder of TEST_DATA_DIR, or on one of {', '.join(data_sets.DATASET_VARIANTS)}",
    )


def pytest_generate_tests(metafunc):
    """Parametrize `data`, defaulting to the `awkward` edge-case variant of sf0.01, plus sf0.01 for accuracy tests."""
    if "data" in metafunc.fixturenames:
        default_datasets = (
            ["awkward", "sf0.01"]
            if metafunc.definition.get_closest_marker("accuracy")
            else ["awkward"]
        )
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("data_set", None) or default_datasets,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def open_data_set(data_root, tmp_path_factory):
    dataset_cache = {}

    def get_dataset(name):
        if name not in dataset_cache:
            dataset_dir = data_root / name
            if name in data_sets.DATASET_VARIANTS:
                dataset_dir = tmp_path_factory.mktemp(name)
                data_sets.write_dataset_variant(
                    name, data_sets.DataSet("sf0.01", data_root / "sf0.01"), dataset_dir
                )
            elif not dataset_dir.is_dir():
                pytest.fail(f"there is no data set {dataset_dir}")
            dataset_cache[name] = data_sets.DataSet(name, dataset_dir)
        return dataset_cache[name]

    return get_dataset


@pytest.fixture
def data(request, open_data_set):
    return open_data_set(request.param)


@pytest.fixture
def small_data(open_data_set):
    return open_data_set("sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from literal rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema).repartition(
        3
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_lookup(request, configure):
    """Run a test twice: with the default config, and with broadcast joins disabled for per-group lookup tables."""
    if request.param == "shuffled":
        configure(LOOKUP_ROWS_SETTING, 0)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs keep multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
