import os
from pathlib import Path

import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import spark_partition_id, udf

from shelfprice.models import boosting
from shelfprice.operators import features
from shelfprice.session import SHARED_FOLDER_SETTING, build_session
from shelfprice.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import DataBuilder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_fits(monkeypatch):
    """Lower the number of training examples per partition and return the new value."""
    monkeypatch.setattr(boosting, "EXAMPLES_PER_PARTITION", 100)
    return boosting.EXAMPLES_PER_PARTITION


@pytest.fixture
def fit_tasks(monkeypatch):
    """Record partition sizes for each ``fit`` call, with a target of 10 examples per partition."""
    partition_sizes, original_fit = [], Estimator.fit

    def fit_spy(estimator, train_df):
        partition_counts = train_df.groupBy(spark_partition_id()).count().collect()
        partition_sizes.append([size for _, size in partition_counts])
        return original_fit(estimator, train_df)

    monkeypatch.setattr(boosting, "EXAMPLES_PER_PARTITION", 10)
    monkeypatch.setattr(Estimator, "fit", fit_spy)
    return partition_sizes


@pytest.fixture
def parsed_histories(spark, monkeypatch):
    """Return an accumulator that counts the price histories parsed during a test."""
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = features.number_array

    @udf("array<double>")
    def record_parse(prices):
        parse_count.add(1)
        return prices

    monkeypatch.setattr(
        features, "number_array", lambda text: record_parse(original_parse(text))
    )
    return parse_count


@pytest.fixture(scope="session")
def make(spark):
    return DataBuilder(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return str(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
