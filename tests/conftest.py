import os

import pytest
from pyspark.sql import SparkSession

from roomledger.runtime.folders import unique_name
from roomledger.store import Store
from tests import datasets
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={base_dir}/derby.log",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, unique_name("test"), str(tmp_path / "store"))


@pytest.fixture
def without_broadcast(spark):
    """Force shuffle joins and lower the skew threshold to simulate large tables."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("odd"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Return each dataset directory in turn. The edge-case dataset also exercises the large-table code paths."""
    if request.param == "odd":
        request.getfixturevalue("without_broadcast")
    return request.getfixturevalue(f"{request.param}_dir")
