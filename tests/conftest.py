import os

import pytest

from loadwright import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone to expose time zone dependencies. Each task gets two attempts."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "*, 2",
        {
            "spark.checkpoint.dir": str(temp_dir / "scratch"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/{os.environ.get('TEST_DATA_SET', 'sf0.01')}"


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "ware house")


@pytest.fixture
def warehouse(spark, work_dir):
    return Warehouse(spark, work_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_scale(settings, monkeypatch):
    """Force the query plans used for data too large to broadcast or fit in one partition."""
    monkeypatch.setattr("loadwright.operators.joins.LEAST_PIECE_ROWS", 20)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
