"""Shared Spark session and dataset fixtures."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import get_shared_dataset_path, write_dataset
from wardlake.operators import lookups, records
from wardlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("wardlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shared_dir():
    return get_shared_dataset_path("sf0.01")


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-data code paths, with broadcast joins and partition coalescing disabled."""
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(lookups, "HOT_KEY_SHARE", 0.25)
    monkeypatch.setattr(records, "ROWS_PER_RANGE", (50, 1000))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
