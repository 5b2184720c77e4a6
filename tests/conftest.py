"""Shared Spark session and test data fixtures."""

import os

import pytest

from faultlake.operators.joins import TILE_SIDE_SETTING
from faultlake.operators.overlap import HOT_SLOT_SIZE_SETTING
from faultlake.operators.series import BLOCK_ROWS_SETTING
from faultlake.session import build_session
from faultlake.warehouse import Warehouse
from tests.odd_fleet import generate_edge_case_tables
from tests.support import make_data_dir

# Use a non-UTC zone with daylight saving time to expose unintended time zone conversions.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                f"-Duser.timezone={TIME_ZONE} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that forces small inputs through the large-table and skew code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_ROWS_SETTING, "7")
    session.conf.set(HOT_SLOT_SIZE_SETTING, "2")
    session.conf.set(TILE_SIDE_SETTING, "5")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
