import os
from pathlib import Path

import pytest

from gamelake.operators.joins import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from gamelake.plans.book import build_opening_book
from gamelake.plans.layout import Layout
from gamelake.session import create_session_builder
from tests.support.awkward import generate_edge_case_tables
from tests.support.games import BOOK, frame, write_inputs

pytest.register_assert_rewrite("tests.support.compare")

# These settings let a few hundred rows exercise code paths normally reached only by huge tables.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_CONF: "0",
    HOT_KEY_ROWS_CONF: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a daylight saving time zone. Results must not depend on the time zone."""
    session = (
        create_session_builder("gamelake-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge_spark(spark):
    """Simulate large data: no broadcast joins, mostly hot keys, and ordered groups spanning partitions."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "huge_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def book(spark):
    return build_opening_book(frame(spark, "opening_lines", BOOK))


@pytest.fixture
def layout(tmp_path):
    return Layout(str(tmp_path / "lake"), buckets=4)
