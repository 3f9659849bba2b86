import contextlib

import pytest

from lanewise.session import BROADCAST_BYTES, RANGE_BYTES, build_session
from lanewise.sources.tables import Tables
from tests import builders, odd_rows
from tests.comparison import sample_data_dir, settings

# These events contain full query plans and would dominate the event log if not excluded.
PLAN_EVENTS = [
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
    for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark in an empty directory so that, as on a cluster, workers cannot import the package."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.build_all_tables()
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds `Tables` from the given rows and the default lookup tables."""

    def build_tables(**rows_by_table):
        data_dir = tmp_path_factory.mktemp("data")
        return Tables(
            spark,
            builders.write_tables(
                data_dir, **{**builders.LOOKUP_TABLES, **rows_by_table}
            ),
        )

    return build_tables


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so every table is too large to broadcast or sort in one task."""
    with settings(spark, {BROADCAST_BYTES: "0", RANGE_BYTES: "64"}):
        yield
