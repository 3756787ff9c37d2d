"""Shared Spark session and dataset fixtures."""

import os
import time
from functools import cache
from pathlib import Path
from uuid import uuid4

import pytest

from tests.messy import write_messy_tables, write_tables
from windsift import DatabaseSource, Fleet, build_session
from windsift.settings import APRIL_2011

# Use a time zone with daylight saving time in Python, the JVM and the session to expose time zone dependencies.
ZONE = "Europe/London"
# Test jobs are too short to benefit from the optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = ZONE
    time.tzset()
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-Duser.timezone={ZONE} -Dderby.stream.error.file={tmp_dir}/derby.log {SHORT_JOB_JVM_OPTIONS}"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": ZONE,
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{tmp_dir}/checkpoints")
    return session


@pytest.fixture
def conf(spark):
    """Yield a setter for session options, and restore the original values after the test."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, conf):
    """Run a test twice: with automatic broadcast joins enabled, and with them disabled to simulate large tables."""
    if request.param == "salted":
        conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample():
    """Return the directory of sample extracts for a fleet of 100 wind farms."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a directory of small extracts with many ties, nulls and dangling foreign keys."""
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty extracts."""
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})
    return str(folder)


@pytest.fixture(scope="session")
def fleet_of(spark):
    """Return a cached `Fleet` loader, so each directory's histories are cleaned only once per test session."""
    return cache(lambda folder: Fleet.open(spark, folder, APRIL_2011))


@pytest.fixture
def database(spark):
    """Return a factory that creates an in-memory Derby database from SQL statements."""

    def create_database(*statements, **source_options):
        url = f"jdbc:derby:memory:{uuid4().hex}"
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{url};create=true"
        )
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.close()
        return DatabaseSource(url, **source_options)

    return create_database
