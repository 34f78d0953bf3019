"""Shared pytest fixtures for the Spark session and test event logs."""

from __future__ import annotations

from itertools import count

import pytest

from ludomart.session import build_session
from ludomart.sources.event_log import read_events
from ludomart.sources.table import Warehouse
from tests import dirty_data
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The tests run many small jobs, which are faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby') / 'derby.log'}"
        ),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def events_of(spark, tmp_path):
    """Return a factory that writes log rows to Parquet and reads them back as typed events."""
    dir_counter = count()
    return lambda rows: read_events(
        spark, write_data_dir(tmp_path / f"data-{next(dir_counter)}", rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    """Return a data directory containing the tables from :mod:`tests.dirty_data`."""
    tables = (
        dirty_data.LOG,
        dirty_data.BACKLOG,
        dirty_data.LINES,
        dirty_data.ERASED_USER_IDS,
    )
    return write_data_dir(tmp_path_factory.mktemp("dirty"), *tables)
