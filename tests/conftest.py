import os
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.inputs import load_offices
from civiclake.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    MAX_WHOLE_FILE_BYTES,
    build_session,
)
from tests.tables import (
    OFFICES,
    make_arrow_table,
    generate_edge_case_tables,
    write_tables,
)

# Low thresholds let a few hundred rows exercise the code paths for hot keys, large tables and large files.
LOW_LIMIT_SETTINGS = {
    MAX_GROUP_ROWS.setting: "20",
    MAX_BROADCAST_BYTES.setting: "0",
    MAX_WHOLE_FILE_BYTES.setting: "5000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test tables are too small to justify the overhead of the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("civiclake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session that forces the large-data code paths and uses a time zone with daylight saving."""
    session = spark.newSession()
    for setting, value in LOW_LIMIT_SETTINGS.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame with the schema of a named input table."""

    def build_df(name, rows):
        table = make_arrow_table(name, rows)
        return spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )

    return build_df


@pytest.fixture(scope="session")
def offices(spark, tmp_path_factory):
    return load_offices(
        spark, write_tables(tmp_path_factory.mktemp("offices"), raw_offices=OFFICES)
    )
