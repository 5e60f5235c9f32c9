import os
from pathlib import Path

import hypothesis
import pytest

from riderisk.schemas import TABLE_SCHEMAS
from riderisk.session import build_session
from riderisk.storage.tables import empty_frame, table_path

# Disable deadlines: the Spark JVM running alongside the tests can stall any example.
hypothesis.settings.register_profile("beside-spark", deadline=None)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with DST, which must not affect any wall-clock result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    directory = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        empty_frame(spark, schema).write.parquet(table_path(directory, name))
    return directory


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for a single test."""
    originals = {}

    def override_conf(key: str, value: str) -> None:
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def set_limit(set_conf):
    """Lower a size limit for a single test, so that small inputs exercise the large-data code path."""
    return lambda limit, value: set_conf(limit.key, str(value))
