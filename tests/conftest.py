import os

import pytest
from pyspark.sql import SparkSession

from gridloom.session import build_session
from gridloom.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", shuffle_partitions=8, app="gridloom-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small 'odd' copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables(spark, tmp_path):
    """Write small input tables built by a test and return their folder."""

    def write(**frames) -> str:
        for name, rows in frames.items():
            df = rows if hasattr(rows, "schema") else spark.createDataFrame(rows, SCHEMAS[name])
            df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        for name, schema in SCHEMAS.items():
            path = tmp_path / f"{name}.parquet"
            if not path.exists():
                spark.createDataFrame([], schema).write.mode("overwrite").parquet(str(path))
        return str(tmp_path)

    return write
