import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallywick.session import SESSION_DEFAULTS


def data_dir(scale: str) -> str:
    """A test table folder; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tallywick-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tallywick-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", checkpoints)
    )
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tallywick-run-")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a scale registered as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    folder = data_dir(scale)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con
