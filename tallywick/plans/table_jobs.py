"""Preparing the metric tables a run needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.schema import METRIC_TABLES, TABLES_FOR_MODE
from tallywick.sources.tables import table_path

_LISTING_SCHEMA = "table_name string, column_position int, column_name string, data_type string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def init_metric_tables(spark: SparkSession, tables_dir: str, mode: str = "batch") -> DataFrame:
    """Create the tables ``mode`` needs when missing; never touch existing rows.

    ``mode`` is ``batch`` (per-batch logs) or ``all`` (running totals) and is
    checked before anything is written.  A missing table is written empty
    with its declared schema (``ignore`` mode never replaces an existing
    one).  Returns one row per needed table and column, as stored.

    Running totals are versioned: a snapshot an interrupted merge left
    without a commit row is never read, and the next merge takes its version
    number, so no cleanup is needed before a run.
    """
    if mode not in TABLES_FOR_MODE:
        raise ValueError(f"mode must be one of {sorted(TABLES_FOR_MODE)}, not {mode!r}")
    listing = []
    for table in TABLES_FOR_MODE[mode]:
        path = table_path(tables_dir, table)
        if not _exists(spark, path):
            spark.createDataFrame([], METRIC_TABLES[table]).write.mode("ignore").parquet(path)
        schema = spark.read.parquet(path).schema
        for i, field in enumerate(schema.fields, 1):
            listing.append((table, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(listing, _LISTING_SCHEMA)
