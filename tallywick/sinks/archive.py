"""The record archive: Parquet partitioned by batch date, hour and batch key.

Each write replaces exactly the partitions of the batches it holds (dynamic
partition overwrite), so rewriting a batch after a restart leaves one copy
and never touches other batches.  An empty write replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywick.functions.batches import batch_date, batch_hour
from tallywick.schema import ARCHIVE_COLUMNS, INCIDENT_COLUMNS, INCIDENT_SCHEMA

PARTITION_COLUMNS = ["batch_date", "batch_hour", "batch_key"]

ARCHIVE_SCHEMA = T.StructType(
    list(INCIDENT_SCHEMA.fields)
    + [
        T.StructField("batch_time", T.TimestampType(), True),
        T.StructField("batch_date", T.StringType(), True),
        T.StructField("batch_hour", T.IntegerType(), True),
        T.StructField("batch_key", T.StringType(), True),
    ]
)


def archive_rows(records: DataFrame, batch_key: Column) -> DataFrame:
    """The 28 fields, ``batch_time`` and the three partition columns."""
    return records.select(
        *INCIDENT_COLUMNS,
        "batch_time",
        batch_date("batch_time").alias("batch_date"),
        batch_hour("batch_time").alias("batch_hour"),
        batch_key.cast("string").alias("batch_key"),
    )


def spread_by_batch(rows: DataFrame, rows_per_file: int | None = 100_000, extra: list[str] | None = None) -> DataFrame:
    """Hash-partition rows by batch partition (plus a salt) before a partitioned write.

    Tasks are sized by the number of batch folders, not by bytes: a
    micro-batch replaying a week holds tens of thousands of small batches and
    would otherwise be packed into a single writing task.  A batch of more
    than ``rows_per_file`` rows is spread over several tasks; the salt is a
    hash of the row, so a retried task sees the same rows.  Only such batches are
    listed, so the list is broadcast: a join by batch would first bring all rows
    of a batch to one task.  ``rows_per_file`` None says that no batch has too
    many, which saves counting them.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in PARTITION_COLUMNS + (extra or [])]
    if rows_per_file is None:
        return rows.repartition(n, *cols)
    sizes = rows.groupBy(F.col("batch_key").alias("_key")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files")).where("_files > 1")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.coalesce("_files", F.lit(1)))
    return rows.join(F.broadcast(sizes), F.col("batch_key") == F.col("_key"), "left").repartition(n, *cols, salt).select(*rows.columns)


def write_archive(rows: DataFrame, root: str, rows_per_file: int = 100_000) -> None:
    """Write archive rows, replacing only the partitions present in ``rows``."""
    (
        spread_by_batch(rows.select(*ARCHIVE_COLUMNS), rows_per_file)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its 32 columns.

    The schema is declared so that partition values keep their types
    (``batch_date`` stays text) and no files are sampled.
    """
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)


def keep_partitions(archive: DataFrame, date_from: str | None, date_to: str | None, hours=None) -> DataFrame:
    """Filter on the partition columns only, so a partitioned archive is pruned.

    ``batch_date`` is ``yyyy-MM-dd`` text, whose order is the date order.
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("batch_date") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("batch_date") <= F.lit(date_to))
    if hours is not None:
        cond = cond & F.col("batch_hour").isin(*[int(h) for h in hours])
    return archive.where(cond)
