"""The raw message feed, read as a table or as a stream.

A feed row is one message: ``feed_offset``, ``channel``, ``stream_key``,
``file_name``, ``arrival_ts`` and the raw ``payload`` text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.schema import FEED_COLUMNS, FEED_SCHEMA
from tallywick.sources.tables import is_directory, read_table, table_path

# Files of a watched folder that one micro-batch reads at most; the next ones read the rest.
FILES_PER_TRIGGER = 100_000


def read_feed(spark: SparkSession, tables_dir: str, channel: str | None = None) -> DataFrame:
    """The stored feed; ``channel`` keeps one channel (the filter reaches the Parquet scan)."""
    feed = read_table(spark, tables_dir, "incident_feed").select(*FEED_COLUMNS)
    return feed.where(F.col("channel") == channel) if channel else feed


def stream_feed(
    spark: SparkSession,
    path: str,
    channel: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """A feed folder read as a stream: each new Parquet file is new input.

    The schema is declared, never inferred, so the stream starts without
    listing or sampling the data.  ``file_glob`` picks files by name.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    feed = reader.parquet(path).select(*FEED_COLUMNS)
    return feed.where(F.col("channel") == channel) if channel else feed


def stream_stored_feed(
    spark: SparkSession, tables_dir: str, channel: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored ``incident_feed`` table of ``tables_dir`` as a stream.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is streamed from its folder, picked by name.
    """
    path = table_path(tables_dir, "incident_feed")
    if is_directory(spark, path):
        return stream_feed(spark, path, channel, max_files_per_trigger)
    return stream_feed(spark, tables_dir, channel, max_files_per_trigger, file_glob="incident_feed.parquet")


def stream_messages(
    spark: SparkSession,
    fmt: str,
    options: dict[str, str],
    payload_col: str = "data",
    key_col: str | None = "partitionKey",
    arrival_col: str | None = None,
    channel: str = "kinesis",
    offset_col: str | None = None,
) -> DataFrame:
    """A message-stream connector (Kinesis, Kafka, Pub/Sub ...) shaped as a feed.

    The connector is chosen by ``fmt`` and configured by ``options``; it must
    be on the classpath.  The payload is decoded as UTF-8 text.  Without an
    arrival column the arrival time is the time the micro-batch runs, which
    is constant within a batch.  ``offset_col`` is the connector's position of
    a message; redelivered messages and preview order need it.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    arrival = F.col(arrival_col).cast("timestamp") if arrival_col else F.current_timestamp()
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return raw.select(
        (F.col(offset_col) if offset_col else F.lit(None)).cast("bigint").alias("feed_offset"),
        F.lit(channel).alias("channel"),
        key.alias("stream_key"),
        F.lit(None).cast("string").alias("file_name"),
        arrival.alias("arrival_ts"),
        F.col(payload_col).cast("string").alias("payload"),
    )


def stream_json_files(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Lines of the JSON files in a watched folder, as a feed on the ``files`` channel.

    Files already in the folder are read as well as new ones.  Each line is
    one message, kept as raw text so that bad lines can be set aside.  A
    file's arrival time is the time it landed in the folder: its
    modification time.  Spark sends the driver an entry for each file of a
    micro-batch, so a full folder is read in several micro-batches, oldest
    files first.
    """
    lines = spark.readStream.format("text").option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
    return lines.select(
        F.lit(None).cast("bigint").alias("feed_offset"),
        F.lit("files").alias("channel"),
        F.lit(None).cast("string").alias("stream_key"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value").alias("payload"),
    )
