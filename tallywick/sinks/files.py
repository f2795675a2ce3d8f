"""Writing records as JSON lines and as keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.schema import FEED_COLUMNS, INCIDENT_COLUMNS
from tallywick.sources.tables import has_files

# to_json option that writes null fields as JSON null instead of dropping them.
_KEEP_NULLS = {"ignoreNullFields": "false"}


def record_json(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per record, in column ``value``; nulls are written as null."""
    cols = columns or INCIDENT_COLUMNS
    return records.select(F.to_json(F.struct(*cols), _KEEP_NULLS).alias("value"))


def write_json_lines(records: DataFrame, folder: str, max_lines_per_file: int | None = None) -> None:
    """Write one JSON object per line into text files of ``folder``."""
    writer = record_json(records).write.mode("overwrite")
    if max_lines_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_lines_per_file))
    writer.text(folder)


def keyed_messages(records: DataFrame, key=None) -> DataFrame:
    """``key`` and JSON ``value`` per record.  ``key`` is a column or a constant text."""
    if key is None:
        key = F.lit("incidents")
    elif isinstance(key, str):
        key = F.lit(key)
    return records.select(key.cast("string").alias("key"), F.to_json(F.struct(*INCIDENT_COLUMNS), _KEEP_NULLS).alias("value"))


def publish_messages(messages: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Send keyed messages through a message-stream connector (Kafka, Kinesis ...).

    The connector must be on the classpath; executors write in parallel.
    """
    messages.write.format(fmt).options(**options).save()


def publish_to_folder(messages: DataFrame, folder: str, channel: str = "kinesis") -> None:
    """Publish keyed messages once, as Parquet files of a feed that a stream can read.

    Offsets are distinct but leave gaps.  A folder that was published completely stays as it is.
    """
    if has_files(messages.sparkSession, folder):
        return
    feed = messages.select(
        F.monotonically_increasing_id().alias("feed_offset"),
        F.lit(channel).alias("channel"),
        F.col("key").alias("stream_key"),
        F.lit(None).cast("string").alias("file_name"),
        F.current_timestamp().alias("arrival_ts"),
        F.col("value").alias("payload"),
    )
    feed.select(*FEED_COLUMNS).write.mode("append").parquet(folder)
