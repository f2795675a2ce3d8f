"""Jobs over the headered CSV export: typing, metrics, JSON files, messages and backfill."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.counts import gun_stolen_rows, keyed_metric_counts, match_counts
from tallywick.operators.ranking import top_n_per_group
from tallywick.schema import DEFAULT_TOP_N
from tallywick.session import new_work_dir, use_utc
from tallywick.sinks.archive import archive_rows, keep_partitions, read_archive, write_archive
from tallywick.sinks.files import keyed_messages, publish_messages, write_json_lines
from tallywick.sources.csv_export import decode_export


def decode_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export typed by header name, with missing-value tokens as null."""
    return decode_export(spark, tables_dir)


def export_batch_metrics(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The per-batch metrics over the whole export, treated as one batch.

    The top n exact states and cities, and the count of records with a
    stolen or unknown gun that carry an incident id.
    """
    records = decode_export(spark, tables_dir)
    keyed = top_n_per_group(keyed_metric_counts(records), ["metric"], n)
    matches = gun_stolen_rows(match_counts(records, [], require_id=True))
    return keyed.select("metric", "position", "name", "quantity").unionByName(matches)


def publish_csv_messages(
    spark: SparkSession,
    tables_dir: str,
    key: Column | str | None = None,
    fmt: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One keyed JSON message per export row, as the feeder sends them.

    ``key`` is a column (one producer key per row, spreading shards) or one
    constant text.  With ``fmt`` the messages are also published through that
    connector; the returned frame is the messages either way.
    """
    messages = keyed_messages(decode_export(spark, tables_dir), key)
    if fmt:
        publish_messages(messages, fmt, options or {})
    return messages


def export_csv_json_files(
    spark: SparkSession, tables_dir: str, folder: str | None = None, max_lines_per_file: int | None = None
) -> DataFrame:
    """Write every export row as one JSON line into a folder the file stream can watch.

    Returns the lines as read back from the folder.
    """
    folder = folder or new_work_dir(spark, "json-export")
    write_json_lines(decode_export(spark, tables_dir), folder, max_lines_per_file)
    return spark.read.text(folder).select("value")


def backfill_archive_from_csv(
    spark: SparkSession,
    tables_dir: str,
    batch_time: str | datetime = "2026-03-01 00:00:00",
    archive_root: str | None = None,
    batch_key: str | None = None,
) -> DataFrame:
    """Load the whole export into the archive as one batch at ``batch_time`` (UTC).

    The batch key is derived from the batch time, so a rerun with the same
    time replaces the same partition and leaves one copy.  Returns the
    partition as read back.
    """
    use_utc(spark)
    if isinstance(batch_time, datetime):
        ts = batch_time.astimezone(timezone.utc).replace(tzinfo=None)
    else:
        ts = datetime.strptime(batch_time, "%Y-%m-%d %H:%M:%S")
    key = batch_key or "backfill-" + ts.strftime("%Y%m%dT%H%M%S")
    root = archive_root or new_work_dir(spark, "archive")
    records = decode_export(spark, tables_dir).withColumn(
        "batch_time", F.to_timestamp(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")))
    )
    write_archive(archive_rows(records, F.lit(key)), root)
    stored = keep_partitions(read_archive(spark, root), ts.strftime("%Y-%m-%d"), ts.strftime("%Y-%m-%d"), [ts.hour])
    return stored.where(F.col("batch_key") == key)
