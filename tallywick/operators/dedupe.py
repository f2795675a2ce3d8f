"""Removing repeated deliveries and repeated archive writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_offsets(feed: DataFrame) -> DataFrame:
    """Keep one copy per ``feed_offset``: a redelivered message keeps its offset.

    Copies are identical, so any one serves; ``dropDuplicates`` keeps the
    first row per key with a partial aggregation before the shuffle.
    """
    return feed.dropDuplicates(["feed_offset"])


def surviving_batch_keys(archive: DataFrame) -> DataFrame:
    """One ``(batch_time, batch_key)`` per archived batch: the smallest key of each batch."""
    return archive.groupBy("batch_time").agg(F.min("batch_key").alias("batch_key"))


def dedupe_archive_replays(archive: DataFrame) -> DataFrame:
    """Drop the rows of every extra batch key a restart wrote for the same batch.

    Rows repeated within one key stay.  The key list has one row per batch,
    and the join is a left semi join: adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    keep = surviving_batch_keys(archive)
    kept = archive.join(keep, on=["batch_time", "batch_key"], how="left_semi")
    return kept.select(*archive.columns)
