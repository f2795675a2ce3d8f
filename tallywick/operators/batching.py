"""Assign messages to tumbling processing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.functions.batches import batch_end, batch_text
from tallywick.schema import DEFAULT_BATCH_SECONDS


def assign_batches(df: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS, ts: str = "arrival_ts") -> DataFrame:
    """Add ``batch_time`` (interval end) and ``batch_text`` to every row.

    A pure projection: no shuffle, and it keeps any partitioning of ``df``.
    """
    return df.withColumn("batch_time", batch_end(ts, seconds)).withColumn("batch_text", batch_text("batch_time"))
