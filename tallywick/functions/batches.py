"""Processing batches: tumbling intervals of arrival time, labelled by their end.

Intervals are aligned to 1970-01-01 00:00:00 UTC.  A message arriving exactly
on a boundary opens the next interval (start <= arrival < end).  Labels are
rendered in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def batch_end(arrival: Column | str, seconds: int = 20) -> Column:
    """End of the tumbling interval of ``seconds`` that holds ``arrival``."""
    if seconds <= 0:
        raise ValueError("the batch interval must be positive")
    step = seconds * 1_000_000
    micros = F.unix_micros(_c(arrival))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def batch_text(batch_time: Column | str) -> Column:
    """A batch time as stored in the metric tables: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_c(batch_time), BATCH_TEXT_FORMAT)


def parse_batch_text(text: Column | str) -> Column:
    """Inverse of :func:`batch_text`."""
    return F.to_timestamp(_c(text), BATCH_TEXT_FORMAT)


def batch_date(batch_time: Column | str) -> Column:
    """``yyyy-MM-dd`` of the batch time: the archive's first partition level."""
    return F.date_format(_c(batch_time), "yyyy-MM-dd")


def batch_hour(batch_time: Column | str) -> Column:
    """Hour of the batch time, 0 to 23: the archive's second partition level."""
    return F.hour(_c(batch_time)).cast("int")
