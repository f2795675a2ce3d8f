"""Running-totals jobs: merge one batch into stored totals, and the merge's prior generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.batches import batch_end, batch_text
from tallywick.operators.counts import count_by_key
from tallywick.operators.decode import decoded_records, flag_messages
from tallywick.operators.totals import merge_totals, union_delta
from tallywick.schema import DEFAULT_BATCH_SECONDS, NAME_TOTALS_SCHEMA, PLACE, STATE
from tallywick.session import new_work_dir, use_utc
from tallywick.sinks.totals_store import TotalsStore
from tallywick.sources.feed import read_feed
from tallywick.sources.metric_tables import read_totals


def batch_counts(spark: SparkSession, tables_dir: str, field: str, batch: str | None) -> DataFrame:
    """Full, uncut counts per exact key of one batch (``yyyy-MM-dd HH:mm:ss``).

    Without a batch, the latest one is taken.  The batch's arrival times are a
    filter on the scan, so only its own messages are parsed.
    """
    use_utc(spark)
    batch = batch or latest_batch(spark, tables_dir)
    end = F.lit(batch).cast("timestamp")
    start = end - F.expr(f"INTERVAL {DEFAULT_BATCH_SECONDS} SECONDS")
    feed = read_feed(spark, tables_dir).where((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < end))
    return count_by_key(decoded_records(flag_messages(feed), keep=["arrival_ts"]), field)


def latest_batch(spark: SparkSession, tables_dir: str) -> str | None:
    """The batch of the last message, as ``yyyy-MM-dd HH:mm:ss``; null for an empty feed."""
    use_utc(spark)
    last = read_feed(spark, tables_dir).agg(F.max("arrival_ts").alias("arrival_ts"))
    return last.select(batch_text(batch_end("arrival_ts", DEFAULT_BATCH_SECONDS)).alias("b")).first().b


def _merge(spark: SparkSession, tables_dir: str, table: str, field: str, batch: str | None, totals_root: str | None) -> DataFrame:
    """Publish the newest totals plus one batch as a new version that records the batch, unless it is already in."""
    batch = batch or latest_batch(spark, tables_dir)
    store = TotalsStore(spark, totals_root or new_work_dir(spark, table), NAME_TOTALS_SCHEMA)
    batch_id = f"{table}:{batch}"
    if store.includes(batch_id):
        return store.read()
    stored = store.read() if store.latest_version() else read_totals(spark, tables_dir, table)
    return store.read(store.publish(merge_totals(stored, batch_counts(spark, tables_dir, field, batch)), includes=batch_id))


def merge_state_totals(spark: SparkSession, tables_dir: str, batch: str | None = None, totals_root: str | None = None) -> DataFrame:
    """Stored state totals plus one batch's full state counts: the next totals version."""
    return _merge(spark, tables_dir, "state_totals", STATE, batch, totals_root)


def merge_place_totals(spark: SparkSession, tables_dir: str, batch: str | None = None, totals_root: str | None = None) -> DataFrame:
    """Stored city totals plus one batch's full city counts: the next totals version."""
    return _merge(spark, tables_dir, "place_totals", PLACE, batch, totals_root)


def totals_union_delta(spark: SparkSession, tables_dir: str, batch: str | None = None) -> DataFrame:
    """Stored state totals and one batch's state counts stacked, not summed."""
    stored = read_totals(spark, tables_dir, "state_totals")
    return union_delta(stored, batch_counts(spark, tables_dir, STATE, batch))
