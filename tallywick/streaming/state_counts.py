"""Counts per key held in the stream engine's state store.

The aggregation is a plain ``groupBy().count()`` on a streaming frame:
Spark keeps the running count per key in its checkpointed state store and,
in complete mode, emits the whole updated table after every micro-batch.
Each emitted table is published as a totals version, recording the
micro-batch, so a replay after a restart publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.decode import decode_feed
from tallywick.schema import NAME_TOTALS_SCHEMA
from tallywick.sinks.totals_store import TotalsStore
from tallywick.streaming.pipeline import writer_tag


def state_count_query(feed: DataFrame, field: str = "state") -> DataFrame:
    """A streaming aggregation: decoded records per exact value of ``field``."""
    decoded = decode_feed(feed, keep=[])
    return decoded.groupBy(F.col(field).alias("name")).agg(F.count(F.lit(1)).alias("quantity"))


def run_state_counts(spark: SparkSession, feed: DataFrame, store_root: str, checkpoint: str, processing_time: str | None = None):
    """Start the aggregation; every micro-batch's full table becomes a new totals version."""
    store = TotalsStore(spark, store_root, NAME_TOTALS_SCHEMA)

    def publish(table: DataFrame, epoch_id: int) -> None:
        batch_id = f"{writer_tag(checkpoint)}-{epoch_id}"
        if not store.includes(batch_id):
            store.publish(table, includes=batch_id)

    writer = (
        state_count_query(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(), store
