"""Bringing stored metric tables in line with the archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.batches import batch_text, parse_batch_text
from tallywick.plans.archive_jobs import archive_batch_metrics
from tallywick.schema import DEFAULT_TOP_N
from tallywick.session import new_work_dir, use_utc
from tallywick.sinks.archive import read_archive
from tallywick.sinks.metric_tables import MetricTables
from tallywick.sources.metric_tables import scan_logs
from tallywick.sources.tables import table_path

_ROW = ["metric", "batch_text", "name", "quantity"]


def _replace(tables: MetricTables, rows: DataFrame) -> None:
    writer = f"repair{uuid.uuid4().hex}"
    tables.append(rows.select("metric", parse_batch_text("batch_text").alias("batch_time"), "name", "quantity"), writer, tables.generation(writer), 0)


def repair_tables(tables: MetricTables, archive: DataFrame, n: int = DEFAULT_TOP_N) -> int:
    """Replace the batches whose stored rows differ from a recount of ``archive``; returns how many did.

    All three tables change under one commit, so an interrupted repair leaves
    the earlier rows in place.  Batches that the archive lacks stay.  Repair
    batches that no stream still adds to.
    """
    recount = archive_batch_metrics(archive, n).select(*_ROW).distinct().persist()
    try:
        stored = tables.read_rows().select(*_ROW)
        both = stored.withColumn("change", F.lit(-1)).unionByName(recount.withColumn("change", F.lit(1)))
        differing = both.groupBy(*_ROW).agg(F.sum("change").alias("change")).where("change != 0").select("batch_text").distinct()
        batches = differing.join(recount.select("batch_text").distinct(), "batch_text", "left_semi").persist()
        changed = batches.count()
        if changed:
            _replace(tables, recount.join(batches, "batch_text", "left_semi"))
        batches.unpersist()
        return changed
    finally:
        recount.unpersist()


def repair_metric_logs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The three metric logs after a repair: lost or wrong batches refilled from the archive, repeated rows dropped.

    The stored logs are taken over into metric tables under ``root`` once;
    later runs with the same ``root`` repair these.
    """
    use_utc(spark)
    tables = MetricTables(spark, root or new_work_dir(spark, "repaired-logs"))
    tables.create()
    if tables.is_empty():
        logs = scan_logs(spark, tables_dir).select("metric", batch_text("batch_time").alias("batch_text"), "name", "quantity")
        _replace(tables, logs.distinct())
    repair_tables(tables, read_archive(spark, table_path(tables_dir, "incident_archive")))
    return tables.read_rows()
