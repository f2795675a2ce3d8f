"""Merged archives, repaired metric tables, CSV files through the stream, and the backlog of micro-batches."""

import csv
import glob
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from tallywick.plans import  feed_jobs
from tallywick.sinks.archive import read_archive, write_archive
from tallywick.sinks.compaction import merge_days, read_merged_archive
from tests.conftest import data_dir
from tests.helpers import rows_of

SCALE = "odd"


def test_merged_archive_keeps_every_row_once(spark, tmp_dir):
    stored = read_archive(spark, f"{data_dir(SCALE)}/incident_archive.parquet")
    want = rows_of(stored)
    write_archive(stored, tmp_dir)
    days = sorted(r[0] for r in stored.select("batch_date").distinct().collect())
    assert merge_days(spark, tmp_dir, days[:1]) == days[:1]
    merged = read_merged_archive(spark, tmp_dir)
    assert rows_of(merged) == want
    small = glob.glob(f"{tmp_dir}/batch_date={days[0]}/**/*.parquet", recursive=True)
    opened = merged.where(F.col("batch_date") == days[0]).select(F.input_file_name()).distinct().count()
    assert opened < len(small)
    # Merging again finds nothing to do; the other days follow.
    assert merge_days(spark, tmp_dir, days[:1]) == []
    assert merge_days(spark, tmp_dir) == days[1:]
    assert rows_of(read_merged_archive(spark, tmp_dir)) == want
    # A merge that stopped before its commit is not seen.
    stored.limit(3).withColumn("folder", F.lit("x")).write.partitionBy("batch_date").parquet(f"{tmp_dir}/_merged/run-stopped")
    # A batch that is written again replaces its merged rows, and a new batch joins its day.
    again = stored.where(F.col("batch_time") == stored.agg(F.min("batch_time")).first()[0])
    write_archive(again, tmp_dir)
    assert rows_of(read_merged_archive(spark, tmp_dir)) == want
    late = again.withColumn("batch_key", F.lit("late"))
    write_archive(late, tmp_dir)
    want += rows_of(late)
    assert rows_of(read_merged_archive(spark, tmp_dir)) == want
    assert merge_days(spark, tmp_dir) == days[:1]
    assert rows_of(read_merged_archive(spark, tmp_dir)) == want


def test_stream_backlog(spark):
    folder = data_dir(SCALE)
    log = duckdb.sql(f"SELECT feed_offset, micro_batch, started_ts FROM '{folder}/feed_read_log.parquet'").fetchall()
    arrived = dict(duckdb.sql(f"SELECT feed_offset, min(arrival_ts) FROM '{folder}/incident_feed.parquet' GROUP BY 1").fetchall())
    first = {}
    for offset, run, _ in log:
        if offset in arrived:
            first[offset] = min(run, first.get(offset, run))
    want = Counter()
    for run in {r[1] for r in log}:
        start = max(ts for _, r, ts in log if r <= run)
        waits = [(start - arrived[o]).total_seconds() * 1000 for o, r in first.items() if r == run]
        backlog = sum(1 for o, r in first.items() if r > run and arrived[o].timestamp() <= start.timestamp())
        want[run, len(waits), max(0, int(max(waits))) if waits else None, backlog] += 1
    assert rows_of(feed_jobs.stream_backlog(spark, folder).drop("started_ts")) == want
