"""Plan checks: the work stays on the JVM, top-n is cut before shuffles, scans are pruned."""

import pytest

from tallywick.plans import archive_jobs, feed_jobs, report_jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    feed_jobs.decode_feed,
    feed_jobs.top_states_per_batch,
    feed_jobs.matching_ids_per_batch,
    feed_jobs.normalized_state_counts_per_batch,
    feed_jobs.rank_state_counts,
    report_jobs.report_from_batches,
    archive_jobs.replay_archive_batch_metrics,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_top_n_per_batch_is_cut_before_the_shuffle(spark):
    plan = plan_of(feed_jobs.top_states_per_batch(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_n_overall_uses_take_ordered(spark):
    plan = plan_of(report_jobs.top_states_from_totals(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_payload_is_parsed_once(spark):
    plan = plan_of(feed_jobs.rank_state_counts(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") <= 2
    assert "Generate explode" in plan


def test_feed_channel_filter_reaches_the_scan(spark):
    from tallywick.sources.feed import read_feed

    plan = plan_of(read_feed(spark, data_dir("sf0.001"), "kinesis").select("payload"))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,kinesis)]" in plan
    assert "ReadSchema: struct<channel:string,payload:string>" in plan


def test_partitioned_archive_scan_is_pruned(spark, tmp_dir):
    from pyspark.sql import functions as F

    from tallywick.sinks.archive import archive_rows, keep_partitions, read_archive, write_archive

    archive = read_archive(spark, f"{data_dir('sf0.001')}/incident_archive.parquet")
    write_archive(archive_rows(archive.drop("batch_date", "batch_hour", "batch_key"), F.lit("k1")), tmp_dir)
    scan = keep_partitions(read_archive(spark, tmp_dir), "2026-03-03", "2026-03-04", [7])
    plan = plan_of(scan)
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    assert scan.count() == archive.where("batch_date between '2026-03-03' and '2026-03-04' and batch_hour = 7").count()


def test_archive_rewrite_keeps_one_copy(spark, tmp_dir):
    from tallywick.plans.export_jobs import backfill_archive_from_csv
    from tallywick.sinks.archive import read_archive

    first = backfill_archive_from_csv(spark, data_dir("odd"), "2026-03-01 00:00:00", archive_root=tmp_dir).count()
    again = backfill_archive_from_csv(spark, data_dir("odd"), "2026-03-01 00:00:00", archive_root=tmp_dir).count()
    assert first == again == read_archive(spark, tmp_dir).count()
