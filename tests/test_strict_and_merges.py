"""Strict decoding, malformed payloads and successive totals merges."""

import pytest
from pyspark.sql import functions as F

from tallywick.operators.decode import fail_on_bad, flag_messages
from tallywick.plans import totals_jobs
from tests.conftest import data_dir
from tests.helpers import rows_of

# Made up for the test: payloads that are not one JSON object.
MALFORMED = ["{'state': 'Ohio'}", '{"state": "Ohio"} junk}', '{"state": "Ohio"}{"state": "Utah"}', "", " ", "null", "[1, 2]", "{bad"]


def feed(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "feed_offset long, payload string")


def test_malformed_payloads_do_not_decode(spark):
    flagged = flag_messages(feed(spark, [*MALFORMED, '{"state": "Ohio"} ']))
    assert [r.feed_offset for r in flagged.where("decoded").collect()] == [len(MALFORMED)]


def test_strict_mode_fails_on_a_bad_message(spark):
    good, bad = (fail_on_bad(flag_messages(feed(spark, [p]))) for p in ('{"state": "Ohio"}', "{bad"))
    assert good.count() == 1
    with pytest.raises(Exception, match="does not decode"):
        bad.count()


@pytest.mark.parametrize("merge, table", [(totals_jobs.merge_state_totals, "state_totals"), (totals_jobs.merge_place_totals, "place_totals")])
def test_two_merges_add_up_and_repeat_without_effect(spark, tmp_dir, merge, table):
    folder = data_dir("sf0.001")
    ends = F.date_format(F.window("arrival_ts", "20 seconds").end, "yyyy-MM-dd HH:mm:ss")
    feed_table = spark.read.parquet(f"{folder}/incident_feed.parquet")
    batches = [r.b for r in feed_table.select(ends.alias("b")).groupBy("b").count().orderBy(F.desc("count"), "b").limit(2).collect()]
    total = lambda df: df.agg(F.sum("quantity")).first()[0]
    stored = total(spark.read.parquet(f"{folder}/{table}.parquet"))
    field = {"state_totals": "state", "place_totals": "city_or_county"}[table]
    added = [total(totals_jobs.batch_counts(spark, folder, field, b)) for b in batches]
    merge(spark, folder, batches[0], tmp_dir)
    both = merge(spark, folder, batches[1], tmp_dir)
    assert total(both) == stored + sum(added)
    assert rows_of(merge(spark, folder, batches[0], tmp_dir)) == rows_of(both)
