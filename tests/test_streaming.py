import os
import shutil
from collections import Counter

import duckdb
from pyspark.sql import functions as F
import pytest

from tallywick.operators.counts import keyed_metric_counts
from tallywick.sinks.archive import spread_by_batch
from tests.conftest import data_dir
from tests.helpers import batch_text, decoded_feed, feed_rows, matches, normalize, rows_of, top_per_batch
from tests.plain_decoder import decode

SCALE = "odd"


def expected_log(folder, normalized=False, ids_only=True, n=10, channel="kinesis"):
    out = Counter()
    for field in ("state", "city_or_county"):
        counts = Counter()
        for _, ts, rec in decoded_feed(folder, channel):
            key = normalize(rec[field]) if normalized else rec[field]
            counts[(batch_text(ts), key)] += 1
        for (b, pos, k, q), c in top_per_batch(counts, n).items():
            out[(field, b, pos, k, q)] += c
    hits = Counter()
    for _, _, _, _, ts, payload in feed_rows(folder, channel):
        rec = decode(payload)
        ok = rec is not None and matches(rec["gun_stolen"]) and (rec["incident_id"] is not None or not ids_only)
        hits[batch_text(ts)] += int(ok)
    for b, q in hits.items():
        out[("gun_stolen", b, 1, None, q)] += 1
    return out


def expected_totals(folder, normalized=False, channel="kinesis"):
    out = Counter()
    for _, _, rec in decoded_feed(folder, channel):
        for field in ("state", "city_or_county"):
            out[(field, normalize(rec[field]) if normalized else rec[field])] += 1
    return Counter({(m, k, q): 1 for (m, k), q in out.items()})


def expected_report(log):
    out = Counter()
    for metric in ("state", "city_or_county"):
        sums = Counter()
        for (m, _, _, name, q), n in log.items():
            if m == metric:
                sums[name] += q * n
        ranked = sorted(sums.items(), key=lambda kq: (-kq[1], kq[0] is not None, kq[0] or ""))[:10]
        out.update((metric, i, name, q) for i, (name, q) in enumerate(ranked, 1))
    out["gun_stolen", 1, None, sum(q * n for (m, _, _, _, q), n in log.items() if m == "gun_stolen")] += 1
    return out


def _split_feed(spark, folder, out, parts):
    """Write the feed as several files in offset order, as a shard would deliver it."""
    feed = spark.read.parquet(f"{folder}/incident_feed.parquet")
    feed.repartitionByRange(parts, "feed_offset").sortWithinPartitions("feed_offset").write.parquet(out)
    return sorted(f for f in os.listdir(out) if f.endswith(".parquet"))


def test_keyed_counts_in_one_pass_match_separate_counts(spark):
    folder = data_dir(SCALE)
    from tallywick.plans.feed_jobs import decode_feed

    decoded = decode_feed(spark, folder)
    got = rows_of(keyed_metric_counts(decoded).select("metric", "name", "quantity"))
    assert got == expected_totals(folder, channel=None)


def test_rows_of_one_large_batch_never_meet_in_one_task(spark):
    texts = [F.lit("x").alias(c) for c in ("batch_date", "batch_hour", "batch_key")]
    rows = spark.range(0, 4000, 1, 4).select("id", *texts)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        spread = spread_by_batch(rows, rows_per_file=100)
        plan = spread._jdf.queryExecution().executedPlan().toString()
        parts = Counter(r.p for r in spread.select(F.spark_partition_id().alias("p")).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert sum(parts.values()) == 4000 and len(parts) > 4
