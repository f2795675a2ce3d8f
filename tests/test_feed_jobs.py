from collections import Counter

import duckdb
import pytest

from tallywick.plans import feed_jobs
from tests.conftest import data_dir, duck
from tests.helpers import (
    batch_text,
    counts_per_batch,
    decoded_feed,
    feed_rows,
    matches,
    normalize,
    rows_of,
    rows_of_duck,
    top_per_batch,
)
from tests.plain_decoder import decode, reason

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,field,normalized",
    [
        ("state_counts_per_batch", "state", False),
        ("place_counts_per_batch", "city_or_county", False),
        ("normalized_state_counts_per_batch", "state", True),
        ("normalized_place_counts_per_batch", "city_or_county", True),
    ],
)
def test_counts_per_batch(spark, scale, job, field, normalized):
    folder = data_dir(scale)
    expected = Counter({(b, k, q): 1 for (b, k), q in counts_per_batch(folder, field, normalized).items()})
    assert rows_of(getattr(feed_jobs, job)(spark, folder)) == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,field,normalized",
    [
        ("top_states_per_batch", "state", False),
        ("top_places_per_batch", "city_or_county", False),
        ("top_normalized_states_per_batch", "state", True),
        ("top_normalized_places_per_batch", "city_or_county", True),
    ],
)
def test_top_per_batch(spark, scale, job, field, normalized):
    folder = data_dir(scale)
    expected = top_per_batch(counts_per_batch(folder, field, normalized), 10)
    assert rows_of(getattr(feed_jobs, job)(spark, folder)) == expected


def test_top_per_batch_with_small_n(spark):
    folder = data_dir("odd")
    expected = top_per_batch(counts_per_batch(folder, "state", False), 2)
    assert rows_of(feed_jobs.top_states_per_batch(spark, folder, n=2)) == expected


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("require_id", [False, True])
def test_matches_per_batch(spark, scale, require_id):
    folder = data_dir(scale)
    expected = Counter()
    for _, _, _, _, ts, payload in feed_rows(folder):
        rec = decode(payload)
        hit = rec is not None and matches(rec["gun_stolen"]) and (rec["incident_id"] is not None or not require_id)
        expected[batch_text(ts)] += int(hit)
    job = feed_jobs.matching_ids_per_batch if require_id else feed_jobs.matching_rows_per_batch
    assert rows_of(job(spark, folder)) == Counter({(b, q): 1 for b, q in expected.items()})


@pytest.mark.parametrize("scale", SCALES)
def test_batch_record_counts(spark, scale):
    folder = data_dir(scale)
    msgs, good = Counter(), Counter()
    for _, _, _, _, ts, payload in feed_rows(folder):
        msgs[batch_text(ts)] += 1
        good[batch_text(ts)] += decode(payload) is not None
    expected = Counter({(b, m, good[b], m - good[b]): 1 for b, m in msgs.items()})
    assert rows_of(feed_jobs.batch_record_counts(spark, folder)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_key_map(spark, scale):
    folder = data_dir(scale)
    expected = Counter()
    for _, _, rec in decoded_feed(folder):
        for f in ("state", "city_or_county"):
            expected[(f, rec[f], normalize(rec[f]))] += 1
    got = rows_of(feed_jobs.normalize_key_map(spark, folder))
    assert got == Counter({(f, r, n, c): 1 for (f, r, n), c in expected.items()})


@pytest.mark.parametrize("scale", SCALES)
def test_gun_status_filters(spark, scale):
    folder = data_dir(scale)
    recs = decoded_feed(folder)
    present = Counter((o, r["incident_id"], r["gun_stolen"]) for o, _, r in recs if r["gun_stolen"] is not None)
    hits = Counter((o, r["incident_id"], r["gun_stolen"]) for o, _, r in recs if matches(r["gun_stolen"]))
    assert rows_of(feed_jobs.present_gun_status(spark, folder)) == present
    assert rows_of(feed_jobs.stolen_or_unknown_rows(spark, folder)) == hits


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "job,sql",
    [
        ("assign_feed_batches", feed_jobs.ASSIGN_FEED_BATCHES_SQL),
        ("producer_key_counts", feed_jobs.PRODUCER_KEY_COUNTS_SQL),
        ("preview_batch_lines", feed_jobs.PREVIEW_BATCH_LINES_SQL),
        ("dedupe_redelivered_messages", feed_jobs.DEDUPE_REDELIVERED_MESSAGES_SQL),
    ],
)
def test_feed_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert rows_of(getattr(feed_jobs, job)(spark, folder)) == rows_of_duck(duck(scale), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_rank_state_counts(spark, scale):
    folder = data_dir(scale)
    counts = Counter(r["state"] for _, _, r in decoded_feed(folder))
    order = sorted(counts.items(), key=lambda kq: (-kq[1], kq[0] is not None, kq[0] or ""))
    expected = Counter({(i, k, q): 1 for i, (k, q) in enumerate(order, 1)})
    assert rows_of(feed_jobs.rank_state_counts(spark, folder)) == expected


def test_batch_boundaries(spark):
    """A message exactly on a boundary opens the next batch; intervals align to the epoch."""
    from datetime import datetime

    from pyspark.sql import functions as F

    from tallywick.operators.batching import assign_batches

    rows = [(datetime(2026, 3, 2, 0, 0, 20),), (datetime(2026, 3, 2, 0, 0, 19, 999999),), (datetime(1969, 12, 31, 23, 59, 59),)]
    df = assign_batches(spark.createDataFrame(rows, "arrival_ts timestamp"))
    got = [r.batch_text for r in df.orderBy(F.col("arrival_ts").desc()).collect()]
    assert got == ["2026-03-02 00:00:40", "2026-03-02 00:00:20", "1970-01-01 00:00:00"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_late_rows_per_batch(spark, scale):
    folder = data_dir(scale)
    batch_of = {row[0]: batch_text(row[4]) for row in feed_rows(folder)}
    read = {}
    for offset, micro_batch in duckdb.sql(f"SELECT feed_offset, micro_batch FROM '{folder}/feed_read_log.parquet'").fetchall():
        if offset in batch_of:
            read.setdefault(batch_of[offset], []).append(micro_batch)
    want = Counter((b, len(m), sum(x > min(m) for x in m)) for b, m in read.items())
    assert rows_of(feed_jobs.late_rows_per_batch(spark, folder)) == want


def test_quarantine_reasons(spark):
    folder = data_dir("sf0.01")
    want = Counter((row[0], row[5], *reason(row[5])) for row in feed_rows(folder) if reason(row[5]))
    got = feed_jobs.quarantine_reasons(spark, folder)
    assert got.columns == ["feed_offset", "channel", "arrival_ts", "payload", "reason", "wrong_fields"]
    assert rows_of(got.drop("channel", "arrival_ts")) == want
