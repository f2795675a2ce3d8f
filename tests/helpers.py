"""Comparison helpers and brute-force Python versions of the feed metrics."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb

from tests.plain_decoder import decode

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
WHITESPACE = "".join(c for c in map(chr, range(0x110000)) if c.strip() == "" and c)


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql) -> Counter:
    return Counter(tuple(norm_value(x) for x in r) for r in con.sql(sql).fetchall())


def feed_rows(folder: str, channel: str | None = None):
    q = f"SELECT feed_offset, channel, stream_key, file_name, arrival_ts, payload FROM '{folder}/incident_feed.parquet'"
    if channel:
        q += f" WHERE channel = '{channel}'"
    return duckdb.sql(q).fetchall()


def batch_end(ts: datetime, seconds: int = 20) -> datetime:
    us = (ts - EPOCH) // timedelta(microseconds=1)
    step = seconds * 1_000_000
    end = (us // step + 1) * step
    return (EPOCH + timedelta(microseconds=end)).replace(tzinfo=None)


def batch_text(ts: datetime, seconds: int = 20) -> str:
    return batch_end(ts, seconds).strftime("%Y-%m-%d %H:%M:%S")


def normalize(s):
    return None if s is None else s.strip(WHITESPACE).lower()


def matches(g) -> bool:
    """Stolen-or-unknown, written from the rule: look at the first line only."""
    if g is None:
        return False
    first = g.split("\n", 1)[0]
    ends_here = g in (first, first + "\n")
    for status in ("::Stolen", "::Unknown"):
        i = first.find(status)
        while i >= 0:
            after = first[i + len(status):]
            if after.startswith("||") or (after == "" and ends_here):
                return True
            i = first.find(status, i + 1)
    return False


def decoded_feed(folder: str, channel: str | None = None):
    """(offset, arrival_ts, record) for every feed row that decodes."""
    out = []
    for off, _, _, _, ts, payload in feed_rows(folder, channel):
        rec = decode(payload)
        if rec is not None:
            out.append((off, ts, rec))
    return out


def counts_per_batch(folder: str, field: str, normalized: bool) -> Counter:
    c = Counter()
    for _, ts, rec in decoded_feed(folder):
        key = normalize(rec[field]) if normalized else rec[field]
        c[(batch_text(ts), key)] += 1
    return c


def top_per_batch(counts: Counter, n: int):
    by_batch = defaultdict(list)
    for (b, k), q in counts.items():
        by_batch[b].append((k, q))
    out = Counter()
    for b, items in by_batch.items():
        items.sort(key=lambda kq: (-kq[1], kq[0] is not None, kq[0] or ""))
        for pos, (k, q) in enumerate(items[:n], 1):
            out[(b, pos, k, q)] += 1
    return out
