"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes picks an anchor: the shorter string of least
hash inside it.  Equal windows pick equal anchors, so windows can only be
equal if they meet at one anchor.  Most texts around an anchor are either
alone or exact copies, which counting settles.  The others go through a
suffix array of the texts at a few anchors at a time: intervals of its
Burrows-Wheeler transform are extended backwards, breadth first, which finds
where neighbouring suffixes differ after 0, 1, 2, ... bytes.  It stops at
``length``; neighbours not told apart by then share a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallywick.llm.blocks import SubstringHashes, mix, stored, text_blocks, text_bytes

# Different texts around one anchor that one suffix array takes; if there are more, their windows are counted by hash.
MOST_CONTEXTS = 2_000
ARRAY_BYTES = 1 << 20
POSITION_BITS = 24


def window_runs(at: np.ndarray, data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, anchor hash, hash of the bytes they span) of runs of windows with one anchor."""
    hashes = SubstringHashes(data)
    grams = mix(hashes.windows(anchor))
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(at) >= length
    np.add.at(inside, at[:-1][long], 1)
    np.add.at(inside, at[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    width, firsts, lasts, anchors = length - anchor + 1, [], [], []
    part = (1 << POSITION_BITS) - length
    for base in range(0, max(len(data) - length + 1, 0), part):
        starts = min(part, len(data) - length + 1 - base)
        low = grams[base : base + starts + width - 1] >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)
        low |= np.arange(len(low), dtype=np.uint64)
        seen = 1
        while seen < width:
            step = min(seen, width - seen)
            low = np.minimum(low[:-step], low[step:])
            seen += step
        chosen = (low & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64) + base
        here = np.flatnonzero(inside[base : base + starts])
        if len(here):
            cut = np.flatnonzero((np.diff(here) != 1) | (np.diff(chosen[here]) != 0))
            firsts.append(here[np.append(0, cut + 1)] + base)
            lasts.append(here[np.append(cut, len(here) - 1)] + base)
            anchors.append(chosen[firsts[-1] - base])
    if not firsts:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    first, last, anchored = np.concatenate(firsts), np.concatenate(lasts), np.concatenate(anchors)
    text = np.searchsorted(at, first, side="right") - 1
    span = mix(hashes.of(first, last + length) + (anchored - first).astype(np.uint64))
    return text, first - at[text], last - at[text], grams[anchored], span


def suffix_array(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted suffixes, rank of each suffix, symbols) of the texts, each followed by a symbol of its own."""
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))
    rank, step, n = symbols, 1, len(symbols)
    while True:
        key = rank << 32
        key[:-step] |= rank[step:] + 1
        order = np.argsort(key)
        new = np.ones(n, np.int64)
        new[0] = 0
        new[1:] = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            return order, rank, symbols
        step *= 2


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """For each byte of the joined texts (one more for the end of each), does a string of ``length`` bytes start there and elsewhere too?"""
    order, rank, symbols = suffix_array(texts)
    n = len(order)
    back = rank[order - 1]  # where the suffix one symbol longer stands
    ahead = np.empty(n, np.int64)
    ahead[back] = np.arange(n)
    first_symbol = symbols[order]
    same_before, same_after = np.full(n, -1), np.full(n, n)
    equal = np.flatnonzero(first_symbol[1:] == first_symbol[:-1]) + 1
    same_before[ahead[equal]] = ahead[equal - 1]
    same_after[ahead[equal - 1]] = ahead[equal]
    differ = np.zeros(n + 1, bool)
    differ[[0, n]] = True
    start, end = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(start):
            break
        size = end - start
        row = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        lows = np.sort(back[row[same_before[row] < np.repeat(start, size)]])
        highs = np.sort(back[row[same_after[row] >= np.repeat(end, size)]]) + 1
        new = ~differ[highs]
        differ[highs] = True
        start, end = lows[new], highs[new]
    same = np.flatnonzero(~differ[:n])
    repeated = np.zeros(n, bool)
    repeated[order[same]] = repeated[order[same - 1]] = True
    return repeated


def repeated_ranges(documents: DataFrame, length: int = 400, anchor: int = 240) -> DataFrame:
    """(text_hash, ranges): for each text with repeated windows, the byte ranges they cover, unsorted and overlapping."""
    texts = documents.select("text", F.xxhash64("text").alias("text_hash")).where(F.octet_length("text") >= length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, first, last, gram, span = window_runs(*text_bytes(block.column("text")), length, anchor)
            # one number holds the first window and how many follow it
            place = first * 1024 + last - first
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(span.view(np.int64)), block.column("text_hash").take(pa.array(text)), pa.array(place)],
                ["anchor", "span", "text_hash", "place"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for text, text_hash, places in zip(*(block.column(c).to_pylist() for c in ("text", "text_hash", "places"))):
                data = text.encode()
                for p in places:
                    first, more = divmod(p["place"], 1024)
                    rows.append((p["anchor"], text_hash, p["place"], p["alone"], p["contexts"], data[first : first + more + length]))
            names = ["anchor", "text_hash", "place", "alone", "contexts", "bytes"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)], names)

    same_anchor, same_span = W.partitionBy("anchor"), W.partitionBy("anchor", "span")
    met = stored(
        texts.mapInArrow(runs, "anchor long, span long, text_hash long, place long")
        .withColumn("all", F.count("*").over(same_anchor))
        .where("all > 1")
        .withColumn("alike", F.count("*").over(same_span)),
        "anchors",
    )
    covered = met.where("alike > 1").selectExpr("text_hash", "place DIV 1024 AS lo", f"place DIV 1024 + place % 1024 + {length} AS hi")
    # One text for each different context of an anchor is compared with the others.
    contexts = met.where("alike < all").groupBy("anchor", "span").agg(F.min(F.struct("text_hash", "place")).alias("s"), (F.max("alike") == 1).alias("alone"))
    crowd = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"))
    wanted = (
        contexts.join(crowd, "anchor")
        .groupBy("s.text_hash")
        .agg(F.collect_list(F.struct("anchor", "s.place", "alone", "contexts")).alias("places"))
    )
    slices = stored(
        texts.join(wanted, "text_hash")
        .dropDuplicates(["text_hash"])
        .select("text", "text_hash", "places")
        .mapInArrow(cut, "anchor long, text_hash long, place long, alone boolean, contexts long, bytes binary"),
        "contexts",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            repeated = repeated_starts([r["bytes"] for r in rows], length)
            at, out = 0, []
            for r in rows:
                if r["alone"]:
                    hit = np.flatnonzero(repeated[at : at + len(r["bytes"]) - length + 1]) + r["place"] // 1024
                    for run in np.split(hit, np.flatnonzero(np.diff(hit) != 1) + 1) if len(hit) else ():
                        out.append({"text_hash": r["text_hash"], "lo": int(run[0]), "hi": int(run[-1]) + length})
                at += len(r["bytes"]) + 1
            yield pa.RecordBatch.from_pylist(out, pa.schema([("text_hash", pa.int64()), ("lo", pa.int64()), ("hi", pa.int64())]))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                h = mix(SubstringHashes(np.frombuffer(r["bytes"], np.uint8)).windows(length)).view(np.int64)
                lo = np.arange(len(h)) + r["place"] // 1024
                yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(np.full(len(h), r["text_hash"])), pa.array(lo)], ["window", "text_hash", "lo"])

    few = slices.where(F.col("contexts") <= MOST_CONTEXTS).repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(compare, "text_hash long, lo long, hi long")
    many = (
        slices.where(F.col("contexts") > MOST_CONTEXTS)
        .mapInArrow(windows, "window long, text_hash long, lo long")
        .withColumn("n", F.count("*").over(W.partitionBy("window")))
        .where("n > 1")
        .selectExpr("text_hash", "lo", f"lo + {length} AS hi")
    )
    ranges = covered.unionByName(compared).unionByName(many)
    return ranges.groupBy("text_hash").agg(F.collect_set(F.struct("lo", "hi")).alias("ranges"))


def remove_repeated_spans(documents: DataFrame, length: int = 400, anchor: int = 240) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of each row of ``documents`` (doc_id, text).

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere in the corpus, the same text included; no copy is spared.
    ``kept`` is the rest as bytes, since a cut may fall inside a character.  A
    null text counts as empty.  The verdict depends on the text alone, so rows
    may repeat and ids may be null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for text, ranges in zip(block.column("text").to_pylist(), block.column("ranges").to_pylist()):
                data = (text or "").encode()
                kept, at, spans = [], 0, 0
                for lo, hi in sorted((r["lo"], r["hi"]) for r in ranges or ()):
                    if lo > at or not spans:
                        kept.append(data[at:lo])
                        spans += 1
                    at = max(at, hi)
                kept = b"".join(kept) + data[at:]
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    ranges = repeated_ranges(documents, length, anchor)
    return (
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .join(ranges, "text_hash", "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows sorted by anchor, in lists of about ARRAY_BYTES that never divide an anchor."""
    rows, size = [], 0
    for batch in batches:
        for r in batch.to_pylist():
            if size >= ARRAY_BYTES and r["anchor"] != rows[-1]["anchor"]:
                yield rows
                rows, size = [], 0
            rows.append(r)
            size += len(r["bytes"])
    if rows:
        yield rows
