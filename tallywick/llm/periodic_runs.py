"""Runs: stretches of a text that say the same few words again and again.

A run has a period, the number of words after which it repeats, and cannot be
extended on either side.  Runs are found on an enhanced suffix array: ranks of
the first 1, 2, 4, ... words from each position give the order of all suffixes
and the common prefix of neighbours.  Where suffixes part after l common words,
the fewer ones of the two sides are tested for a partner l words on or back on
the other side: such a pair is a square, two equal halves of l words.  It is
the last one of its run, so moving it to the left as long as words agree gives
the whole run, and squares of several periods that end up on the same stretch
are one run of the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import BASE, SubstringHashes, mix, text_blocks, text_bytes, words

# Suffixes tested at once; bounds memory.
TESTED_AT_ONCE = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_stretches(first: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the longest stretches of words in which every ``size`` consecutive words occur elsewhere in their text too.

    ``first`` holds the first word of each text and the total, ``hashes`` the hash of each word.
    """
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + size <= first[1:][doc])
    h = mix(doc[at].astype(np.uint64) * np.uint64(BASE))
    for k in range(size):
        h = mix(h * np.uint64(BASE) + hashes[at + k])
    # A count by some bits of the hash turns most unique ones away before the sort.
    bits = max(10, len(h).bit_length() + 3)
    slot = (h >> np.uint64(64 - bits)).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slot, minlength=1)[slot] > 1)
    order = shared[np.argsort(h[shared])]
    same = h[order[1:]] == h[order[:-1]]
    found = np.sort(at[order[np.append(same, False) | np.append(False, same)]]) if len(order) else at[:0]
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(found) > 1) | (doc[found[1:]] != doc[found[:-1]])
    return found[new], found[np.append(new[1:], True)[: len(found)]] + size


def prefix_ranks(part: np.ndarray, tokens: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """``ranks[k][i]``: the place of the first 2**k tokens from i among all; the last array ranks whole suffixes.

    Suffixes of different parts never have equal ranks, and a suffix stops at the ``end`` of its part.
    Each array has one more entry, -1.
    """
    n, step = len(tokens), 1
    rank, still = np.zeros(n + 1, np.int64), np.arange(n)
    second, ranks = tokens, []
    first_key = part
    while len(still):
        order = np.lexsort((second, first_key))
        a, b, still = first_key[order], second[order], still[order]
        place = np.arange(len(still))
        outer = np.append(True, a[1:] != a[:-1])
        inner = outer | np.append(True, b[1:] != b[:-1])
        base = rank[still] if ranks else np.maximum.accumulate(np.where(outer, place, 0))
        rank = rank.copy()
        rank[still] = base + np.maximum.accumulate(np.where(inner, place, 0)) - np.maximum.accumulate(np.where(outer, place, 0))
        rank[n] = -1
        ranks.append(rank.astype(np.int32) if n < 1 << 31 else rank)
        still = still[~(inner & np.append(inner[1:], True))]
        first_key = rank[still]
        ahead = still + step
        second = np.where(ahead < end[still], rank[np.minimum(ahead, n)], -1)
        step *= 2
    return ranks


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b, n = a.copy(), b.copy(), len(ranks[0]) - 1
    start = a.copy()
    for k in range(len(ranks) - 1, -1, -1):
        step = (ranks[k][np.minimum(a, n)] == ranks[k][np.minimum(b, n)]).astype(np.int64) << k
        a += step
        b += step
    return a - start


def _sides(depth: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary ``at``: the first suffix of its left side and the last of its right side.

    The left side reaches over boundaries as deep or deeper, the right one over deeper ones only.
    """
    least = [depth]
    while 2 << (len(least) - 1) <= len(depth):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    left, right, own = at.copy(), at + 1, depth[at]
    for k in range(len(least) - 1, -1, -1):
        to = left - (1 << k)
        left = np.where((to >= 0) & (least[k][np.maximum(to, 0)] >= own), to, left)
        fits = right + (1 << k) <= len(depth)
        right = np.where(fits & (least[k][np.where(fits, right, 0)] > own), right + (1 << k), right)
    return left, right


def find_periods(part: np.ndarray, tokens: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run in ``tokens``, sorted by start and period; runs never cross parts.

    ``part`` numbers the part of each token in ascending order.
    """
    n = len(tokens)
    bounds = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(bounds, n))
    begin, end = np.repeat(bounds, sizes), np.repeat(bounds + sizes, sizes)
    ranks = prefix_ranks(part, tokens, end)
    if n < 2:
        return (np.zeros(0, np.int64),) * 3
    place = ranks[-1][:n].astype(np.int64)
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    depth = _common_prefixes(ranks[:-1], suffix[:-1], suffix[1:]) if len(ranks) > 1 else np.zeros(n - 1, np.int64)
    at = np.flatnonzero((depth > 0) & (depth * min_repeats <= (end - begin)[suffix[1:]]))
    left, right = _sides(depth, at)
    fewer_left = at - left < right - at - 1
    tested, last_tested = np.where(fewer_left, left, at + 1), np.where(fewer_left, at, right)
    other, last_other = np.where(fewer_left, at + 1, left), np.where(fewer_left, right, at)
    count = last_tested - tested + 1
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    total, i = np.cumsum(count), 0
    while i < len(at):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + TESTED_AT_ONCE, side="right")))
        k = np.repeat(np.arange(i, j), count[i:j])
        within = np.arange(len(k)) - np.repeat(total[i:j] - count[i:j] - total[i] + count[i], count[i:j])
        p, period = suffix[tested[k] + within], depth[at[k]]
        squares = []
        for partner, start, valid in ((p + period, p, p + period < end[p]), (p - period, p - period, p - period >= begin[p])):
            there = place[np.where(valid, partner, p)]
            squares.append((valid & (there >= other[k]) & (there <= last_other[k]), start))
        start = np.concatenate([s[hit] for hit, s in squares])
        period = np.concatenate([period[hit] for hit, _ in squares])
        stop = start + 2 * period
        first = begin[start]
        for level in range(len(ranks) - 1, -1, -1):
            to = start - (1 << level)
            inside = to >= first
            start = np.where(inside & (ranks[level][np.maximum(to, 0)] == ranks[level][np.maximum(to, 0) + period]), to, start)
        long = stop - start >= np.maximum(min_words, min_repeats * period)
        found.append((start[long], stop[long], period[long]))
        i = j
    start, stop, period = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def runs_in_texts(column: pa.Array, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run, in words, sorted by text, start and period."""
    offsets, data = text_bytes(column)
    start, end, first = words(offsets, data)
    # Any so many words in a row within a run occur in it twice, so runs lie in stretches of such words.
    size = max(1, min(max(min_words, min_repeats * q) - 2 * q + 1 for q in range(1, min_words + 1)))
    a, b = repeated_stretches(first, mix(SubstringHashes(data).of(start, end)), size)
    a, b = a[b - a >= min_words], b[b - a >= min_words]
    lengths = b - a
    part = np.repeat(np.arange(len(a)), lengths)
    word = np.arange(len(part)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(a, lengths)
    raw, known = data.tobytes(), {}
    tokens = np.array([known.setdefault(raw[i:j], len(known)) for i, j in zip(start[word].tolist(), end[word].tolist())], np.int64)
    run_start, run_end, period = find_periods(part, tokens, min_words, min_repeats)
    text = np.searchsorted(first, word[run_start], side="right") - 1
    at = word[run_start] - first[text]
    order = np.lexsort((period, at, text))
    return text[order], at[order], (run_end - run_start)[order], period[order]


def find_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``documents`` (doc_id, text).

    ``runs`` lists every run of at least ``min_words`` words and ``min_repeats``
    (two or more) times its period as (start, length, period) in words, by start and period.
    ``collapsed`` is the text with each run cut to its first period: its words
    joined by single spaces.  A text without words, or null, has no runs and is empty.
    Repeated rows and ids are judged row by row.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run repeats at least twice and has at least two words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text")
            text, start, length, period = runs_in_texts(texts, min_words, min_repeats)
            at = np.searchsorted(text, np.arange(len(texts) + 1))
            offsets, data = text_bytes(texts)
            collapsed = []
            for d, (i, j) in enumerate(zip(offsets[:-1], offsets[1:])):
                parts = data[i:j].tobytes().split()
                if at[d] < at[d + 1]:
                    # +1 where a run's repeats begin, -1 where it ends: words at level 0 stay
                    change = np.zeros(len(parts) + 1, np.int64)
                    own = slice(at[d], at[d + 1])
                    np.add.at(change, start[own] + period[own], 1)
                    np.add.at(change, start[own] + length[own], -1)
                    parts = [parts[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                collapsed.append(b" ".join(parts))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """For every row of ``documents``: how many runs it has, the one that repeats most, and checksums of all runs and of the collapsed text.

    The most repeated run has the greatest length / period, the first of several; without runs, its columns are null.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    most = F.expr(
        "aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    )
    return find_runs(documents, min_words, min_repeats).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
