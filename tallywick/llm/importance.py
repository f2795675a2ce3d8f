"""Importance resampling towards a target text.

Words and pairs of words are hashed into buckets.  A bucket's gain is how much
likelier the target has one of its features than the corpus, and a document's
weight is the mean gain over its features.  Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, each with a
chance that follows its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import NOT_LETTERS_OR_DIGITS, stored, text_blocks, text_bytes, words
from tallywick.llm.radix_order import ranked

# Longer words are left to zlib, one by one.
LONG_WORD = 64


def crc_table() -> np.ndarray:
    """What one byte does to a CRC-32 register (reflected polynomial EDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each pair; ``before`` holds the checksums of what precedes."""
    table, length = crc_table(), np.minimum(end - start, LONG_WORD + 1)
    order = np.argsort(-length.astype(np.int8), kind="stable")
    at, left = start[order], np.bincount(length, minlength=LONG_WORD + 2)
    state = np.full(len(start), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    short = len(start) - left[LONG_WORD + 1]
    longer = len(start) - np.cumsum(left)  # how many have more than k bytes
    for k in range(LONG_WORD):
        n = longer[k]
        if not n:
            break
        state[:n] = table[(state[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty(len(start), np.uint32)
    out[order] = ~state
    for i in order[: len(start) - short]:
        out[i] = zlib.crc32(data[start[i] + LONG_WORD : end[i]].tobytes(), int(out[i]))
    return out


def feature_buckets(column: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, text of each feature, bucket of each feature).

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z; features are the words and the pairs of neighbours, joined by a space.
    """
    offsets, data = text_bytes(column)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    start, end, first = words(offsets, data, NOT_LETTERS_OR_DIGITS)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    single = checksums(data, start, end)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    space = checksums(np.full(1, 32, np.uint8), np.zeros(len(pairs), np.int64), np.ones(len(pairs), np.int64), single[pairs])
    double = checksums(data, start[pairs + 1], end[pairs + 1], space)
    return n_words, np.concatenate([text, text[pairs]]), np.concatenate([single, double]) % np.uint32(n_buckets)


def bucket_counts(texts: DataFrame, n_buckets: int) -> DataFrame:
    """(bucket, n) over all rows of ``texts`` (text), summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for block in text_blocks(batches):
            counts += np.bincount(feature_buckets(block.column("text"), n_buckets)[2], minlength=n_buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, n_buckets: int) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in ``target`` than in ``documents``, rounded down; counts start at one.

    The ``n_buckets`` counts of either side are all that the driver gets.
    """
    counts = []
    for texts in (documents, target):
        n = np.zeros(n_buckets, np.int64)
        for row in bucket_counts(texts, n_buckets).collect():
            n[row.bucket] = row.n
        counts.append(n)
    all_source, all_target = (int(n.sum()) for n in counts)
    gain = lambda s, t: math.floor(1000 * math.log((t + 1) * (all_source + n_buckets) / ((s + 1) * (all_target + n_buckets))))
    return np.array([gain(s, t) for s, t in zip(counts[0].tolist(), counts[1].tolist())], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row: the mean gain of its features, rounded down, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            n_words, text, bucket = feature_buckets(block.column("text"), len(gains))
            n_features = np.bincount(text, minlength=len(n_words))
            # doubles hold these sums exactly
            total = np.bincount(text, gains[bucket], minlength=len(n_words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def rank_by_importance(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, n_buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``documents`` (doc_id, text), drawn towards ``target`` (text).

    ``percent`` of the documents with ``min_words`` or more are drawn, those of
    the highest scores; ``rank`` counts them from 1, equal scores by ascending
    id, and is null for the others.  The noise depends on ``seed`` and the id
    alone, so reruns agree.  A null text has no words.  Rows without an id get
    no score and are never drawn.  Rows with equal ids are drawn one by one.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = stored(weigh_documents(documents, bucket_gains(documents, target, n_buckets)).withColumn("score", score), "scores")
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    order = ranked(scored.where(fit).withColumn("down", -F.col("score")), ["down", "doc_id"])
    drawn = percent * order.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return order.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, n_buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """The drawn rows of ``documents``, with all their columns; of rows that share an id, all stay if one is drawn."""
    ranks = rank_by_importance(documents, target, percent, min_words, n_buckets, seed)
    return documents.join(ranks.where("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])
