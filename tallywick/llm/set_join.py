"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two sets of similarity t or more differ in few shingles, so if the universe of
shingles is cut into more segments than that, the two agree on some segment.
Documents are therefore indexed by the contents of their segments, and only
documents that share a segment are compared.  The number of segments depends
on the size band of the larger set.  Within a band, some segments may also be
indexed with each one of their shingles left out: such a segment finds
partners that differ by one shingle there and replaces two plain ones.  The
split between the two kinds is the one of least estimated cost.

A passage that many documents quote gives them common segments, though they are
not alike.  There are therefore a few more segments than needed: a set
that has few such common segments does without them and still shares another
one with each of its partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallywick.llm.blocks import BASE, free_shuffle_files, mix, shingle_sets, stored, text_blocks
from tallywick.llm.components import connected_components

# What a short segment, which unrelated documents may share, costs in index entries.
SHORT_SEGMENT_COST = 10
SKETCH_BITS = 512
# A segment that more sets than this share is a common one.
COMMON_SETS = 32


def size_bands(percent: int, up_to: int) -> list[int]:
    """First set size of each band; partners lie in the same band or the next."""
    starts = [1]
    while starts[-1] <= up_to:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def allocation(percent: int, largest: int, short: int) -> tuple[int, int, int, int]:
    """(segments, those with one-deletion neighbourhoods, plain segments that may be skipped, index entries that may
    be left out besides) for sets up to ``largest``.

    Segments of at most ``short`` shingles are skipped unless a set has too many of them.
    Linked sets differ in at most h shingles.  A plain segment misses a pair
    only if it holds one of them, a one-deletion segment only if it holds two;
    so segments + deletion segments - skipped >= h + 1 loses no pair.  Spare
    segments beyond that allow for as many entries that are left out, or for half
    as many where one entry may stand for a deletion segment.
    """
    h = 2 * largest * (100 - percent) // (100 + percent)
    spare = h // 12
    needed = h + 1 + spare
    best = None
    for share in range(0, 11):
        deleting = math.ceil(needed / 2 * share / 10)
        skipped = 0
        for _ in range(8):
            m = max(deleting, needed + skipped - deleting, 1)
            few = (m - deleting) * _short_share(largest / m, short)
            skipped = math.ceil(few + 3 * math.sqrt(few)) if few > 0.001 else 0
            if skipped > needed:
                break
        m = max(deleting, needed + skipped - deleting, 1)
        mean = largest / m
        shared = _short_share(mean, short)
        cost = (m - deleting) * (1 + SHORT_SEGMENT_COST * shared) + deleting * (1 + mean)
        if best is None or cost < best[0]:
            best = (cost, m, deleting, skipped, spare // 2 if deleting else spare)
    return best[1:]


def _short_share(mean: float, short: int) -> float:
    """The share of short segments if segments hold ``mean`` shingles on average."""
    return math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(short + 1))


def set_names(at: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens ^ np.uint64(BASE)), out=total[1:])
    return mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))


def parity_sketches(at: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits for each set, as columns of 64: each shingle flips one.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    bit = (mix(tokens) >> np.uint64(20)).astype(np.int64) % SKETCH_BITS
    odd = (np.bincount(doc * SKETCH_BITS + bit, minlength=(len(at) - 1) * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def wide_sketches(at: np.ndarray, tokens: np.ndarray) -> pa.ListArray:
    """Parity sketches of a bit or more for each shingle, which tell long sets apart too.

    Widths are powers of two, so a sketch of twice the width folds onto another.
    """
    sizes = np.diff(at)
    width = np.int64(1) << np.ceil(np.log2(np.maximum(sizes, SKETCH_BITS))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(width)])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    bit = first[doc] + (mix(tokens) >> np.uint64(20)).astype(np.int64) % width[doc]
    odd = (np.bincount(bit, minlength=first[-1]) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(first // 64, pa.int32()), pa.array(np.packbits(odd).view(np.int64)))


def segment_keys(at: np.ndarray, tokens: np.ndarray, percent: int, up: int, short: int, known: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(set, key, deletion, entries it can do without): the index entries of each set in its own size band (``up`` 0) or in the next (1).

    ``known`` keeps the allocations from call to call.
    """
    sizes = np.diff(at)
    starts = np.array(size_bands(percent, int(sizes.max(initial=0)) * 100 // percent + 2))
    band = np.searchsorted(starts, sizes, side="right") - 1 + up
    plans = np.zeros((len(starts), 4), np.int64)
    for b in np.unique(band[sizes > 0]):
        last = int(starts[b]) * 100 // percent
        if 2 * last * (100 - percent) // (100 + percent) > 0:  # else only equal sets are linked
            plans[b] = known[last] = known.get(last) or allocation(percent, last, short)
    m, deleting, skipped, spare = (plans[band] * (sizes > 0)[:, None]).T
    first = np.concatenate([[0], np.cumsum(m)])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    kept = m[doc] > 0
    doc, tokens = doc[kept], tokens[kept]
    slot = first[doc] + (((tokens >> np.uint64(32)) * m[doc].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    spread = mix(tokens ^ np.uint64(BASE >> 1))
    sums = np.zeros(first[-1], np.uint64)
    np.add.at(sums, slot, spread)
    owner = np.repeat(np.arange(len(sizes)), m)
    number = np.arange(first[-1]) - first[owner]
    place = mix((band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))
    common = (np.bincount(slot, minlength=first[-1]) <= short) & (number >= deleting[owner])
    few = np.bincount(owner[common], minlength=len(sizes)) <= skipped
    plain = np.flatnonzero(~(common & few[owner]))
    less = np.flatnonzero(slot - first[doc] < deleting[doc])
    owners = np.concatenate([owner[plain], doc[less]])
    return (
        owners,
        np.concatenate([mix(sums[plain] + place[plain]), mix(sums[slot[less]] - spread[less] + place[slot[less]])]),
        np.repeat([0, 1], [len(plain), len(less)]),
        spare[owners],
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, short_segment: int = 0) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text).

    Two documents are linked when 100 * shared shingles >= percent * all
    shingles of the two; ``component_id`` is the smallest id that a document
    reaches over links, its own included.  A text without words, or null, has
    no shingles and no links.  Equal sets are one node, so copies are never
    paired up.  In each group of documents that share a segment, all are first
    compared with one of them, which shares the most segments; only those that
    this leaves in different components are compared with each other, so a
    large group of near copies costs about as many comparisons as it has
    members.  Rows with equal ids or none are judged by their texts like any
    others.
    """
    texts = documents.select("doc_id", "text")
    members = stored(texts.mapInArrow(_members(shingle_words), "doc_id long, n_shingles long, node long, sketch array<long>, wide array<long>"), "set-members")
    entries = texts.select("text").mapInArrow(_entries(shingle_words, percent, short_segment), "key long, node long, tag long")
    same_key = W.partitionBy("key")
    segments = stored(
        entries.select("*", F.min("node").over(same_key).alias("low"), F.max("node").over(same_key).alias("high"), F.count("*").over(same_key).alias("n"))
        .where("low < high")
        .selectExpr("key", "node", "tag", f"n > {COMMON_SETS} AS common")
        .distinct(),  # needs no further shuffle
        "shared-segments",
    )
    free_shuffle_files(documents.sparkSession)  # by far the largest shuffle
    same_set = W.partitionBy("node", F.expr("tag & 2"))
    segments = segments.select("*", F.count_if("common").over(same_set).alias("n_common"), F.count("*").over(same_set).alias("n_shared"))
    segments = segments.where("NOT common OR n_common > (tag & 4294967295) >> 2")
    segments = segments.selectExpr("key", "node", "tag & 3 AS role", "-n_shared AS rank", "tag >> 32 AS size")
    segments = stored(segments, "useful-segments")
    # Near copies meet at most of their segments; where the same sets meet in the same roles, one segment is enough.
    met = segments.groupBy("key").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", "role", F.lit(k))).alias(f"x{k}") for k in range(2)]).where("n > 1")
    telling = met.groupBy("n", "x0", "x1").agg(F.min("key").alias("key"))
    sketches = members.groupBy("node").agg(F.first("sketch").alias("sketch"))
    shared = stored(segments.join(telling.select("key"), "key", "left_semi").join(sketches, "node"), "telling-segments")
    # A pair counts only if one of the two has the segment whole, and one is in its own size band.
    # Of near copies, the set with the most shared segments is the least changed one and has the most links.
    heads = (
        shared.groupBy("key")
        .agg(F.min(F.struct("rank", "node", "size", "sketch")).alias("head"), F.min(F.expr("role & 1")).alias("d"), F.min(F.expr("role & 2")).alias("u"))
        .where("d = 0 AND u = 0")
        .selectExpr("key", "head.node AS other", "head.size AS other_size", "head.sketch AS other_sketch")
    )
    flipped = " + ".join(f"bit_count(sketch[{k}] ^ other_sketch[{k}])" for k in range(SKETCH_BITS // 64))
    near = (
        f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
        f" AND ({flipped}) * {100 + percent} <= (size + other_size) * {100 - percent}"
    )
    pair = ["least(node, other) AS a", "greatest(node, other) AS b"]
    first_pairs = stored(shared.join(heads, "key").where(f"node <> other AND {near}").selectExpr(*pair).distinct(), "first-pairs")
    links = _linked(first_pairs, texts, members, shingle_words, percent)

    reached = connected_components(links)
    labelled = shared.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        labelled.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("rank", "node", "component")).alias("head"))
        .where("low < high")
        .selectExpr("key", "head.component AS main")
    )
    open_rows = stored(labelled.join(mixed, "key"), "open-segments")
    others = open_rows.selectExpr("key", "node AS other", "role AS other_role", "size AS other_size", "sketch AS other_sketch", "component AS other_component")
    more_pairs = (
        open_rows.where("component <> main")
        .join(others, "key")
        .where(f"component <> other_component AND role & other_role = 0 AND {near}")
        .selectExpr(*pair)
        .distinct()
    )
    # written first, or Spark would look up repeated pairs one by one
    more_pairs = stored(more_pairs, "more-pairs").join(first_pairs, ["a", "b"], "left_anti")
    free_shuffle_files(documents.sparkSession)
    more_links = _linked(more_pairs, texts, members, shingle_words, percent)
    if not more_links.isEmpty():
        joined = reached.selectExpr("node AS a", "component AS b").unionByName(more_links)
        reached = connected_components(joined)

    named = members.drop("sketch", "wide").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with the smallest id of each group of near duplicates; all columns stay.

    Of rows with the same id and text one stays.  Rows without an id cannot be
    named by a decision, so they go only if such a row with the same text stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    dropped = groups.where("doc_id > component_id").select("doc_id").distinct()
    row = W.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(1))
    return (
        documents.join(dropped, "doc_id", "left_anti")
        .select("*", F.row_number().over(row).alias("__copy"))
        .where("__copy = 1")
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )


def _members(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            at, tokens = shingle_sets(block.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(at)),
                    pa.array(set_names(at, tokens).view(np.int64)),
                    pa.array(list(parity_sketches(at, tokens)), pa.list_(pa.int64())),
                    wide_sketches(at, tokens),
                ],
                ["doc_id", "n_shingles", "node", "sketch", "wide"],
            )

    return run


def _entries(shingle_words: int, percent: int, short: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        seen: set[int] = set()  # copies need no entries of their own
        for block in text_blocks(batches):
            at, tokens = shingle_sets(block.column("text"), shingle_words)
            names = set_names(at, tokens).view(np.int64)
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            new &= [name not in seen for name in names.tolist()]
            seen.update(names[new].tolist())
            tokens, sizes, names = tokens[np.repeat(new, np.diff(at))], np.diff(at)[new], names[new]
            at = np.concatenate([[0], np.cumsum(sizes)])
            for up in (0, 1):
                doc, key, deletion, spare = segment_keys(at, tokens, percent, up, short, known)
                tag = (sizes[doc] << 32) + (spare << 2) + 2 * up + deletion
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(names[doc]), pa.array(tag)], ["key", "node", "tag"])

    return run


def _not_ruled_out(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose wide sketches leave it open whether they are linked.

    Long texts with a common passage are compared here at a bit a shingle, not
    by their whole sets.
    """

    def folded(x: str, y: str) -> str:
        return f"if(size({x}) > size({y}), zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q), {x})"

    flipped = f"aggregate(zip_with({folded('v', 'w')}, {folded('w', 'v')}, (p, q) -> bit_count(p ^ q)), 0, (sum, n) -> sum + n)"
    wide = members.groupBy("node").agg(F.first("wide").alias("wide"), F.first("n_shingles").alias("n"))
    return (
        pairs.join(wide.selectExpr("node AS a", "wide AS v", "n AS size_a"), "a")
        .join(wide.selectExpr("node AS b", "wide AS w", "n AS size_b"), "b")
        .where(
            "greatest(size(v), size(w)) > 2 * least(size(v), size(w))"
            f" OR {flipped} * {100 + percent} <= (size_a + size_b) * {100 - percent}"
        )
        .select("a", "b")
    )


def _linked(pairs: DataFrame, texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are as similar as asked, compared shingle by shingle."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            at, tokens = shingle_sets(block.column("text"), shingle_words)
            names = set_names(at, tokens).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(names), lists], ["node", "tokens"])

    pairs = stored(_not_ruled_out(pairs, members, percent), "open-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    readers = members.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("reader"))
    found = (
        texts.join(readers.select("reader").distinct(), F.col("doc_id").eqNullSafe(F.col("reader")), "left_semi")
        .select("text")
        .mapInArrow(sets, "node long, tokens array<long>")
        .join(wanted, "node", "left_semi")
        .dropDuplicates(["node"])
    )
    found = stored(found, "compared-sets")
    # Compared by Spark row by row: Arrow batches of pairs of long sets would fill an executor.
    both = (
        pairs.join(found.selectExpr("node AS a", "tokens AS x"), "a")
        .join(found.selectExpr("node AS b", "tokens AS y"), "b")
        .selectExpr("a", "b", "size(x) + size(y) AS total", "size(array_intersect(x, y)) AS common")
    )
    return stored(both.where(f"100 * common >= {percent} * (total - common)").select("a", "b"), "links")
