"""Shards of bounded size by extendible hashing.

A shard is a prefix of the documents' hash bits.  Only prefixes whose
documents exceed the limit are split on another bit, so hot regions get
longer prefixes and the others stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored

HASH_BITS = 60
BITS_AT_ONCE = 8


def assign_shards(documents: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``documents`` with ``shard``, a string of hash bits, and ``shard_bytes``, the UTF-8 bytes of the shard's texts.

    No shard exceeds ``max_bytes``, except one that holds a single longer text
    or only rows of the same id and text.  Null texts count as empty.
    The directory is a table: it is joined to the documents, never collected.
    """
    own = [c for c in documents.columns if c not in ("shard", "shard_bytes")]
    hashed = documents.select(
        *[F.col(f"`{c}`") for c in own],
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("__hash"),
    )
    sizes = stored(
        hashed.select("__hash", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")).groupBy("__hash").agg(F.sum("bytes").alias("bytes")),
        "text-sizes",
    )
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, open_sizes, shard, size = 0, sizes, [], []
    while True:
        # as many bits at once as the even case needs, and some to spare for uneven ones
        bits = min(HASH_BITS, depth + max(BITS_AT_ONCE, (total // max_bytes).bit_length() + 3 if depth == 0 else 0))
        directory = _split(open_sizes, depth, bits, max_bytes)
        level = f"__{bits}"
        hashed = hashed.join(
            directory.select(F.col("cell").alias(level), F.col("shard").alias(f"{level}s"), F.col("bytes").alias(f"{level}b")),
            F.shiftright("__hash", HASH_BITS - bits) == F.col(level),
            "left",
        )
        shard.append(f"{level}s")
        size.append(f"{level}b")
        unsettled = directory.where("shard IS NULL").select("cell")
        if bits == HASH_BITS or unsettled.isEmpty():
            break
        open_sizes = open_sizes.join(unsettled, F.shiftright("__hash", HASH_BITS - bits) == F.col("cell"), "left_semi")
        depth = bits
    return hashed.select(*[F.col(f"`{c}`") for c in own], F.coalesce(*shard).alias("shard"), F.coalesce(*size).alias("shard_bytes"))


def _split(sizes: DataFrame, depth: int, bits: int, max_bytes: int) -> DataFrame:
    """(cell, shard, bytes) for every prefix of ``bits`` bits: its shortest prefix over ``depth`` bits that fits, null if none does."""
    cells = sizes.groupBy(F.shiftright("__hash", HASH_BITS - bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    prefixes = cells.select(
        "cell", "bytes", "n", F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(bits))).alias("length")
    ).withColumn("prefix", F.expr(f"shiftright(cell, {bits} - length)"))
    fits = F.col("bytes") <= max_bytes
    if bits == HASH_BITS:
        fits = fits | (F.col("length") == bits)
    whole = prefixes.groupBy("length", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).where(fits | (F.col("n") == 1))
    return (
        prefixes.select("cell", "length", "prefix")
        .join(whole, ["length", "prefix"], "left")
        .groupBy("cell")
        .agg(F.min(F.when(F.col("n").isNotNull(), F.struct("length", "prefix", "bytes"))).alias("s"))
        .select("cell", F.when(F.col("s").isNotNull(), F.expr("IF(s.length = 0, '', lpad(bin(s.prefix), s.length, '0'))")).alias("shard"), F.col("s.bytes").alias("bytes"))
    )
