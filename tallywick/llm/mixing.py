"""A training mix: each source contributes words in proportion to its weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored

# So many seeds are tried for each source's draws; the one whose words come nearest to the target is used.
SEEDS = 16
_STEPS = 1 << 40


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from one row per document (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size.  A target stops at ``max_repeats`` times its source's size;
    the excess goes to the others by weight until none is above.  Sorted by
    the share at which a source is full, the full ones come first, so running
    sums find the level of the rest.  These windows see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
    filling = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - max_repeats * (F.sum("source_size").over(filling.rowsBetween(W.unboundedPreceding, 0)) - F.col("source_size"))
    ) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") > max_repeats * F.col("source_size"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.withColumn("common", common).select(
        "source", "source_size",
        F.when(F.col("full"), max_repeats * F.col("source_size")).otherwise(F.col("common") * F.col("weight")).cast("double").alias("target"),
    )


def _copies(draw: Column, rate: Column, seed: Column) -> Column:
    """floor(rate), and one more if the document's hashed draw falls below the fraction."""
    return F.floor(rate) + (F.pmod(F.xxhash64(draw, seed), F.lit(_STEPS)) / _STEPS < rate - F.floor(rate)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(of, source_size, target, rate, seed) for each source, from ``sizes`` (source, size, draw).

    A few long documents can make up much of a small source, and one set of
    draws may then miss the target by far, so the best of ``SEEDS`` is taken.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("rate", rate).withColumnRenamed("source", "of")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
    words = [F.sum(F.col("size") * _copies(F.col("draw"), F.col("rate"), F.lit(k))) for k in range(SEEDS)]
    sums = rated.groupBy("of", "source_size", "target", "rate").agg(F.array(*words).alias("words"))
    gaps = F.transform("words", lambda taken, k: F.struct(F.abs(taken - F.col("target")).alias("gap"), k.alias("seed")))
    return sums.select("of", "source_size", "target", "rate", F.array_min(gaps)["seed"].alias("seed"))


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", n_words().alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "document-sizes")


def copies_per_document(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for each row of ``documents`` (doc_id, text, source).

    With r = target / source size, a document is taken floor(r) times, and once
    more with probability r - floor(r), by a draw hashed from its id and text:
    reruns draw the same, and so do equal rows.  A null text has size 0.
    """
    sizes = _sizes(documents)
    rated = sizes.join(source_rates(sizes, weights, max_repeats), F.col("source").eqNullSafe(F.col("of")))
    copies = _copies(F.col("draw"), F.col("rate"), F.col("seed"))
    return rated.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``documents`` with every row repeated as often as the mix takes it; all columns stay."""
    rates = source_rates(_sizes(documents), weights, max_repeats).select(F.col("of").alias("__of"), F.col("rate").alias("__rate"), F.col("seed").alias("__seed"))
    copies = _copies(F.xxhash64("doc_id", "text"), F.col("__rate"), F.col("__seed")).cast("int")
    return (
        documents.join(rates, F.col("source").eqNullSafe(F.col("__of")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )
