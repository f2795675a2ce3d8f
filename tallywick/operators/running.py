"""The top n of running totals after every batch.

Totals only grow, so after a batch the new top n is found among the old top
n and the keys that batch updated.  The fold over batches is sequential, so
batches are cut into chunks (one day by default) that fold in parallel:
each chunk starts from every key's total before the chunk, computed with a
window over each key's chunk sums and expanded over the chunks until the
key's next update.  A chunk's work is bounded by its batches times the key
vocabulary, whatever the record volume.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OUT_SCHEMA = "batch_time timestamp, position int, name string, quantity bigint"

# The pandas functions below run in Python workers.  Shipping this module by
# value lets them run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _order(item):
    name, q = item
    return (-q, name is not None, name if name is not None else "")


def _fold(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        seeds = pdf[pdf["is_seed"]]
        totals: dict = {}
        for name, q in zip(seeds["name"], seeds["quantity"]):
            totals[None if pd.isna(name) else name] = int(q)
        top = sorted(totals.items(), key=_order)[:n]
        rows = []
        batches = pdf[~pdf["is_seed"]].sort_values("batch_time", kind="stable")
        for bt, grp in batches.groupby("batch_time", sort=True):
            touched = []
            for name, q in zip(grp["name"], grp["quantity"]):
                key = None if pd.isna(name) else name
                totals[key] = totals.get(key, 0) + int(q)
                touched.append(key)
            candidates = {k for k, _ in top} | set(touched)
            top = sorted(((k, totals[k]) for k in candidates), key=_order)[:n]
            rows.extend((bt, pos, k, q) for pos, (k, q) in enumerate(top, 1))
        return pd.DataFrame(rows, columns=["batch_time", "position", "name", "quantity"])

    return run


def running_top_n(counts: DataFrame, n: int = 10, chunk_seconds: int = 86_400) -> DataFrame:
    """``counts`` holds ``batch_time``, ``name``, ``quantity`` per batch and key.

    Returns, for every batch in ``counts``, positions 1..n of the running
    totals through that batch: quantity descending, then name by code point
    with null first.
    """
    step = chunk_seconds * 1_000_000
    with_chunk = counts.withColumn("chunk", F.floor(F.unix_micros("batch_time") / F.lit(step)).cast("long"))
    per_chunk = with_chunk.groupBy("chunk", "name").agg(F.sum("quantity").alias("q"))
    w = Window.partitionBy("name").orderBy("chunk")
    last_chunk = with_chunk.select(F.max("chunk")).scalar()
    # A key's total at the start of chunk c holds from the chunk after one of
    # its updates until (and including) the chunk of its next update.
    seeds = (
        per_chunk.withColumn("cum", F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.coalesce(F.lead("chunk").over(w), last_chunk))
        .where(F.col("chunk") < F.col("until"))
        .select(
            F.explode(F.sequence(F.col("chunk") + 1, F.col("until"))).alias("chunk"),
            "name",
            F.col("cum").alias("quantity"),
        )
    )
    stacked = with_chunk.select("chunk", "batch_time", "name", F.col("quantity").cast("bigint"), F.lit(False).alias("is_seed")).unionByName(
        seeds.select(
            "chunk",
            F.lit(None).cast("timestamp").alias("batch_time"),
            "name",
            F.col("quantity").cast("bigint"),
            F.lit(True).alias("is_seed"),
        )
    )
    return stacked.groupBy("chunk").applyInPandas(_fold(n), _OUT_SCHEMA)

