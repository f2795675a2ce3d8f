"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what goes on; all but
the last return the columns of ``docs``.  :func:`run` writes each result to the
shared work folder before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.llm.benchmark_leaks import without_leaks
from tallywick.llm.blocks import stored
from tallywick.llm.mixing import mix_sources
from tallywick.llm.set_join import keep_one_of_each_group
from tallywick.llm.sharding import assign_shards
from tallywick.llm.toxicity import without_toxic
from tallywick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no sentence is likely toxic."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard they belong to."""
    return assign_shards(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
