"""The stored metric tables: per-batch top-N logs, the match log and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.batches import parse_batch_text
from tallywick.schema import GUN_STOLEN, PLACE, STATE
from tallywick.sources.tables import read_table

# Log table -> (metric name, name column).
LOGS = {
    "top_state_log": (STATE, "state_name"),
    "top_place_log": (PLACE, "place_name"),
    "match_log": (GUN_STOLEN, None),
}


def read_log(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One log as ``batch_time`` text, ``name`` and ``quantity`` (BIGINT)."""
    _, name_col = LOGS[table]
    df = read_table(spark, tables_dir, table)
    name = F.col(name_col) if name_col else F.lit(None).cast("string")
    return df.select("batch_time", name.alias("name"), F.col("quantity").cast("bigint").alias("quantity"))


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three logs as one long table: metric, batch_time (UTC timestamp), name, quantity."""
    parts = []
    for table, (metric, _) in LOGS.items():
        log = read_log(spark, tables_dir, table)
        parts.append(
            log.select(
                F.lit(metric).alias("metric"),
                parse_batch_text("batch_time").alias("batch_time"),
                "name",
                "quantity",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_totals(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stored running totals: ``name`` and ``quantity`` (BIGINT)."""
    df = read_table(spark, tables_dir, table)
    return df.select("name", F.col("quantity").cast("bigint").alias("quantity"))
