"""Counting records per key.

Counts always use Spark's partial aggregation: each task counts its own rows
per key before the shuffle, so a hot key costs one row per task, not one row
per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.functions.keys import normalize_key
from tallywick.functions.patterns import gun_status_matches
from tallywick.schema import GUN_STOLEN, KEYED_METRICS

QUANTITY = "quantity"


def key_column(field: str, normalize: bool = False) -> Column:
    """The grouping key of a field: exact, or normalized."""
    return normalize_key(F.col(field)) if normalize else F.col(field)


def count_by_key(
    df: DataFrame, key: Column | str, group: Sequence[str] = (), name: str = "name"
) -> DataFrame:
    """``group`` columns, ``name`` and ``quantity`` (BIGINT): rows per key.

    A null key is a group of its own.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(*group, k.alias(name)).agg(F.count(F.lit(1)).alias(QUANTITY))


def keyed_metric_counts(
    decoded: DataFrame,
    group: Sequence[str] = (),
    normalize: bool = False,
    metrics: Sequence[str] = KEYED_METRICS,
) -> DataFrame:
    """Counts for several keyed metrics in one scan and one shuffle.

    Each record becomes one ``(metric, name)`` row per metric; a single
    aggregation then counts them.  Output: ``metric``, ``group`` columns,
    ``name``, ``quantity``.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), key_column(m, normalize).alias("name")) for m in metrics])
    stacked = decoded.select(*group, F.inline(pairs))
    return stacked.groupBy("metric", *group, "name").agg(F.count(F.lit(1)).alias(QUANTITY))


def match_flag(require_id: bool, decoded_flag: Column | None = None) -> Column:
    """1 for a record whose gun_stolen matches (and has an id, if required), else 0."""
    cond = gun_status_matches("gun_stolen")
    if require_id:
        cond = cond & F.col("incident_id").isNotNull()
    if decoded_flag is not None:
        cond = decoded_flag & cond
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def match_counts(df: DataFrame, group: Sequence[str], require_id: bool, decoded_flag: Column | None = None) -> DataFrame:
    """Per group, the number of matching records: ``group`` columns and ``quantity``.

    Pass a flagged feed and its ``decoded`` flag to give every group with a
    message a row, 0 when nothing matches.
    """
    total = F.coalesce(F.sum(match_flag(require_id, decoded_flag)), F.lit(0))  # an empty frame without groups still has a row
    return df.groupBy(*group).agg(total.cast("bigint").alias(QUANTITY))


def gun_stolen_rows(matches: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Match counts in the long metric shape: metric, group, position 1, null name."""
    return matches.select(
        F.lit(GUN_STOLEN).alias("metric"),
        *group,
        F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("name"),
        F.col(QUANTITY).cast("bigint").alias(QUANTITY),
    )
