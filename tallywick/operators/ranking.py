"""Ranking keyed counts: top n per group, top n overall, and full rankings.

The order is always quantity descending, then name ascending by code point
(Spark compares strings by their UTF-8 bytes, which is code point order),
with a null name first, so ties are settled and results are determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = "position"


def count_order(quantity: str = "quantity", name: str = "name") -> list[Column]:
    return [F.col(quantity).desc(), F.col(name).asc_nulls_first()]


def top_n_per_group(
    df: DataFrame, group: Sequence[str], n: int, quantity: str = "quantity", name: str = "name"
) -> DataFrame:
    """Keep positions 1..n of every group.

    ``row_number() <= n`` lets Catalyst insert a ``WindowGroupLimit`` before
    the shuffle, so each task forwards at most n rows per group.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group).orderBy(*count_order(quantity, name))
    return df.withColumn(POSITION, F.row_number().over(w)).where(F.col(POSITION) <= n)


def top_n(df: DataFrame, n: int, quantity: str = "quantity", name: str = "name") -> DataFrame:
    """The first n rows overall, numbered 1..n.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own n best rows and only those reach the final merge.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    best = df.orderBy(*count_order(quantity, name)).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    return best.withColumn(POSITION, F.row_number().over(Window.orderBy(*count_order(quantity, name))))


def rank_all(df: DataFrame, quantity: str = "quantity", name: str = "name") -> DataFrame:
    """Number every row 1, 2, 3, ... by the count order, with no cut.

    Names must be unique.  A row's position is the number of rows with a
    larger quantity, plus its rank by name among rows of equal quantity.  The
    first part comes from a histogram of quantities (one row per distinct
    quantity, at most about sqrt(2 * total) rows); the second is a window
    partitioned by quantity.  No step gathers all rows in one task.
    """
    hist = df.groupBy(quantity).agg(F.count(F.lit(1)).alias("_keys"))
    above = hist.withColumn(
        "_above",
        F.coalesce(
            F.sum("_keys").over(
                Window.orderBy(F.col(quantity).desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(quantity, "_above")
    within = df.withColumn(
        "_within", F.row_number().over(Window.partitionBy(quantity).orderBy(F.col(name).asc_nulls_first()))
    )
    return (
        within.join(above, on=quantity, how="inner")
        .withColumn(POSITION, (F.col("_above") + F.col("_within")).cast("int"))
        .drop("_above", "_within")
    )
