"""Global ranks of a table's rows by a least-significant-digit radix sort.

Each pass is a stable counting sort on one digit of the key.  Rows keep their
place from the pass before; they are counted by digit and block of places,
running sums of the counts say where each digit of each block begins, and a
row goes there in the order of its place.  No task sees more than a block of
one digit, so common digits don't matter, and nothing but key ranges is on the
driver.  Each pass is written out, so a lost executor costs no earlier pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallywick.llm.blocks import stored

DIGIT_BITS = 12
BLOCK_BITS = 14  # a block holds 2**14 places


def ranked(rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3, ... in ascending order of the long columns ``keys``, the first counting most.

    Keys must not be null.  Rows with equal keys get different ranks in any order.
    """
    # The first order is the one in which the rows are written.
    own = rows.columns
    placed = stored(rows.withColumn("__place", F.monotonically_increasing_id()), "unsorted").withColumn("__block", F.shiftright("__place", 33))
    ranges = placed.agg(*[f(F.col(f"`{k}`")).alias(f"{i}{f.__name__}") for i, k in enumerate(keys) for f in (F.min, F.max)]).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = ranges[f"{i}min"], ranges[f"{i}max"]
        if low is None:
            break
        # With the sign bit flipped, the bits of a long order it; those that all rows share need no pass.
        bits = ((low ^ high) & (1 << 64) - 1).bit_length()
        passes = -(-bits // DIGIT_BITS)
        for k in range(passes):
            at, to = bits * k // passes, bits * (k + 1) // passes
            digit = F.shiftrightunsigned(F.col(f"`{key}`"), at).bitwiseAND((1 << (to - at)) - 1)
            digits.append(digit.bitwiseXOR(1 << (63 - at)) if to == 64 else digit)
    for digit in digits or [F.lit(0)]:  # without any, one pass still numbers the rows
        cells = placed.withColumn("__digit", digit)
        nth = F.row_number().over(W.partitionBy("__digit", "__block").orderBy("__place"))
        moved = cells.join(_cell_starts(cells), ["__digit", "__block"])
        placed = stored(moved.select(*[F.col(f"`{c}`") for c in own], (F.col("__begin") + nth - 1).alias("__place")), "radix-pass")
        placed = placed.withColumn("__block", F.shiftright("__place", BLOCK_BITS))
    return placed.select(*[F.col(f"`{c}`") for c in own], (F.col("__place") + 1).alias(rank))


def _cell_starts(cells: DataFrame) -> DataFrame:
    """(__digit, __block, __begin): how many rows have a smaller digit, or the same digit in an earlier block."""
    counts = cells.groupBy("__digit", "__block").agg(F.count("*").alias("n"))
    earlier = W.rowsBetween(W.unboundedPreceding, -1)
    digits = counts.groupBy("__digit").agg(F.sum("n").alias("n"))
    # one row a digit
    digits = digits.select("__digit", F.coalesce(F.sum("n").over(earlier.orderBy("__digit")), F.lit(0)).alias("before"))
    blocks = counts.withColumn("within", F.coalesce(F.sum("n").over(earlier.partitionBy("__digit").orderBy("__block")), F.lit(0)))
    return blocks.join(digits, "__digit").select("__digit", "__block", (F.col("before") + F.col("within")).alias("__begin"))
