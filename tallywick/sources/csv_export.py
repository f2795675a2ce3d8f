"""The headered incident CSV export: every cell is text until typed here.

Columns bind by header name, never by position, and a cell that is exactly
one of the missing-value tokens becomes null in every field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywick.schema import INCIDENT_COLUMNS, INCIDENT_FIELDS
from tallywick.sources.tables import read_table

# Cell texts the export uses for a missing value; compared exactly.
MISSING_TOKENS: tuple[str, ...] = ("", "NaN", "nan", "N/A", "NULL", "n/a")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files with every column as text.

    Types are applied afterwards by name: Spark would bind a declared CSV
    schema by position.  Quoted cells may span lines.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("inferSchema", False)
        .option("nullValue", None)
        .csv(path)
    )


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored export table: the CSV's cells as text columns."""
    return read_table(spark, tables_dir, "incident_export")


def _typed(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return cell.try_cast("int")
    if isinstance(dtype, T.DoubleType):
        return cell.try_cast("double")
    if isinstance(dtype, T.BooleanType):
        return F.when(cell == "True", F.lit(True)).when(cell == "False", F.lit(False))
    return cell


def type_cells(cells: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Bind text cells by header name to the 28 declared fields, typed.

    Missing-value tokens become null; a field absent from the header is
    null; extra columns are dropped; text cells are kept exactly.
    """
    present = set(cells.columns)
    out = []
    for name, dtype in INCIDENT_FIELDS:
        if name not in present:
            out.append(F.lit(None).cast(dtype).alias(name))
            continue
        cell = F.col(name).cast("string")
        cell = F.when(cell.isin(*missing), F.lit(None).cast("string")).otherwise(cell)
        out.append(_typed(cell, dtype).alias(name))
    return cells.select(*out)


def decode_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored export, typed: one row per export row, repeated rows included."""
    return type_cells(read_export(spark, tables_dir)).select(*INCIDENT_COLUMNS)
