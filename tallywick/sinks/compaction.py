"""Merging an archive's many small files into few, one day at a time.

Merged rows go to a folder of their own; one commit then names the files they
came from.  :func:`read_merged_archive` takes merged rows in place of these
files, so a merge that stopped before its commit changes nothing.  A batch
folder that was written to after the merge is read from the archive itself.
The small files stay until whoever runs the archive retires them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywick.schema import ARCHIVE_COLUMNS
from tallywick.sinks.archive import ARCHIVE_SCHEMA
from tallywick.sources.tables import has_files, is_directory

_COMMIT = "batch_date string, number long, run string, file string"
_MERGED = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("folder", T.StringType())])


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_merge_commits"
    return spark.read.schema(_COMMIT).parquet(f"{path}/*") if has_files(spark, f"{path}/*") else spark.createDataFrame([], _COMMIT)


def _day_files(spark: SparkSession, root: str, days: Iterable[str]) -> dict[str, str]:
    """File -> day, from the folder listing of the given days; no file is opened."""
    folders = {day: f"{root}/batch_date={day}" for day in days}
    return {file: day for day, folder in folders.items() if is_directory(spark, folder) for file in spark.read.schema(ARCHIVE_SCHEMA).parquet(folder).inputFiles()}


def _folder(file: str) -> str:
    """The batch folder of a file, from its day on; :func:`_folder_column` says the same of a row."""
    return file[file.rindex("/batch_date=") + 1 :].rsplit("/", 1)[0]


def _folder_column() -> Column:
    return F.regexp_extract("_metadata.file_path", "^.*/(batch_date=.*)/[^/]*$", 1)


def _read_folders(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    paths = sorted(f"{root}/{unquote(f)}" for f in folders)
    if not paths:
        return spark.createDataFrame([], _MERGED)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", root).parquet(*paths).select(*ARCHIVE_COLUMNS, _folder_column().alias("folder"))


def _latest_merges(spark: SparkSession, root: str) -> dict[str, tuple[int, str, set[str]]]:
    """Day -> number, run and source files of its latest merge: as many entries as the folder listing has."""
    merges: dict[str, tuple[int, str, set[str]]] = {}
    for r in _commits(spark, root).toLocalIterator():
        if r.batch_date not in merges or merges[r.batch_date][0] < r.number:
            merges[r.batch_date] = (r.number, r.run, set())
        if merges[r.batch_date][0] == r.number:
            merges[r.batch_date][2].add(r.file)
    return merges


def _read_days(spark: SparkSession, root: str, files: dict[str, str], merges: dict[str, tuple[int, str, set[str]]]) -> DataFrame:
    """The rows of the days in ``files``: merged ones, and batch folders that no merge covers as they are now."""
    fresh = {_folder(f) for f, day in files.items() if day not in merges or f not in merges[day][2]}
    rows = _read_folders(spark, root, fresh)
    runs = {f"{root}/_merged/{merges[day][1]}/batch_date={day}" for day in set(files.values()) if day in merges}
    for base in sorted({r.rsplit("/", 1)[0] for r in runs}):
        own = sorted(r for r in runs if r.startswith(f"{base}/"))
        merged = spark.read.schema(_MERGED).option("basePath", base).parquet(*own).select(*rows.columns)
        rows = rows.unionByName(merged.where(~F.col("folder").isin(sorted(fresh))) if fresh else merged)
    return rows


def merge_days(spark: SparkSession, root: str, days: Iterable[str] | None = None, rows_per_file: int = 1_000_000) -> list[str]:
    """Merge the files of ``days`` (all by default) and return the days that had anything to merge.

    Rows of one day go to as few files as ``rows_per_file`` allows, sorted by
    batch, so that a filter on hours skips most of each file.
    """
    root = root.rstrip("/")
    if days is None:
        days = [r.batch_date for r in spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select("batch_date").distinct().collect()]
    merges = _latest_merges(spark, root)
    files = _day_files(spark, root, sorted(set(days)))
    changed = {day for f, day in files.items() if day not in merges or f not in merges[day][2]}
    if not changed:
        return []
    files = {f: day for f, day in files.items() if day in changed}
    run = f"run-{uuid.uuid4().hex}"
    rows = _read_days(spark, root, files, merges)
    counts = rows.groupBy(F.col("batch_date").alias("_day")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    part = F.pmod(F.xxhash64("folder", "incident_id"), F.col("_files"))
    spread = rows.join(counts, F.col("batch_date") == F.col("_day")).withColumn("_part", part).repartition("batch_date", "_part")
    spread.select(*rows.columns).sortWithinPartitions("batch_date", "batch_hour", "batch_key").write.partitionBy("batch_date").parquet(f"{root}/_merged/{run}")
    number = max((m[0] for m in merges.values()), default=0) + 1
    commit = spark.createDataFrame([(day, number, run, file) for file, day in files.items()], _COMMIT)
    commit.coalesce(1).write.parquet(f"{root}/_merge_commits/{run}")  # one file: it is there as a whole or not at all
    return sorted(changed)


def read_merged_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive with its 32 columns, every row once, from merged files where there are any."""
    root = root.rstrip("/")
    merges = _latest_merges(spark, root)
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(*ARCHIVE_COLUMNS)
    if not merges:
        return archive
    merged = _read_days(spark, root, _day_files(spark, root, merges), merges).select(*ARCHIVE_COLUMNS)
    return archive.where(~F.col("batch_date").isin(sorted(merges))).unionByName(merged)
