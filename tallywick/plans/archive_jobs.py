"""Jobs over the record archive: scans, recounts, rebuilt totals and replayed logs.

A restart can store one batch twice under two batch keys.  Counts of stored
rows count every copy; jobs that rebuild per-batch or all-time metrics keep
one key per batch first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.batches import batch_text
from tallywick.operators.counts import count_by_key, gun_stolen_rows, key_column, keyed_metric_counts, match_counts, match_flag
from tallywick.operators.dedupe import dedupe_archive_replays as _dedupe
from tallywick.operators.ranking import top_n_per_group
from tallywick.schema import DEFAULT_TOP_N, LONG_TOTALS_SCHEMA, STATE
from tallywick.session import new_work_dir, use_utc
from tallywick.sinks.archive import keep_partitions, read_archive, write_archive
from tallywick.sinks.compaction import merge_days, read_merged_archive
from tallywick.sinks.totals_store import TotalsStore
from tallywick.sources.tables import table_path

# Reference SQL over the tables registered as views under their names.
ARCHIVE_STATE_COUNTS_SQL = """
SELECT state AS name, count(*) AS quantity FROM incident_archive GROUP BY state
"""
ARCHIVE_PLACE_COUNTS_SQL = """
SELECT city_or_county AS name, count(*) AS quantity FROM incident_archive GROUP BY city_or_county
"""
ARCHIVE_HOURLY_STATE_COUNTS_SQL = """
SELECT batch_date, batch_hour, state AS name, count(*) AS quantity
FROM incident_archive GROUP BY batch_date, batch_hour, state
"""
# One batch key per batch: the smallest.
_KEPT_ARCHIVE_SQL = """
SELECT a.* FROM incident_archive a
JOIN (SELECT batch_time, min(batch_key) AS batch_key FROM incident_archive GROUP BY batch_time) k
  ON a.batch_time = k.batch_time AND a.batch_key = k.batch_key
"""
REBUILD_TOTALS_FROM_ARCHIVE_SQL = f"""
SELECT 'state' AS metric, state AS name, count(*) AS quantity FROM ({_KEPT_ARCHIVE_SQL}) GROUP BY state
UNION ALL
SELECT 'city_or_county', city_or_county, count(*) FROM ({_KEPT_ARCHIVE_SQL}) GROUP BY city_or_county
"""
ARCHIVE_MATCH_COUNTS_SQL = f"""
SELECT batch_time,
       count(*) FILTER (WHERE regexp_matches(gun_stolen, '^[^\\n]*::(Unknown|Stolen)(\\|\\||\\n?$)')) AS matching_rows,
       count(*) FILTER (WHERE regexp_matches(gun_stolen, '^[^\\n]*::(Unknown|Stolen)(\\|\\||\\n?$)')
                        AND incident_id IS NOT NULL) AS matching_ids
FROM ({_KEPT_ARCHIVE_SQL}) GROUP BY batch_time
"""
DEDUPE_ARCHIVE_REPLAYS_SQL = _KEPT_ARCHIVE_SQL


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "incident_archive"))


def archive_preview(
    spark: SparkSession, tables_dir: str, batch_date: str | None = None, batch_hour: int | None = None, n: int = 5
) -> DataFrame:
    """Up to n archived records of one date and hour partition, to look at.

    Without a partition, the newest one is shown.  It is chosen from the
    partition columns alone with scalar subqueries, so the data files of
    other partitions are not read.
    """
    archive = _archive(spark, tables_dir)
    date_col = F.col("batch_date")
    hour_col = F.col("batch_hour")
    date_cond = date_col == (F.lit(batch_date) if batch_date is not None else archive.select(F.max("batch_date")).scalar())
    if batch_hour is not None:
        hour_cond = hour_col == F.lit(int(batch_hour))
    else:
        newest_hour = archive.where(date_cond).select(F.max("batch_hour")).scalar()
        hour_cond = hour_col == newest_hour
    return archive.where(date_cond & hour_cond).limit(n)


def archive_partition_scan(
    spark: SparkSession,
    tables_dir: str,
    batch_date_from: str = "2026-03-03",
    batch_date_to: str = "2026-03-05",
    batch_hours: Iterable[int] = tuple(range(6, 18)),
) -> DataFrame:
    """All archived records of a date range and a set of hours, unchanged.

    The filter names only partition columns, so on a partitioned archive
    Spark lists and reads only the selected folders; on a single file it is
    pushed into the Parquet reader.
    """
    return keep_partitions(_archive(spark, tables_dir), batch_date_from, batch_date_to, list(batch_hours))


def archive_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per exact state over the whole archive, every copy counted."""
    return count_by_key(_archive(spark, tables_dir), STATE)


def archive_normalized_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per normalized state over the whole archive."""
    return count_by_key(_archive(spark, tables_dir), key_column(STATE, normalize=True))


def archive_place_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per exact city or county over the whole archive."""
    return count_by_key(_archive(spark, tables_dir), "city_or_county")


def archive_hourly_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per date, hour and exact state: the archive's partition grain."""
    return count_by_key(_archive(spark, tables_dir), STATE, group=["batch_date", "batch_hour"])


def dedupe_archive_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with one batch key kept per batch; rows repeated within a key stay."""
    return _dedupe(_archive(spark, tables_dir))


def archive_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived batch, counted once: matching rows and matching rows with an id."""
    kept = _dedupe(_archive(spark, tables_dir))
    return kept.groupBy("batch_time").agg(
        F.sum(match_flag(require_id=False)).cast("bigint").alias("matching_rows"),
        F.sum(match_flag(require_id=True)).cast("bigint").alias("matching_ids"),
    )


def archive_totals(archive: DataFrame) -> DataFrame:
    """All-time state and city counts of an archive, one key per batch."""
    return keyed_metric_counts(_dedupe(archive)).select("metric", "name", "quantity")


def rebuild_totals_from_archive(spark: SparkSession, tables_dir: str, totals_root: str | None = None) -> DataFrame:
    """Rebuild the running totals from the archive and publish them as a new version.

    The result is read back from the published version, which carries a
    commit row; the version readers used before is left untouched.
    """
    totals = archive_totals(_archive(spark, tables_dir))
    store = TotalsStore(spark, totals_root or new_work_dir(spark, "rebuilt-totals"), LONG_TOTALS_SCHEMA)
    version = store.publish(totals, includes="rebuilt-from-archive")
    return store.read(version)


def archive_batch_metrics(archive: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The per-batch top-n state and city logs and the match log of an archive, one key per batch."""
    kept = _dedupe(archive)
    keyed = top_n_per_group(keyed_metric_counts(kept, group=["batch_time"]), ["metric", "batch_time"], n)
    matches = gun_stolen_rows(match_counts(kept, ["batch_time"], require_id=True), group=["batch_time"])
    both = keyed.select("metric", "batch_time", "position", "name", "quantity").unionByName(matches)
    return both.select("metric", batch_text("batch_time").alias("batch_text"), "position", "name", "quantity")


def replay_archive_batch_metrics(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The per-batch logs recomputed from the archive."""
    return archive_batch_metrics(_archive(spark, tables_dir), n)


def stream_archive_compaction(spark: SparkSession, tables_dir: str, days: Iterable[str] | None = None, root: str | None = None) -> DataFrame:
    """Merge the files of an archive stored per batch, by default of all days; returns the archive as read back.

    Without ``root``, the stored archive table is first laid out per batch in a new folder.
    """
    use_utc(spark)
    if root is None:
        root = new_work_dir(spark, "merged-archive")
        write_archive(_archive(spark, tables_dir), root)
    merge_days(spark, root, days)
    return read_merged_archive(spark, root)
