"""Reports over the stored metric tables.

The batch-mode report sums per-batch top-10 logs: every batch was cut to 10
before it was logged, so its sums are lower bounds and its ranking can differ
from the true one.  That is the report's definition and it is kept.  The
totals-mode report ranks the running totals.  Both break ties by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.operators.ranking import top_n
from tallywick.schema import DEFAULT_TOP_N, GUN_STOLEN, PLACE, STATE
from tallywick.session import use_utc
from tallywick.sources.metric_tables import read_log, read_totals, scan_logs

# Reference SQL over the tables registered as views under their names.
SUM_STATE_LOG_SQL = """
SELECT state_name AS name, CAST(sum(quantity) AS BIGINT) AS all_sum
FROM top_state_log GROUP BY state_name
"""
SUM_PLACE_LOG_SQL = """
SELECT place_name AS name, CAST(sum(quantity) AS BIGINT) AS all_sum
FROM top_place_log GROUP BY place_name
"""
TOTAL_MATCHES_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS quantity FROM match_log"
TOP_STATES_FROM_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY all_sum DESC, name ASC NULLS FIRST) AS INT) AS position, name, all_sum
FROM (SELECT state_name AS name, CAST(sum(quantity) AS BIGINT) AS all_sum FROM top_state_log GROUP BY state_name)
ORDER BY all_sum DESC, name ASC NULLS FIRST LIMIT 10
"""
TOP_PLACES_FROM_LOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY all_sum DESC, name ASC NULLS FIRST) AS INT) AS position, name, all_sum
FROM (SELECT place_name AS name, CAST(sum(quantity) AS BIGINT) AS all_sum FROM top_place_log GROUP BY place_name)
ORDER BY all_sum DESC, name ASC NULLS FIRST LIMIT 10
"""
TOP_STATES_FROM_TOTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, name ASC NULLS FIRST) AS INT) AS position,
       name, CAST(quantity AS BIGINT) AS quantity
FROM state_totals ORDER BY quantity DESC, name ASC NULLS FIRST LIMIT 10
"""
TOP_PLACES_FROM_TOTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, name ASC NULLS FIRST) AS INT) AS position,
       name, CAST(quantity AS BIGINT) AS quantity
FROM place_totals ORDER BY quantity DESC, name ASC NULLS FIRST LIMIT 10
"""
REPORT_FROM_BATCHES_SQL = f"""
SELECT 'state' AS metric, position, name, all_sum AS quantity FROM ({TOP_STATES_FROM_LOG_SQL})
UNION ALL
SELECT 'city_or_county', position, name, all_sum FROM ({TOP_PLACES_FROM_LOG_SQL})
UNION ALL
SELECT 'gun_stolen', 1, CAST(NULL AS VARCHAR), CAST(sum(quantity) AS BIGINT) FROM match_log
"""
REPORT_FROM_TOTALS_SQL = f"""
SELECT 'state' AS metric, position, name, quantity FROM ({TOP_STATES_FROM_TOTALS_SQL})
UNION ALL
SELECT 'city_or_county', position, name, quantity FROM ({TOP_PLACES_FROM_TOTALS_SQL})
UNION ALL
SELECT 'gun_stolen', 1, CAST(NULL AS VARCHAR), CAST(sum(quantity) AS BIGINT) FROM match_log
"""
SCAN_METRIC_TABLES_SQL = """
SELECT 'state' AS metric, CAST(strptime(batch_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS batch_time,
       state_name AS name, CAST(quantity AS BIGINT) AS quantity FROM top_state_log
UNION ALL
SELECT 'city_or_county', CAST(strptime(batch_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), place_name,
       CAST(quantity AS BIGINT) FROM top_place_log
UNION ALL
SELECT 'gun_stolen', CAST(strptime(batch_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), CAST(NULL AS VARCHAR),
       CAST(quantity AS BIGINT) FROM match_log
"""


def _sum_log(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    log = read_log(spark, tables_dir, table)
    return log.groupBy("name").agg(F.sum("quantity").cast("bigint").alias("all_sum"))


def sum_state_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed per-batch top-10 state counts per exact name, every name kept."""
    return _sum_log(spark, tables_dir, "top_state_log")


def sum_place_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed per-batch top-10 city counts per exact name, every name kept."""
    return _sum_log(spark, tables_dir, "top_place_log")


def total_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the sum of all logged match counts; null when the log is empty."""
    log = read_log(spark, tables_dir, "match_log")
    return log.agg(F.sum("quantity").cast("bigint").alias("quantity"))


def _top_from_log(spark: SparkSession, tables_dir: str, table: str, n: int) -> DataFrame:
    top = top_n(_sum_log(spark, tables_dir, table), n, quantity="all_sum")
    return top.select(F.col("position").cast("int"), "name", "all_sum")


def top_states_from_log(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n state names with the largest summed per-batch top-10 counts."""
    return _top_from_log(spark, tables_dir, "top_state_log", n)


def top_places_from_log(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n city names with the largest summed per-batch top-10 counts."""
    return _top_from_log(spark, tables_dir, "top_place_log", n)


def _top_from_totals(spark: SparkSession, tables_dir: str, table: str, n: int) -> DataFrame:
    top = top_n(read_totals(spark, tables_dir, table), n)
    return top.select(F.col("position").cast("int"), "name", "quantity")


def top_states_from_totals(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n state names with the largest stored running totals."""
    return _top_from_totals(spark, tables_dir, "state_totals", n)


def top_places_from_totals(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n city names with the largest stored running totals."""
    return _top_from_totals(spark, tables_dir, "place_totals", n)


def report_over_logs(states: DataFrame, places: DataFrame, matches: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The batch-mode report over any three logs: two of (name, quantity) and one of (quantity)."""

    def top(log: DataFrame) -> DataFrame:
        summed = log.groupBy("name").agg(F.sum("quantity").cast("bigint").alias("quantity"))
        return top_n(summed, n).withColumn("position", F.col("position").cast("int"))

    return _report(top(states), top(places), "quantity", matches.agg(F.sum("quantity").cast("bigint").alias("quantity")))


def _report(states: DataFrame, places: DataFrame, quantity: str, matches: DataFrame) -> DataFrame:
    def part(metric: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), "position", "name", F.col(quantity).alias("quantity"))

    match_row = matches.select(
        F.lit(GUN_STOLEN).alias("metric"),
        F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("name"),
        "quantity",
    )
    return part(STATE, states).unionByName(part(PLACE, places)).unionByName(match_row)


def report_from_batches(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top states and cities summed over the per-batch logs, plus the match total."""
    return _report(
        top_states_from_log(spark, tables_dir, n),
        top_places_from_log(spark, tables_dir, n),
        "all_sum",
        total_matches(spark, tables_dir),
    )


def report_from_totals(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top states and cities of the running totals, plus the match total."""
    return _report(
        top_states_from_totals(spark, tables_dir, n),
        top_places_from_totals(spark, tables_dir, n),
        "quantity",
        total_matches(spark, tables_dir),
    )


def scan_metric_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three logs in one typed long table: metric, batch_time, name, quantity."""
    use_utc(spark)
    return scan_logs(spark, tables_dir)
