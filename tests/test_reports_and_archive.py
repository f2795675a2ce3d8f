import pytest

from tallywick.plans import archive_jobs, report_jobs
from tests.conftest import data_dir, duck
from tests.helpers import normalize, rows_of, rows_of_duck

SCALES = ["odd", "sf0.01", "sf0.1"]

SQL_JOBS = [
    (report_jobs, "sum_state_log", report_jobs.SUM_STATE_LOG_SQL),
    (report_jobs, "sum_place_log", report_jobs.SUM_PLACE_LOG_SQL),
    (report_jobs, "total_matches", report_jobs.TOTAL_MATCHES_SQL),
    (report_jobs, "top_states_from_log", report_jobs.TOP_STATES_FROM_LOG_SQL),
    (report_jobs, "top_places_from_log", report_jobs.TOP_PLACES_FROM_LOG_SQL),
    (report_jobs, "top_states_from_totals", report_jobs.TOP_STATES_FROM_TOTALS_SQL),
    (report_jobs, "top_places_from_totals", report_jobs.TOP_PLACES_FROM_TOTALS_SQL),
    (report_jobs, "report_from_batches", report_jobs.REPORT_FROM_BATCHES_SQL),
    (report_jobs, "report_from_totals", report_jobs.REPORT_FROM_TOTALS_SQL),
    (report_jobs, "scan_metric_tables", report_jobs.SCAN_METRIC_TABLES_SQL),
    (archive_jobs, "archive_state_counts", archive_jobs.ARCHIVE_STATE_COUNTS_SQL),
    (archive_jobs, "archive_place_counts", archive_jobs.ARCHIVE_PLACE_COUNTS_SQL),
    (archive_jobs, "archive_hourly_state_counts", archive_jobs.ARCHIVE_HOURLY_STATE_COUNTS_SQL),
    (archive_jobs, "archive_match_counts", archive_jobs.ARCHIVE_MATCH_COUNTS_SQL),
    (archive_jobs, "rebuild_totals_from_archive", archive_jobs.REBUILD_TOTALS_FROM_ARCHIVE_SQL),
    (archive_jobs, "dedupe_archive_replays", archive_jobs.DEDUPE_ARCHIVE_REPLAYS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,job,sql", SQL_JOBS, ids=[j for _, j, _ in SQL_JOBS])
def test_job_matches_sql(spark, scale, module, job, sql):
    folder = data_dir(scale)
    assert rows_of(getattr(module, job)(spark, folder)) == rows_of_duck(duck(scale), sql)


def test_batch_report_differs_from_totals_report(spark):
    folder = data_dir("sf0.1")
    by_batches = rows_of(report_jobs.top_states_from_log(spark, folder))
    by_totals = rows_of(report_jobs.top_states_from_totals(spark, folder))
    assert by_batches != by_totals


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_archive_normalized_state_counts(spark, scale):
    con = duck(scale)
    expected = {}
    for (state,) in con.sql("SELECT state FROM incident_archive").fetchall():
        expected[normalize(state)] = expected.get(normalize(state), 0) + 1
    got = {r.name: r.quantity for r in archive_jobs.archive_normalized_state_counts(spark, data_dir(scale)).collect()}
    assert got == expected


def test_archive_replay_metrics_match_sql(spark):
    sql = f"""
    WITH kept AS ({archive_jobs.DEDUPE_ARCHIVE_REPLAYS_SQL}),
    keyed AS (
      SELECT 'state' AS metric, batch_time, state AS name, count(*) AS q FROM kept GROUP BY ALL
      UNION ALL SELECT 'city_or_county', batch_time, city_or_county, count(*) FROM kept GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY metric, batch_time ORDER BY q DESC, name ASC NULLS FIRST) AS p
               FROM keyed)
    SELECT metric, strftime(batch_time, '%Y-%m-%d %H:%M:%S'), CAST(p AS INT), name, q FROM ranked WHERE p <= 10
    UNION ALL
    SELECT 'gun_stolen', strftime(batch_time, '%Y-%m-%d %H:%M:%S'), 1, NULL,
           count(*) FILTER (WHERE regexp_matches(gun_stolen, '^[^\\n]*::(Unknown|Stolen)(\\|\\||\\n?$)')
                            AND incident_id IS NOT NULL)
    FROM kept GROUP BY batch_time
    """
    for scale in ["odd", "sf0.01"]:
        got = rows_of(archive_jobs.replay_archive_batch_metrics(spark, data_dir(scale)))
        assert got == rows_of_duck(duck(scale), sql)


def test_archive_preview_and_scan(spark):
    folder = data_dir("sf0.01")
    con = duck("sf0.01")
    preview = archive_jobs.archive_preview(spark, folder, "2026-03-03", 7).collect()
    m = con.sql("SELECT count(*) FROM incident_archive WHERE batch_date = '2026-03-03' AND batch_hour = 7").fetchall()[0][0]
    assert len(preview) == min(5, m)
    assert all(r.batch_date == "2026-03-03" and r.batch_hour == 7 for r in preview)
    newest = archive_jobs.archive_preview(spark, folder).collect()
    top = con.sql("SELECT batch_date, batch_hour FROM incident_archive ORDER BY 1 DESC, 2 DESC LIMIT 1").fetchall()[0]
    assert newest and all((r.batch_date, r.batch_hour) == top for r in newest)
    scan = archive_jobs.archive_partition_scan(spark, folder, "2026-03-03", "2026-03-05", [0, 6, 23])
    sql = """SELECT * FROM incident_archive WHERE CAST(batch_date AS DATE) BETWEEN DATE '2026-03-03' AND DATE '2026-03-05'
             AND batch_hour IN (0, 6, 23)"""
    assert rows_of(scan) == rows_of_duck(con, sql)
