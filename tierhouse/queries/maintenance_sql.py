"""DuckDB reference queries for the maintenance jobs."""

ROLLED_BACK_ATTRIBUTES = "SELECT * FROM order_attr WHERE etl_time <> '20190313'"

ALL_SITES = """
    SELECT * EXCLUDE (etl_time, record_is_delete), etl_time, record_is_delete
    FROM (FROM site UNION ALL BY NAME FROM site_del)"""

REMAINING_SITES = (
    "SELECT * FROM site WHERE (edition = 0 OR modify_time < '2018-07-01') IS NOT TRUE"
)

WITHDRAWN_WORK_JOBS = """
    SELECT * EXCLUDE (stale) REPLACE (
        CASE WHEN stale THEN 4 ELSE status END AS status,
        CASE WHEN stale THEN TIMESTAMP '2019-03-13' ELSE modify_time END AS modify_time)
    FROM (SELECT *, status IN (0, 1, 2) AND modify_time < '2019-01-01' AS stale FROM work_job)"""

FLAGGED_WORK_JOBS = """
    SELECT * REPLACE (CASE WHEN EXISTS (
        FROM work_job_del d
        WHERE d.id = j.id AND d.del_time IS NOT NULL AND (j.modify_time IS NULL OR d.del_time >= j.modify_time)
    ) THEN 1 ELSE record_is_delete END AS record_is_delete)
    FROM work_job j"""

JOB_STATUS_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{period}' AS stat_time, status, count(*) AS job_rows,
               count(DISTINCT buid) FILTER (buid <> '') AS business_count
        FROM {table} WHERE record_is_delete = 0 AND etl_time <= '{period}' GROUP BY status"""
    for table in ("work_job", "work_job_del")
    for period in ("20190228", "20190313")
)

COMPACTED_DELETIONS = """
    SELECT *, if(etl_time < '201903', left(etl_time, 6), etl_time) AS stored_period FROM biz_order_his"""
