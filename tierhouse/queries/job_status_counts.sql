-- The live work jobs of a table that were delivered through a period, counted by status.
SELECT :table_name AS table_name,
       :period AS stat_time,
       status,
       count(*) AS job_rows,
       count(DISTINCT nullif(buid, '')) AS business_count
FROM IDENTIFIER(:jobs)
WHERE record_is_delete = 0 AND etl_time <= :period
GROUP BY status
