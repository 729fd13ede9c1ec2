"""DuckDB SQL for the expected results of the batch jobs."""

from tierhouse.queries.common_sql import (
    table_after_append,
    landed_rows,
    table_after_upsert,
    orders_as_of,
    ready_periods,
    consecutive_ready_periods,
)
from tierhouse.queries.dimension_sql import build_dimension_sql
from tierhouse.queries.loads_sql import APPENDED_ATTRIBUTES, MERGED_WORK_JOBS

_COMPLETE_DAYS = f"""
    FROM ({consecutive_ready_periods("work_job", "2019-03-13", "day")})
    INTERSECT FROM ({consecutive_ready_periods("order_attr", "2019-03-13", "day")})"""

_ATTEMPTED_DAYS = f"""
    SELECT strftime(DATE '2019-03-13' + CAST(unnest(generate_series(0, count(*))) AS INT), '%Y%m%d') AS p
    FROM ({_COMPLETE_DAYS})"""

_COMPLETE_MONTHS = consecutive_ready_periods("industry", "2019-02-01", "month")

DAILY_JOB_STATUSES = f"""
    WITH days AS ({_ATTEMPTED_DAYS}),
         jobs AS (FROM ({landed_rows("work_job")}) WHERE etl_time >= '20190313'),
         attrs AS (FROM ({landed_rows("order_attr")}) WHERE etl_time >= '20190313'),
         sizes AS (
            SELECT p, p IN ({ready_periods("work_job")}) AS jobs_came,
                   p IN ({ready_periods("order_attr")}) AS attrs_came,
                   (SELECT count(*) FROM jobs WHERE etl_time = p) AS jobs_landed,
                   (SELECT count(*) FROM attrs WHERE etl_time = p) AS attrs_landed,
                   (SELECT count(*) FROM work_job a
                    WHERE NOT (id IS NULL AND etl_time BETWEEN '20190313' AND p)
                      AND NOT EXISTS (FROM jobs b WHERE b.id = a.id AND b.etl_time <= p))
                   + (SELECT count(*) FROM jobs a WHERE etl_time <= p AND NOT EXISTS (
                        FROM jobs b WHERE b.id = a.id AND b.etl_time > a.etl_time AND b.etl_time <= p)) AS jobs_held,
                   (SELECT count(*) FROM order_attr WHERE etl_time NOT BETWEEN '20190313' AND p)
                   + (SELECT count(*) FROM attrs WHERE etl_time <= p) AS attrs_held
            FROM days)
    SELECT p AS run_period, job_name, CASE WHEN came THEN 0 WHEN job_name LIKE 'land%' THEN 2 END AS status,
           CASE WHEN came THEN size END AS row_count
    FROM (SELECT p, 'land_work_job' AS job_name, jobs_came AS came, jobs_landed AS size FROM sizes
          UNION ALL SELECT p, 'merge_work_job', jobs_came, jobs_held FROM sizes
          UNION ALL SELECT p, 'land_order_attr', attrs_came, attrs_landed FROM sizes
          UNION ALL SELECT p, 'append_order_attr', attrs_came, attrs_held FROM sizes)"""

MERGED_INDUSTRIES = table_after_upsert("industry", _COMPLETE_MONTHS)

DELETIONS_PER_FILE = f"""
    SELECT etl_time, count(*) AS row_count, count(*) AS live_count FROM ({landed_rows("biz_order_his")}) GROUP BY ALL"""

PRODUCT_MIX = f"""
    SELECT '20190313' AS stat_time, city_name, package_type, saas_product_type, typt_hy_status,
           count(*) AS dimension_rows, count(DISTINCT buid) AS business_count
    FROM ({build_dimension_sql(orders_as_of("20190313"), f"({MERGED_WORK_JOBS})", f"({APPENDED_ATTRIBUTES})")})
    GROUP BY ALL"""

DIMENSION_AFTER_LOADS = f"""
    WITH reached AS MATERIALIZED (
            SELECT least((SELECT coalesce(max(period), '') FROM ({_COMPLETE_DAYS})),
                         (SELECT coalesce(strftime(last_day(strptime(max(period), '%Y%m')), '%Y%m%d'), '')
                          FROM ({_COMPLETE_MONTHS})),
                         (SELECT coalesce(left(max(period), 8), '') FROM ({ready_periods("biz_order_his")}))) AS day),
         days AS MATERIALIZED ({_ATTEMPTED_DAYS}),
         jobs AS MATERIALIZED ({table_after_upsert("work_job", f"({ready_periods('work_job')}) INTERSECT FROM days")}),
         attrs AS MATERIALIZED ({table_after_append("order_attr", f"({ready_periods('order_attr')}) INTERSECT FROM days")}),
         industry AS MATERIALIZED ({MERGED_INDUSTRIES}),
         biz_order_his AS MATERIALIZED ({table_after_append("biz_order_his", ready_periods("biz_order_his"))}),
         biz_order_ods AS (FROM biz_order_ods WHERE etl_time <= (FROM reached))
    SELECT (FROM reached) AS run_period, * FROM ({build_dimension_sql(orders_as_of("99991231"), "jobs", "attrs")})
    WHERE (FROM reached) >= '20190315'"""

_RESENT = ready_periods("work_job", "resend")

REPAIRED_WORK_JOBS = table_after_upsert(
    "work_job",
    consecutive_ready_periods(
        "work_job",
        "2019-03-13",
        "day",
        f"({ready_periods('work_job')}) UNION ({_RESENT})",
    ),
    f"""FROM ({landed_rows("work_job", "resend")})
        UNION ALL FROM ({landed_rows("work_job")}) WHERE etl_time NOT IN ({_RESENT})""",
)

KEPT_VERSIONS = f"""
    WITH merged AS ({consecutive_ready_periods("work_job", "2019-03-13", "day")}),
         earlier AS (FROM merged WHERE period < (SELECT max(period) FROM merged))
    SELECT 0 AS versions_back, (SELECT max(period) FROM merged) AS merged_through, *
    FROM ({table_after_upsert("work_job", "FROM merged")})
    UNION ALL
    SELECT 1, (SELECT max(period) FROM earlier), * FROM ({table_after_upsert("work_job", "FROM earlier")})
    WHERE EXISTS (FROM merged)"""
