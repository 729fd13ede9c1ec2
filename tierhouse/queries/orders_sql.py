"""DuckDB reference queries for the order and business reports."""

from tierhouse.queries.common_sql import CURRENT_ORDERS, LAST_ACTIVITY_TIME, OPEN_END

NEVER_DECOMMISSIONED = f"""
    SELECT id, buid, edition, status, create_time, etl_time FROM ({CURRENT_ORDERS}) o
    WHERE edition <> 0 AND buid <> ''
      AND NOT EXISTS (FROM biz_order_his d WHERE d.buid = o.buid AND d.edition <> 0 AND d.record_is_delete = 0)"""

DECOMMISSION_SUMMARY = f"""
    SELECT d.buid, deletion_count, last_delete_time,
           count(o.buid) FILTER ({LAST_ACTIVITY_TIME} < last_delete_time) AS dropped_orders,
           count(o.buid) FILTER (({LAST_ACTIVITY_TIME} < last_delete_time) IS NOT TRUE) AS surviving_orders
    FROM (SELECT buid, count(*) AS deletion_count, max(delete_time) AS last_delete_time FROM biz_order_his
          WHERE edition <> 0 AND buid <> '' AND record_is_delete = 0 GROUP BY buid) d
    LEFT JOIN ({CURRENT_ORDERS}) o ON o.buid = d.buid AND o.edition <> 0
    GROUP BY ALL"""

MARKED_ORDERS = f"""
    SELECT buid, etl_time, id, status, order_price, update_time FROM biz_order_ods o
    WHERE EXISTS (
        FROM biz_info v
        WHERE v.buid = o.buid AND dw_end_date = {OPEN_END} AND strftime(dw_beg_date, '%Y%m%d') = o.etl_time)"""

ALL_JOBS_DONE = f"""
    SELECT b.buid, count(j.buid) AS job_count
    FROM (SELECT DISTINCT buid FROM biz_info WHERE dw_end_date = {OPEN_END}) b
    LEFT JOIN work_job j ON j.buid = b.buid AND j.record_is_delete = 0
    GROUP BY b.buid HAVING bool_and(coalesce(j.status, 3) = 3)"""

WORK_QUEUE = f"""
    SELECT CAST(row_number() OVER (ORDER BY status, create_time, id, buid) AS INT) AS queue_position,
           status, create_time, id, buid
    FROM ({CURRENT_ORDERS}) WHERE status IN (1, 2, 3) QUALIFY queue_position <= 100"""

PERIOD_LABELS = """
    SELECT id, etl_time, strftime(update_time, '%Y%m%d%H%M%S') AS second_period,
           strftime(update_time, '%Y%m%d') AS day_period, strftime(update_time, '%Y%m') AS month_period,
           strftime(delivered - INTERVAL 1 DAY, '%Y%m%d') AS previous_period,
           strftime(delivered + INTERVAL 1 DAY, '%Y%m%d') AS next_period,
           strftime(delivered + INTERVAL 1 MONTH, '%Y%m') AS next_month
    FROM (SELECT *, strptime(etl_time, '%Y%m%d') AS delivered FROM biz_order_ods)"""

CUSTOMER_GROUPS = """
    WITH RECURSIVE
        held AS (SELECT buid, 'cust ' || cust_id AS number FROM biz_order_ods WHERE buid <> '' AND cust_id <> ''
                 UNION SELECT buid, 'crm ' || crmcustid FROM biz_order_ods WHERE buid <> '' AND crmcustid <> ''),
        spokes AS (SELECT buid AS a, min(buid) OVER (PARTITION BY number) AS b FROM held),
        links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
        reached(buid, origin) AS (
            SELECT buid, buid FROM biz_order_ods WHERE buid <> ''
            UNION SELECT b, origin FROM reached JOIN links ON a = buid WHERE origin < b)
    SELECT buid, min(origin) AS group_buid, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY buid"""
