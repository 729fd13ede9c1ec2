"""DuckDB reference SQL for the audit queries."""

from tierhouse.queries.common_sql import ITEM_CODE

_KEYED_TABLES = ("industry", "site", "site_del", "work_job", "work_job_del")

PERIOD_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, etl_time, count(*) AS row_count,
               count(*) FILTER ({"true" if table == "biz_order_ods" else "record_is_delete = 0"}) AS live_count
        FROM {table} GROUP BY etl_time"""
    for table in ("biz_order_ods", "biz_order_his", "order_attr", *_KEYED_TABLES)
)

KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(id) AS null_key_rows,
               count(DISTINCT id) AS distinct_keys,
               (SELECT count(id) FROM (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
               (SELECT count(id) FROM (
                    SELECT id FROM (SELECT DISTINCT * EXCLUDE (etl_time, record_is_delete) FROM {table})
                    GROUP BY id HAVING count(*) > 1)) AS conflicting_keys,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(id) AS n FROM {table} GROUP BY id)) AS max_rows_per_key
        FROM {table}"""
    for table in _KEYED_TABLES
)

_FOREIGN_KEYS = {
    "order_city": ("biz_order_ods", "o.area_code", "city", "area_code"),
    "order_item": ("biz_order_ods", ITEM_CODE, "item_price", "sale_item_code"),
    "attr_order": ("order_attr", "o.order_id", "biz_order_ods", "sps_orderid"),
    "site_business": ("site", "o.buid", "biz_order_ods", "buid"),
    "job_business": ("work_job", "o.buid", "biz_order_ods", "buid"),
}

ORPHAN_VALUES = " UNION ALL ".join(
    f"""SELECT '{fk_name}' AS link_name, CAST({fk_expr} AS TEXT) AS missing_value, count(*) AS row_count
        FROM {table} o WHERE NOT EXISTS (FROM {ref_table} t WHERE t.{ref_column} = {fk_expr}) GROUP BY missing_value"""
    for fk_name, (table, fk_expr, ref_table, ref_column) in _FOREIGN_KEYS.items()
)

MERGE_STATS = """
    WITH deliveries AS (SELECT id, etl_time, count(*) AS n FROM biz_order_ods GROUP BY ALL),
         effects AS (
            SELECT *, (SELECT arg_max(n, etl_time) FROM deliveries e
                       WHERE e.id = d.id AND e.etl_time < d.etl_time) AS replaced
            FROM deliveries d),
         periods AS (
            SELECT etl_time, CAST(sum(n) AS BIGINT) AS delta_rows,
                   CAST(sum(if(id IS NULL, n, 0)) AS BIGINT) AS null_key_rows,
                   count(id) - count(replaced) AS inserted_keys, count(replaced) AS updated_keys,
                   CAST(coalesce(sum(replaced), 0) AS BIGINT) AS replaced_rows
            FROM effects GROUP BY etl_time)
    SELECT *, CAST(sum(delta_rows - replaced_rows) OVER (ORDER BY etl_time) AS BIGINT) AS table_rows FROM periods"""

STALE_OVERWRITES = """
    SELECT id, last_period AS current_period,
           max(update_time) FILTER (etl_time = last_period) AS current_update_time,
           min(etl_time) FILTER (update_time = newest) AS newest_period, newest AS newest_update_time
    FROM (SELECT *, max(etl_time) OVER (PARTITION BY id) AS last_period,
                 max(update_time) OVER (PARTITION BY id) AS newest
          FROM biz_order_ods WHERE id IS NOT NULL)
    GROUP BY id, last_period, newest
    HAVING newest > current_update_time OR (newest IS NOT NULL AND current_update_time IS NULL)"""

LATE_ARRIVALS = """
    SELECT etl_time, count(*) FILTER (delay <= 0) AS on_time_rows,
           count(*) FILTER (delay BETWEEN 1 AND 7) AS late_week_rows, count(*) FILTER (delay > 7) AS later_rows,
           count(*) FILTER (delay IS NULL) AS untimed_rows, CAST(max(delay) AS INT) AS max_delay_days
    FROM (SELECT etl_time, CAST(strptime(etl_time, '%Y%m%d') AS DATE) - CAST(update_time AS DATE) AS delay
          FROM biz_order_ods)
    GROUP BY etl_time"""

VOLUME_ALERTS = """
    WITH days AS (
            SELECT strftime(unnest(generate_series(
                strptime(min(etl_time), '%Y%m%d'), strptime(max(etl_time), '%Y%m%d'), INTERVAL 1 DAY)), '%Y%m%d') AS day
            FROM biz_order_ods),
         counts AS (
            SELECT day AS etl_time, count(o.etl_time) AS row_count
            FROM days LEFT JOIN biz_order_ods o ON o.etl_time = day GROUP BY day),
         weeks AS (
            SELECT *, CAST(if(count(*) OVER w = 7, sum(row_count) OVER w, NULL) AS BIGINT) AS prior_week_rows
            FROM counts WINDOW w AS (ORDER BY etl_time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 7 * row_count > 2 * prior_week_rows THEN 'high'
                   WHEN 14 * row_count < prior_week_rows THEN 'low' ELSE 'ok' END AS alert
    FROM weeks"""
