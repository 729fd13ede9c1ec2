"""DuckDB reference queries for the streaming loads. Loads with a batch equivalent reuse its reference query."""

from tierhouse.queries.common_sql import (
    ITEM_CODE,
    LAST_ACTIVITY_TIME,
    PRICE,
    landed_rows,
)

APPENDED_DELETIONS = (
    f"SELECT *, 0 AS record_is_delete FROM ({landed_rows('biz_order_his')})"
)

ENRICHED_ORDERS = f"""
    SELECT id, buid, etl_time, c.name AS city_name, {PRICE} AS order_price
    FROM biz_order_ods o
    LEFT JOIN city c ON c.area_code = o.area_code
    LEFT JOIN item_price p ON p.sale_item_code = {ITEM_CODE}"""

ORDER_CHANGES = """
    SELECT stat_time, area_code, count(*) AS change_rows, count(*) FILTER (etl_time > stat_time) AS late_rows,
           CAST(coalesce(sum(order_price), 0) AS BIGINT) AS price_total, max(etl_time) AS last_period
    FROM (SELECT *, strftime(update_time, '%Y%m%d') AS stat_time FROM biz_order_ods WHERE update_time IS NOT NULL)
    GROUP BY ALL"""

BUSINESS_LIVENESS = f"""
    SELECT buid, last_activity_time, last_delete_time,
           o.buid IS NOT NULL AND (last_activity_time < last_delete_time) IS NOT TRUE AS is_live
    FROM (SELECT buid, max({LAST_ACTIVITY_TIME}) AS last_activity_time FROM biz_order_ods
          WHERE edition <> 0 AND buid <> '' GROUP BY buid) o
    FULL JOIN (SELECT buid, max(delete_time) AS last_delete_time FROM biz_order_his
               WHERE edition <> 0 AND buid <> '' AND record_is_delete = 0 GROUP BY buid) d USING (buid)"""
