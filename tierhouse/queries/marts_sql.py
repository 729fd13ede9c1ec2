"""DuckDB reference queries for the data marts."""

from tierhouse.queries.common_sql import (
    COMPLETION_SECONDS,
    CURRENT_ORDERS,
    OPEN_END,
    orders_as_of,
)
from tierhouse.queries.dimension_sql import BUSINESS_DIMENSION
from tierhouse.queries.history_sql import MONTH_ENDS

RELOADED_STATISTICS = """
    SELECT etl_time AS stat_time, area_code, count(*) AS order_rows,
           count(DISTINCT buid) FILTER (buid <> '') AS business_count,
           CAST(coalesce(sum(order_price), 0) AS BIGINT) AS price_total
    FROM biz_order_ods WHERE etl_time <= '20190313' GROUP BY ALL"""

RESTATED_STATUS_COUNTS = f"""
    WITH delta AS (FROM biz_order_ods WHERE etl_time = '20190313'),
         touched AS (
            SELECT strftime(create_time, '%Y%m%d')
            FROM (FROM delta UNION ALL FROM ({orders_as_of("20190312")}) WHERE id IN (SELECT id FROM delta)))
    SELECT *, (stat_time IN (FROM touched)) IS TRUE AS restated FROM (
        SELECT strftime(create_time, '%Y%m%d') AS stat_time, status, count(*) AS order_rows
        FROM ({orders_as_of("20190313")}) WHERE create_time IS NOT NULL GROUP BY ALL)"""

STAGE_FUNNEL = f"""
    SELECT strftime(create_time, '%Y%m') AS stat_time, recept_channel, count(*) AS order_rows,
           count(recept_time) AS accepted_rows, count(construct_time) AS constructed_rows,
           count(complete_time) AS completed_rows, count(audit_time) AS audited_rows,
           CAST(sum(took) FILTER (took >= 0) AS DOUBLE) / count(*) FILTER (took >= 0) AS mean_complete_seconds
    FROM (SELECT *, {COMPLETION_SECONDS} AS took FROM ({CURRENT_ORDERS})) WHERE create_time IS NOT NULL GROUP BY ALL"""

REVENUE_ROLLUP = f"""
    SELECT CAST(3 - grouping(city_name) - grouping(fix_industry_type) - grouping(package_type) AS INT) AS group_level,
           city_name, fix_industry_type, package_type,
           count(DISTINCT buid) AS business_count, CAST(sum(order_price) AS BIGINT) AS price_total
    FROM (SELECT DISTINCT buid, city_name, fix_industry_type, package_type, order_price FROM ({BUSINESS_DIMENSION}))
    GROUP BY ROLLUP (city_name, fix_industry_type, package_type) HAVING count(*) > 0"""

ACTIVE_BUSINESSES = """
    SELECT strftime(day, '%Y%m%d') AS stat_time, area_code, count(DISTINCT buid) AS business_count
    FROM generate_series(DATE '2018-07-01', DATE '2019-03-15', INTERVAL 1 DAY) days(day)
    JOIN biz_info ON dw_beg_date <= day AND day < dw_end_date GROUP BY ALL"""

BUSINESS_MOVEMENT = f"""
    WITH months AS (SELECT lag(day) OVER (ORDER BY day) AS opening, day AS closing FROM ({MONTH_ENDS})),
         prices AS (
            SELECT closing, buid,
                   max(order_price) FILTER (dw_beg_date <= opening AND opening < dw_end_date) AS a,
                   max(order_price) FILTER (dw_beg_date <= closing AND closing < dw_end_date) AS b
            FROM months LEFT JOIN biz_info ON dw_beg_date <= closing AND opening < dw_end_date
            WHERE opening IS NOT NULL GROUP BY ALL)
    SELECT strftime(closing, '%Y%m') AS stat_time, count(a) AS opening_count,
           count(b) FILTER (a IS NULL) AS gained_count, count(a) FILTER (b IS NULL) AS lost_count,
           count(*) FILTER (b > a) AS upgraded_count, count(*) FILTER (b < a) AS downgraded_count,
           count(b) AS closing_count
    FROM prices GROUP BY closing"""

LEADING_PARTNERS = f"""
    SELECT area_code, partner_code, count(DISTINCT buid) AS business_count,
           CAST(rank() OVER (PARTITION BY area_code ORDER BY count(DISTINCT buid) DESC) AS INT) AS partner_rank
    FROM biz_info WHERE dw_end_date = {OPEN_END} AND partner_code <> ''
    GROUP BY area_code, partner_code QUALIFY partner_rank <= 3"""
