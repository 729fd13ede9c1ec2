"""DuckDB SQL for the business dimension and its inputs. DuckDB sorts nulls last in both directions."""

from tierhouse.plans.dimension import COLUMNS
from tierhouse.queries.common_sql import (
    CURRENT_ORDERS,
    ITEM_CODE,
    LAST_ACTIVITY_TIME,
    OPEN_END,
    PRICE,
)

_PACKAGE = f"if({PRICE} < 100, '0', '') || {PRICE}"
_VERSION = "if(o.edition = 0, 0, 1)"
_PARTNER = "CASE WHEN o.edition = 0 THEN 'ht' WHEN length(o.cooperator) >= 20 THEN '' ELSE lower(o.cooperator) END"


def _latest_live_orders(orders_sql: str) -> str:
    return f"""
        FROM ({orders_sql}) o
        WHERE edition <> 0 AND buid <> '' AND NOT EXISTS (
            FROM biz_order_his d
            WHERE d.buid = o.buid AND d.edition <> 0 AND d.record_is_delete = 0 AND d.delete_time > {LAST_ACTIVITY_TIME})
        QUALIFY rank() OVER (PARTITION BY buid ORDER BY coalesce(floor(epoch(complete_time)), 1) DESC, id DESC) = 1"""


def _latest_jobs(work_job_table: str) -> str:
    return f"""
        SELECT id, buid, sms_id, status, modify_time, del_time
        FROM (FROM {work_job_table} UNION ALL BY NAME FROM work_job_del) WHERE buid <> ''
        QUALIFY rank() OVER (PARTITION BY buid ORDER BY modify_time DESC, id DESC, del_time DESC) = 1"""


def _latest_products(order_attr_table: str) -> str:
    return f"""
        SELECT order_id, attr_value AS saas_product_type, id, create_time
        FROM {order_attr_table} WHERE record_is_delete = 0 AND attr_key = 'PM_HYSAAS'
        QUALIFY rank() OVER (PARTITION BY order_id ORDER BY create_time DESC, id DESC) = 1"""


LATEST_LIVE_ORDERS = f"""
    SELECT buid, id, sps_orderid, edition, status, complete_time, etl_time FROM ({_latest_live_orders(CURRENT_ORDERS)})"""

LATEST_INDUSTRIES = """
    SELECT buid, industry_id AS industry_type, coalesce(industry_name, '【Z】其他') AS industry_name,
           if(regexp_matches(industry_id, '^[A-Z]'), industry_id[1], 'Z') AS fix_industry_type
    FROM industry WHERE buid <> '' AND industry_id <> ''
    QUALIFY rank() OVER (PARTITION BY buid ORDER BY modify_time DESC, id DESC) = 1"""

LATEST_SITES = """
    SELECT * EXCLUDE (etl_time, record_is_delete)
    FROM (FROM site UNION ALL BY NAME FROM site_del) WHERE edition <> 0
    QUALIFY rank() OVER (
        PARTITION BY buid ORDER BY modify_time DESC, id DESC, info_audit_status DESC, del_time DESC) = 1"""

LATEST_WORK_JOBS = _latest_jobs("work_job")

LATEST_PRODUCTS = _latest_products("order_attr")

WIDE_ATTRIBUTES = """
    SELECT order_id,
           max(attr_value) FILTER (place = 1 AND attr_key = 'PM_HYSAAS') AS saas_product_type,
           max(attr_value) FILTER (place = 1 AND attr_key = 'PM_TERM') AS term,
           max(attr_value) FILTER (place = 1 AND attr_key = 'PM_PAYMODE') AS pay_mode,
           max(attr_value) FILTER (place = 1 AND attr_key = 'PM_PROMO') AS promo,
           count(*) AS attr_rows
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id, attr_key ORDER BY create_time DESC, id DESC, attr_value DESC) AS place
          FROM order_attr WHERE record_is_delete = 0 AND order_id IS NOT NULL)
    GROUP BY order_id"""

PRICED_ORDERS = f"""
    SELECT id, etl_time, {ITEM_CODE} AS item_code, {PRICE} AS order_price, {_PACKAGE} AS package_type
    FROM biz_order_ods o LEFT JOIN item_price p ON p.sale_item_code = {ITEM_CODE}"""

ORDERS_WITH_PARTNER_AND_CITY = f"""
    SELECT id, etl_time, o.area_code, c.name AS city_name, {_VERSION} AS version_type, {_PARTNER} AS partner_code
    FROM biz_order_ods o LEFT JOIN city c ON c.area_code = o.area_code"""


def build_dimension_sql(
    orders_sql: str,
    work_job_table: str = "work_job",
    order_attr_table: str = "order_attr",
) -> str:
    """Return SQL for the business dimension, given a current-orders query and the other detail tables."""
    return f"""
        SELECT {", ".join(COLUMNS)} FROM (
            SELECT o.* EXCLUDE (order_price), {_VERSION} AS version_type, {_PARTNER} AS partner_code,
                   c.name AS city_name, {PRICE} AS order_price, {_PACKAGE} AS package_type,
                   coalesce(i.industry_type, 'Z') AS industry_type,
                   coalesce(i.industry_name, '【Z】其他') AS industry_name,
                   coalesce(i.fix_industry_type, 'Z') AS fix_industry_type,
                   coalesce(s.site_url, '') AS site_url, s.create_time AS site_create_time,
                   s.audit_time AS site_audit_time, s.status AS site_status, s.case_id AS site_case_id,
                   s.order_type, s.second_status, s.staff_audit_time, s.info_audit_status, s.info_audit_time,
                   s.del_time, j.status AS typt_hy_status, a.saas_product_type,
                   0 AS intersect_user, CAST(NULL AS TIMESTAMP) AS delete_time, {OPEN_END} AS dw_end_date
            FROM ({_latest_live_orders(orders_sql)}) o
            LEFT JOIN city c ON c.area_code = o.area_code
            LEFT JOIN item_price p ON p.sale_item_code = {ITEM_CODE}
            LEFT JOIN ({LATEST_INDUSTRIES}) i ON i.buid = o.buid
            LEFT JOIN ({LATEST_SITES}) s ON s.buid = o.buid
            LEFT JOIN ({_latest_jobs(work_job_table)}) j ON j.buid = o.buid
            LEFT JOIN ({_latest_products(order_attr_table)}) a ON a.order_id = o.sps_orderid)"""


BUSINESS_DIMENSION = build_dimension_sql(CURRENT_ORDERS)

_INPUT_KEYS = {
    "latest_live_order": (LATEST_LIVE_ORDERS, "buid"),
    "latest_industry": (LATEST_INDUSTRIES, "buid"),
    "latest_site": (LATEST_SITES, "buid"),
    "latest_work_job": (LATEST_WORK_JOBS, "buid"),
    "latest_saas_attribute": (LATEST_PRODUCTS, "order_id"),
    "city": ("FROM city", "area_code"),
    "item_price": ("FROM item_price", "sale_item_code"),
}

FANOUT_KEYS = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, CAST({join_key} AS TEXT) AS key_value, count(*) AS row_count
        FROM ({query}) WHERE {join_key} IS NOT NULL GROUP BY {join_key} HAVING count(*) > 1"""
    for name, (query, join_key) in _INPUT_KEYS.items()
)
