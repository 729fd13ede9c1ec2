"""Table schemas, feeds and keys. The source systems do not enforce keys, so any key may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierhouse.functions.periods import Grain
from tierhouse.sources.feeds import Feed
from tierhouse.sources.warehouse import ParquetTables

BUSINESS_KEY = ("buid",)
RECORD_KEY = ("id",)

# Columns tracked in the SCD Type 2 histories of businesses and orders.
TRACKED_COLUMNS = (
    "sms_id",
    "area_code",
    "partner_code",
    "industry_type",
    "order_price",
    "status",
)
ORDER_TRACKED_COLUMNS = ("status", "order_price")

_ORDER_SCHEMA = """
    id bigint, buid string, edition int, area_code string, cooperator string, order_price int,
    sale_item_code string, sps_orderid bigint, create_time timestamp_ntz, update_time timestamp_ntz,
    recept_time timestamp_ntz, complete_time timestamp_ntz, construct_time timestamp_ntz,
    audit_time timestamp_ntz, sms_id string, product_access_number string, bte_custname string,
    bte_telephone string, bte_custaddr string, cust_name string, bte_cust_name string, bus_tel string,
    bill_tel string, company_addr string, cust_addr string, link_tel string, link_name string, lng double,
    lat double, source string, is_sentive int, cust_id string, crmcustid string, recept_channel string,
    complete int, status int, case_id string, remark string"""
_SITE_SCHEMA = """
    id bigint, buid string, sms_id string, edition int, modify_time timestamp_ntz, site_url string,
    create_time timestamp_ntz, audit_time timestamp_ntz, status int, order_type int, case_id string,
    second_status int, staff_audit_time timestamp_ntz"""
_DELETION_SCHEMA = "buid string, edition int, delete_time timestamp_ntz"
_INDUSTRY_SCHEMA = "id bigint, buid string, industry_id string, industry_name string, modify_time timestamp_ntz"
_WORK_JOB_SCHEMA = (
    "id bigint, buid string, sms_id string, status int, modify_time timestamp_ntz"
)
_ATTRIBUTE_SCHEMA = "id bigint, order_id bigint, attr_key string, attr_value string, create_time timestamp_ntz"
_LOAD_METADATA_SCHEMA = "etl_time string, record_is_delete int"

SCHEMAS = {
    "feed_line": "line_id bigint, file_path string, line_text string",
    "biz_order_ods": f"{_ORDER_SCHEMA}, etl_time string",
    "biz_order_his": f"{_DELETION_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "city": "area_code string, name string",
    "item_price": "sale_item_code string, sale_item_price int",
    "industry": f"{_INDUSTRY_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "site": f"{_SITE_SCHEMA}, info_audit_status int, info_audit_time timestamp_ntz, {_LOAD_METADATA_SCHEMA}",
    "site_del": f"{_SITE_SCHEMA}, del_time timestamp_ntz, {_LOAD_METADATA_SCHEMA}",
    "work_job": f"{_WORK_JOB_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "work_job_del": f"{_WORK_JOB_SCHEMA}, del_time timestamp_ntz, {_LOAD_METADATA_SCHEMA}",
    "order_attr": f"{_ATTRIBUTE_SCHEMA}, {_LOAD_METADATA_SCHEMA}",
    "biz_info": """
        buid string, sms_id string, area_code string, partner_code string, industry_type string,
        order_price int, status int, dw_beg_date date, dw_end_date date""",
}


def _build_feed(name: str, grain: Grain, schema_ddl: str) -> Feed:
    fields = dict(column.split() for column in schema_ddl.split(","))
    return Feed(name + "_${period}.dat", name + "_${period}.chk", grain, fields)


# Inbound feeds delivered by the source systems.
WORK_JOB_FEED = _build_feed("work_job", Grain.DAY, _WORK_JOB_SCHEMA)
ATTRIBUTE_FEED = _build_feed("order_attr", Grain.DAY, _ATTRIBUTE_SCHEMA)
INDUSTRY_FEED = _build_feed("industry", Grain.MONTH, _INDUSTRY_SCHEMA)
DELETION_FEED = _build_feed("biz_order_his", Grain.SECOND, _DELETION_SCHEMA)
FEEDS = {
    "work_job": WORK_JOB_FEED,
    "order_attr": ATTRIBUTE_FEED,
    "industry": INDUSTRY_FEED,
    "biz_order_his": DELETION_FEED,
}

# Outbound feed for exporting orders to downstream systems.
ORDER_FEED = _build_feed("biz_order", Grain.DAY, _ORDER_SCHEMA)


def open_tables(spark: SparkSession, folder: str) -> ParquetTables:
    """Open the service's Parquet tables in `folder`."""
    return ParquetTables(spark, folder, SCHEMAS)
