"""Data quality checks and profiling for the warehouse's tables and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions.business import pad_item_code
from tierhouse.operators import audit
from tierhouse.operators.rows import union_with_label
from tierhouse.plans.model import RECORD_KEY, SCHEMAS, open_tables

KEYED_TABLES = ("industry", "site", "site_del", "work_job", "work_job_del")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count, size in bytes and column names."""
    return open_tables(spark, folder).profile(SCHEMAS)


def period_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and non-deleted rows per loaded table and period."""
    tables = open_tables(spark, folder)
    loaded_tables = ("biz_order_ods", "biz_order_his", "order_attr", *KEYED_TABLES)
    return union_with_label(
        "table_name",
        {name: audit.count_rows_by_period(tables[name]) for name in loaded_tables},
    )


def merge_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, duplicates and conflicts in the merge keys that the detail tables declare but do not enforce."""
    tables = open_tables(spark, folder)
    return union_with_label(
        "table_name",
        {name: audit.audit_keys(tables[name], RECORD_KEY) for name in KEYED_TABLES},
    )


def reference_miss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values with no match in the referenced table, with the number of rows affected."""
    tables = open_tables(spark, folder)
    orders = tables["biz_order_ods"]
    item_code = pad_item_code("sale_item_code")
    orphans = {
        "order_city": audit.find_orphan_values(
            orders, "area_code", tables["city"], "area_code"
        ),
        "order_item": audit.find_orphan_values(
            orders, item_code, tables["item_price"], "sale_item_code"
        ),
        "attr_order": audit.find_orphan_values(
            tables["order_attr"], "order_id", orders, "sps_orderid"
        ),
        "site_business": audit.find_orphan_values(
            tables["site"], "buid", orders, "buid"
        ),
        "job_business": audit.find_orphan_values(
            tables["work_job"], "buid", orders, "buid"
        ),
    }
    return union_with_label("link_name", orphans)


def merge_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys inserted and updated by each period's order merge, and the resulting table rows."""
    return audit.compute_merge_stats(
        open_tables(spark, folder)["biz_order_ods"], RECORD_KEY
    )


def stale_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose merged state is stale because a late or resent row overwrote a newer one."""
    return audit.find_stale_overwrites(
        open_tables(spark, folder)["biz_order_ods"], RECORD_KEY, "update_time"
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile order arrival delays per period, to show how far back marts must be restated."""
    return audit.profile_late_arrivals(
        open_tables(spark, folder)["biz_order_ods"], "update_time"
    )


def load_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order periods that are missing or have anomalous volume compared with the previous week."""
    return audit.detect_volume_anomalies(open_tables(spark, folder)["biz_order_ods"])
