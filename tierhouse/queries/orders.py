"""Reports on orders and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.periods import Grain, to_period, shift_period
from tierhouse.functions.predicates import non_blank
from tierhouse.operators.components import find_connected_components
from tierhouse.operators.history import BEGIN, is_open
from tierhouse.operators.joins import semi_join, filter_by_all_children
from tierhouse.operators.rows import PERIOD, filter_not_deleted
from tierhouse.plans.model import BUSINESS_KEY, open_tables
from tierhouse.plans.orders import (
    get_current_orders,
    summarise_decommissions,
    filter_never_decommissioned,
    build_work_queue,
)

JOB_DONE = 3


def never_decommissioned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current orders of businesses that have never been decommissioned."""
    tables = open_tables(spark, data_dir)
    filtered_orders = filter_never_decommissioned(
        get_current_orders(tables["biz_order_ods"]), tables["biz_order_his"]
    )
    return filtered_orders.select(
        "id", "buid", "edition", "status", "create_time", PERIOD
    )


def decommissioned_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decommissioned business's latest deletion time and its dropped and surviving order counts."""
    tables = open_tables(spark, data_dir)
    return summarise_decommissions(
        get_current_orders(tables["biz_order_ods"]), tables["biz_order_his"]
    )


def orders_at_marked_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that triggered each business's current version, i.e. those delivered on its start date."""
    tables = open_tables(spark, data_dir)
    version_starts = (
        tables["biz_info"]
        .filter(is_open())
        .select("buid", to_period(BEGIN).alias(PERIOD))
    )
    orders = tables["biz_order_ods"].select(
        "buid", PERIOD, "id", "status", "order_price", "update_time"
    )
    return semi_join(orders, version_starts, ["buid", PERIOD])


def businesses_with_all_jobs_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active businesses with no unfinished work jobs, ignoring soft-deleted jobs and null statuses."""
    tables = open_tables(spark, data_dir)
    active_businesses = tables["biz_info"].filter(is_open()).select("buid").distinct()
    return filter_by_all_children(
        active_businesses,
        filter_not_deleted(tables["work_job"]),
        BUSINESS_KEY,
        F.col("status") == JOB_DONE,
        "job_count",
    )


def oldest_open_orders(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the next open orders to process, ranked by earliest stage, then by creation time."""
    return build_work_queue(
        get_current_orders(open_tables(spark, data_dir)["biz_order_ods"]), limit
    )


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order row's update period at second, day and month grain, plus its adjacent load periods."""
    return open_tables(spark, data_dir)["biz_order_ods"].select(
        "id",
        PERIOD,
        to_period("update_time", Grain.SECOND).alias("second_period"),
        to_period("update_time", Grain.DAY).alias("day_period"),
        to_period("update_time", Grain.MONTH).alias("month_period"),
        shift_period(PERIOD, -1).alias("previous_period"),
        shift_period(PERIOD, 1).alias("next_period"),
        shift_period(PERIOD, 1, Grain.MONTH).alias("next_month"),
    )


def customer_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into customers using connected components over customer IDs shared in either system."""
    orders = open_tables(spark, data_dir)["biz_order_ods"].filter(non_blank("buid"))
    return find_connected_components(
        orders, "buid", ["cust_id", "crmcustid"]
    ).withColumnRenamed("group_key", "group_buid")
