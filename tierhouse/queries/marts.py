"""Build and reload data marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.periods import month_ends
from tierhouse.jobs.builds import Builder, ReloadMart, RestateMart
from tierhouse.jobs.loads import Merge
from tierhouse.operators.rows import PERIOD, STAT_TIME, before_period
from tierhouse.plans import builders, marts
from tierhouse.plans.dimension import build_business_core
from tierhouse.plans.model import RECORD_KEY, open_tables
from tierhouse.plans.orders import get_current_orders, with_city
from tierhouse.queries.common import (
    RUN_PERIOD,
    load_latest_orders,
    create_warehouse,
    overwrite_table,
    write_period,
)


def biz_stats_mart_reload(
    spark: SparkSession,
    data_dir: str,
    period: str = RUN_PERIOD,
    stats_builder: Builder = builders.build_area_statistics,
) -> DataFrame:
    """Reload one period of the fully populated daily statistics mart, dropping all later periods."""
    warehouse = create_warehouse(spark, data_dir)
    area_stats = marts.compute_area_statistics(warehouse.read("input.biz_order_ods"))
    warehouse.partitioned("mart.area_statistics").load(area_stats, by=STAT_TIME)
    return ReloadMart(stats_builder, "mart.area_statistics").run(warehouse, period)


def mart_restate_late_rows(
    spark: SparkSession, data_dir: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Merge one period of orders, then recompute the status mart for the affected creation dates only."""
    warehouse = create_warehouse(spark, data_dir)
    merge = Merge("ods.order_status", "dwd.order_status", RECORD_KEY)
    mart = RestateMart(
        merge.target,
        RECORD_KEY,
        "create_time",
        marts.count_orders_by_status,
        "mart.order_status",
    )

    orders = warehouse.read("input.biz_order_ods").select(
        "id", "create_time", "status", PERIOD
    )
    overwrite_table(
        warehouse, merge.target, get_current_orders(before_period(orders, period))
    )
    write_period(warehouse, merge.source, orders, period)
    mart.rebuild(warehouse)

    merge.run(warehouse, period)
    is_restated = F.col("restated_by").eqNullSafe(period)
    return (
        mart.run(warehouse, period)
        .withColumn("restated", is_restated)
        .drop("restated_by")
    )


def order_stage_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order stage funnel and mean completion time by creation month and sales channel."""
    warehouse = create_warehouse(spark, data_dir)
    orders = get_current_orders(warehouse.read("input.biz_order_ods"))
    return overwrite_table(
        warehouse, "mart.order_stages", marts.compute_stage_funnel(orders)
    )


def dimension_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the dimension's business counts and prices by city, industry class and package, with subtotals."""
    warehouse = create_warehouse(spark, data_dir)
    tables = warehouse.inputs
    business_core = build_business_core(
        load_latest_orders(tables), tables["industry"], tables["item_price"]
    )
    return overwrite_table(
        warehouse,
        "mart.revenue",
        marts.compute_revenue_rollup(with_city(business_core, tables["city"])),
    )


def active_business_daily(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2018, 7, 1),
    end_date: date = date(2019, 3, 15),
) -> DataFrame:
    """Count active businesses by day and area from the business history table."""
    warehouse = create_warehouse(spark, data_dir)
    counts = marts.count_active_businesses(
        warehouse.read("input.biz_info"), start_date, end_date
    )
    return overwrite_table(warehouse, "mart.active_businesses", counts)


def business_movement_monthly(
    spark: SparkSession,
    data_dir: str,
    baseline_month: str = "201807",
    end_month: str = "201902",
) -> DataFrame:
    """Count businesses gained, lost, upgraded and downgraded in each month after `baseline_month`."""
    warehouse = create_warehouse(spark, data_dir)
    movement = marts.compute_business_movement(
        warehouse.read("input.biz_info"), month_ends(baseline_month, end_month)
    )
    return overwrite_table(warehouse, "mart.business_movement", movement)


def top_partners_per_area(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top partners in each area, ranked by active business count."""
    return marts.get_top_partners(open_tables(spark, data_dir)["biz_info"], top_n)
