"""Maintain and query the SCD Type 2 history tables for businesses and orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.periods import month_ends
from tierhouse.jobs.builds import ExtendHistory
from tierhouse.operators import coverage, history
from tierhouse.operators.history import BEGIN, END
from tierhouse.plans.builders import (
    build_historical_snapshot,
    build_historical_snapshots,
)
from tierhouse.plans.model import (
    BUSINESS_KEY,
    ORDER_TRACKED_COLUMNS,
    RECORD_KEY,
    TRACKED_COLUMNS,
    open_tables,
)
from tierhouse.plans.orders import get_current_orders
from tierhouse.queries.common import RUN_PERIOD, create_warehouse, overwrite_table

BUSINESS_HISTORY = ExtendHistory(
    rows=build_historical_snapshot,
    keys=BUSINESS_KEY,
    attributes=TRACKED_COLUMNS,
    target="dim.biz_info",
    staging="staging.biz_info",
    quarantine="quarantine.biz_info",
)


def biz_dimension_daily_load(
    spark: SparkSession, folder: str, period: str = RUN_PERIOD
) -> DataFrame:
    """Roll back the business history to before `period`, then stage and merge that day's snapshot."""
    warehouse = create_warehouse(spark, folder)
    overwrite_table(
        warehouse, BUSINESS_HISTORY.target, warehouse.read("input.biz_info")
    )
    return BUSINESS_HISTORY.run(warehouse, period)


def history_backfill(
    spark: SparkSession,
    folder: str,
    start_period: str = RUN_PERIOD,
    end_period: str = "20190316",
) -> DataFrame:
    """Backfill the business history over a date range, applying the days in order."""
    warehouse = create_warehouse(spark, folder)
    overwrite_table(
        warehouse, BUSINESS_HISTORY.target, warehouse.read("input.biz_info")
    )
    return BUSINESS_HISTORY.backfill(
        warehouse, start_period, end_period, build_historical_snapshots
    )


def history_rewind(
    spark: SparkSession, folder: str, load_date: date = date(2019, 3, 13)
) -> DataFrame:
    """Roll back the history table to its state before `load_date` was loaded, so that day can be rerun."""
    warehouse = create_warehouse(spark, folder)
    table = warehouse.versioned("dim.biz_info").replace(
        warehouse.read("input.biz_info")
    )
    return table.update(
        lambda versions: history.roll_back_history(versions, load_date)
    ).read()


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the history table by merging adjacent or overlapping versions with identical attributes."""
    warehouse = create_warehouse(spark, folder)
    table = warehouse.versioned("dim.biz_info").replace(
        warehouse.read("input.biz_info")
    )
    return table.update(
        lambda versions: coverage.merge_ranges(
            versions, [*BUSINESS_KEY, *TRACKED_COLUMNS]
        )
    ).read()


def history_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each business's history for overlaps, gaps, empty ranges and open versions."""
    return coverage.audit_ranges(open_tables(spark, folder)["biz_info"], BUSINESS_KEY)


def history_month_end_snapshots(
    spark: SparkSession,
    folder: str,
    start_month: str = "201807",
    end_month: str = "201902",
) -> DataFrame:
    """Return a snapshot of the businesses as of each month end."""
    return history.snapshots_on(
        open_tables(spark, folder)["biz_info"],
        BUSINESS_KEY,
        TRACKED_COLUMNS,
        month_ends(start_month, end_month),
    )


def history_day_diff(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2019, 2, 28),
    end_date: date = date(2019, 3, 13),
) -> DataFrame:
    """Return the differences between the business snapshots on two dates as a change feed."""
    return history.changes_between(
        open_tables(spark, folder)["biz_info"],
        BUSINESS_KEY,
        TRACKED_COLUMNS,
        start_date,
        end_date,
    )


def orders_with_history_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each current order to the business version that was valid on the order's creation date."""
    tables = open_tables(spark, folder)
    orders = get_current_orders(tables["biz_order_ods"]).select(
        "id", "buid", "create_time"
    )
    version_price = F.col("order_price").alias("version_price")
    versions = tables["biz_info"].select(
        "buid", "partner_code", "industry_type", version_price, BEGIN, END
    )
    return history.join_point_in_time(orders, "create_time", versions, BUSINESS_KEY)


def order_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store an SCD Type 2 history of order status and price from all daily increments."""
    warehouse = create_warehouse(spark, folder)
    states = history.get_period_states(
        warehouse.read("input.biz_order_ods"),
        RECORD_KEY,
        "update_time",
        ORDER_TRACKED_COLUMNS,
    )
    return overwrite_table(
        warehouse,
        "dim.order_history",
        history.build_history_from_states(states, RECORD_KEY, ORDER_TRACKED_COLUMNS),
    )
