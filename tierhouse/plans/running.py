"""Running aggregates maintained incrementally from streams.

Each has one function that maps input rows to the aggregate's schema, and one that aggregates rows of that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.periods import to_period
from tierhouse.functions.predicates import is_true, non_null
from tierhouse.operators.rows import PERIOD, STAT_TIME, union_by_name
from tierhouse.plans.orders import (
    filter_live_paid,
    is_paid_business,
    last_activity_time,
)

CHANGE_KEYS = (STAT_TIME, "area_code")


def extract_order_changes(raw_orders: DataFrame) -> DataFrame:
    """Map each order row with a non-null `update_time` to a change record keyed by event day."""
    event_day = to_period("update_time")
    return raw_orders.filter(non_null("update_time")).select(
        event_day.alias(STAT_TIME),
        "area_code",
        F.lit(1).cast("bigint").alias("change_rows"),
        (F.col(PERIOD) > event_day).cast("bigint").alias("late_rows"),
        F.coalesce("order_price", F.lit(0)).cast("bigint").alias("price_total"),
        F.col(PERIOD).alias("last_period"),
    )


def aggregate_changes(changes: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_order_changes` per day and area."""
    return changes.groupBy(*CHANGE_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("change_rows", "late_rows", "price_total")
        ),
        # Take the max of a number, not a string, so Spark can use hash aggregation instead of sort aggregation.
        F.max(F.col("last_period").cast("bigint")).cast("string").alias("last_period"),
    )


def extract_business_events(raw_orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Union eligible orders and decommissionings into business activity and deletion events."""
    order_events = raw_orders.filter(is_paid_business()).select(
        "buid",
        last_activity_time().alias("last_activity_time"),
        F.lit(True).alias("has_ordered"),
    )
    deletion_events = filter_live_paid(deletions).select(
        "buid",
        F.col("delete_time").alias("last_delete_time"),
        F.lit(False).alias("has_ordered"),
    )
    return union_by_name(order_events, deletion_events)


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_business_events` to one row per business."""
    return events.groupBy("buid").agg(
        *(F.max(name).alias(name) for name in events.columns if name != "buid")
    )


def compute_live_status(aggregated_events: DataFrame) -> DataFrame:
    """Flag a business as live if it has ordered and was not decommissioned after its last activity."""
    predates_deletion = is_true(F.col("last_activity_time") < F.col("last_delete_time"))
    is_live = F.col("has_ordered") & ~predates_deletion
    return aggregated_events.select(
        "buid", "last_activity_time", "last_delete_time", is_live.alias("is_live")
    )
