"""Order transformations: eligibility filters, decommissioning rules and pricing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import business
from tierhouse.functions.predicates import is_true, non_blank
from tierhouse.functions.times import epoch_seconds
from tierhouse.operators.joins import drop_overtaken, lookup, anti_join
from tierhouse.operators.latest import latest, get_latest_as_of, top_k
from tierhouse.operators.merge import current_rows, current_rows_at
from tierhouse.operators.rows import (
    PERIOD,
    in_snapshot,
    filter_not_deleted,
    mark_not_deleted,
)
from tierhouse.operators.skew import aggregate_for_skew_join
from tierhouse.plans.model import BUSINESS_KEY, RECORD_KEY

ACTIVITY_TIMES = (
    "create_time",
    "update_time",
    "recept_time",
    "complete_time",
    "construct_time",
    "audit_time",
)
OPEN_STATUSES = (1, 2, 3)

# Incomplete orders rank as if they had been completed at 1970-01-01 00:00:01.
UNFINISHED_RANK = 1


def get_current_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the order detail table that results from merging the given daily increments."""
    return mark_not_deleted(current_rows(raw_orders, RECORD_KEY))


def is_paid_business() -> Column:
    """Match orders and decommissionings with a non-blank business key and a non-basic edition."""
    return (F.col("edition") != business.BASIC_EDITION) & non_blank("buid")


def filter_live_paid(df: DataFrame) -> DataFrame:
    """Filter orders or decommissionings to non-deleted rows with a business key and a paid edition."""
    return filter_not_deleted(df).filter(is_paid_business())


def last_activity_time() -> Column:
    """Return an order's most recent activity timestamp."""
    return F.greatest(*ACTIVITY_TIMES)


def _filter_live_orders(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    return drop_overtaken(
        filter_live_paid(orders),
        last_activity_time(),
        filter_live_paid(deletions),
        BUSINESS_KEY,
        "delete_time",
    )


def _recency_order() -> list[Column]:
    return [
        F.coalesce(epoch_seconds("complete_time"), F.lit(UNFINISHED_RANK)),
        F.col("id"),
    ]


def get_latest_live_orders(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return each business's last completed order among those active at or after its last decommissioning.

    The top rank is computed on a narrow projection. Full rows are filtered to that rank before the join with the
    deletions, and the filter needs no shuffle if they are bucketed by id.
    """
    return _filter_live_orders(
        latest(
            orders,
            BUSINESS_KEY,
            _recency_order(),
            _filter_live_orders(orders, deletions),
            ends_in_id=True,
        ),
        deletions,
    )


def get_latest_live_orders_from_increments(
    raw_orders: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Compute `get_latest_live_orders` over `get_current_orders` without merging full rows first.

    Each latest order and its period are computed on a narrow projection, and a single join filters the increments
    to those rows. Rows with a null id are current regardless of their period.
    """
    period = F.when(F.isnotnull("id"), F.col(PERIOD).cast("bigint"))
    candidates = _filter_live_orders(get_current_orders(raw_orders), deletions)
    return _filter_live_orders(
        latest(
            mark_not_deleted(raw_orders),
            BUSINESS_KEY,
            [*_recency_order(), period],
            candidates,
        ),
        deletions,
    )


def get_latest_live_orders_as_of(
    raw_orders: DataFrame, deletions: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Return the latest live orders as of each period, with an `in_snapshot` column per period."""
    orders = _filter_live_orders(
        mark_not_deleted(current_rows_at(raw_orders, RECORD_KEY, periods)), deletions
    )
    return get_latest_as_of(
        orders,
        BUSINESS_KEY,
        F.struct(*_recency_order()),
        [in_snapshot(period) for period in periods],
    )


def filter_never_decommissioned(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the live paid orders of businesses that have never been decommissioned."""
    return anti_join(
        filter_live_paid(orders), filter_live_paid(deletions), BUSINESS_KEY
    )


def summarise_decommissions(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Count each decommissioned business's deletions and the orders dropped or retained after the latest one."""
    deletion_stats = aggregate_for_skew_join(
        filter_live_paid(deletions),
        BUSINESS_KEY,
        F.count("*").alias("deletion_count"),
        F.max("delete_time").alias("last_delete_time"),
    )
    predates_deletion = is_true(last_activity_time() < F.col("last_delete_time"))
    order_counts = aggregate_for_skew_join(
        filter_live_paid(orders).join(deletion_stats, "buid"),
        BUSINESS_KEY,
        F.count_if(predates_deletion).alias("dropped_orders"),
        F.count_if(~predates_deletion).alias("surviving_orders"),
    )
    return deletion_stats.join(order_counts, "buid", "left").fillna(
        0, ["dropped_orders", "surviving_orders"]
    )


def build_work_queue(orders: DataFrame, limit: int) -> DataFrame:
    """Return the next `limit` open orders to process: lowest status first, then oldest."""
    columns = ["status", "create_time", "id", "buid"]
    open_orders = orders.filter(F.col("status").isin(*OPEN_STATUSES)).select(*columns)
    return top_k(
        open_orders,
        [F.asc_nulls_last(name) for name in columns],
        limit,
        "queue_position",
    )


def with_city(orders: DataFrame, city: DataFrame) -> DataFrame:
    """Add `city_name`."""
    return lookup(orders, "area_code", city, "area_code", {"city_name": "name"})


def with_partner(orders: DataFrame) -> DataFrame:
    """Add `version_type` and `partner_code`."""
    return orders.withColumns(
        {
            "version_type": business.version_flag("edition"),
            "partner_code": business.partner_code("edition", "cooperator"),
        }
    )


def with_price(orders: DataFrame, item_price: DataFrame) -> DataFrame:
    """Replace `order_price` with the effective price, and add the padded `item_code` and `package_type`."""
    orders_with_code = orders.withColumn(
        "item_code", business.pad_item_code("sale_item_code")
    )
    return (
        lookup(
            orders_with_code,
            "item_code",
            item_price,
            "sale_item_code",
            {"_listed": "sale_item_price"},
        )
        .withColumn("order_price", business.resolve_price("order_price", "_listed"))
        .withColumn("package_type", business.package_label("order_price"))
        .drop("_listed")
    )
