"""Builders that read stored tables and produce each batch's output. `batches.toml` references them by name."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tierhouse.operators.rows import scan_period, through_period
from tierhouse.plans import marts
from tierhouse.plans.dimension import (
    LookupTables,
    build_business_core,
    build_business_dimension,
)
from tierhouse.plans.orders import (
    get_latest_live_orders_from_increments,
    get_latest_live_orders,
    get_latest_live_orders_as_of,
)
from tierhouse.sources.warehouse import Warehouse

BATCH_SETTINGS = Path(__file__).with_name("batches.toml")


def build_latest_orders(
    warehouse: Warehouse, period: str, orders: str, deletions: str
) -> DataFrame:
    """Return the latest live order per business from the detail table `orders`."""
    return get_latest_live_orders(warehouse.read(orders), warehouse.read(deletions))


def build_latest_orders_from_increments(
    warehouse: Warehouse, period: str, increments: str, deletions: str
) -> DataFrame:
    """Return the latest live order per business from the raw table `increments`, up to and including `period`."""
    return get_latest_live_orders_from_increments(
        through_period(warehouse.read(increments), period), warehouse.read(deletions)
    )


def build_dimension(
    warehouse: Warehouse, period: str, orders: str, **lookups: str
) -> DataFrame:
    """Build the dimension from the table of latest `orders`. Unspecified `LookupTables` default to `input.<name>`."""
    table_names = {name: f"input.{name}" for name in LookupTables._fields} | lookups
    tables = LookupTables(
        **{field: warehouse.read(name) for field, name in table_names.items()}
    )
    return build_business_dimension(warehouse.read(orders), tables)


def read_staged_dimension(warehouse: Warehouse, period: str) -> DataFrame:
    """Read the most recently staged dimension."""
    return warehouse.read("staging.business")


def build_historical_snapshot(warehouse: Warehouse, period: str) -> DataFrame:
    """Build a business snapshot from the orders delivered through `period`, for backfilling the history."""
    return _build_core(
        warehouse,
        build_latest_orders_from_increments(
            warehouse, period, "input.biz_order_ods", "input.biz_order_his"
        ),
    )


def build_historical_snapshots(
    warehouse: Warehouse, periods: Sequence[str]
) -> DataFrame:
    """Build several historical snapshots in one pass over the orders, with an `in_snapshot` column per period."""
    raw_orders = warehouse.read("input.biz_order_ods")
    deletions = warehouse.read("input.biz_order_his")
    return _build_core(
        warehouse, get_latest_live_orders_as_of(raw_orders, deletions, periods)
    )


def _build_core(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    return build_business_core(
        orders, warehouse.read("input.industry"), warehouse.read("input.item_price")
    )


def product_mix(warehouse: Warehouse, period: str) -> DataFrame:
    """Build the product mix mart from the staged dimension."""
    return marts.product_mix(read_staged_dimension(warehouse, period))


def build_area_statistics(warehouse: Warehouse, period: str) -> DataFrame:
    """Build per-area statistics for the order rows delivered in `period`."""
    return marts.compute_area_statistics(
        scan_period(warehouse.read("input.biz_order_ods"), period)
    )
